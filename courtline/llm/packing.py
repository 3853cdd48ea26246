"""Packing texts into padded batches with the least padding.

Texts longer than the context are cut into pieces.  The histogram of all
pieces' lengths goes to a dynamic program, which finds the bucket boundaries
that minimise the total padding when every piece is padded to its bucket's
boundary.  Inside a bucket, pieces fill batches up to a token budget.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.batches import few_rows
from courtline.llm.mixture import WORD
from courtline.llm.numbering import running_offsets
from courtline.session import ship_package

CONTEXT = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Boundaries of at most ``buckets`` buckets that minimise padding, exactly.

    ``lengths`` are distinct and ascending.  best[j] is the least padded size of
    the first j lengths; each further bucket ends at length j and begins after
    some i, and costs its number of pieces times its boundary.
    """
    if not len(lengths):
        return []
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    n = len(lengths)
    best = np.full(n + 1, np.inf)
    best[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        step, choice = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        step[0] = 0
        for j in range(1, n + 1):
            cost = best[:j] + (before[j] - before[:j]) * lengths[j - 1]
            choice[j] = int(cost.argmin())
            step[j] = cost[choice[j]]
        best = step
        choices.append(choice)
    out, j = [], n
    for choice in reversed(choices):
        if j == 0:
            break
        out.append(int(lengths[j - 1]))
        j = int(choice[j])
    return out[::-1]


_WORD = re.compile(WORD)


def cut_texts(docs: DataFrame, id_col: str, text_col: str, context: int = CONTEXT) -> DataFrame:
    """Pieces of at most ``context`` words: ``id``, ``piece``, ``start``, ``length`` and ``words``.

    A piece keeps the spacing after its words, so a text's pieces in a row are
    the text from its first word on.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            rows, pieces, lengths, words = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                begins = [m.start() for m in _WORD.finditer(text)]
                for piece, start in enumerate(range(0, len(begins), context)):
                    stop = start + context
                    rows.append(row)
                    pieces.append(piece)
                    lengths.append(min(stop, len(begins)) - start)
                    words.append(text[begins[start] : begins[stop] if stop < len(begins) else None])
            numbers = pa.array(pieces, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    numbers,
                    pa.array([p * context for p in pieces], pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(words, pa.string()),
                ],
                names=["id", "piece", "start", "length", "words"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"id {kind}, piece bigint, start bigint, length bigint, words string")


def pack_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", context: int = CONTEXT, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Put every word of every text into a batch, as ``pack`` does, with the words of each piece in ``text_col``.

    Texts that share an id are told apart by their words.
    """
    # how many pieces of each length there will be, counted without cutting any text
    n = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("n")
    whole = F.struct(F.lit(context).cast("bigint").alias("length"), F.floor(F.col("n") / context).alias("count"))
    rest = F.struct((F.col("n") % context).alias("length"), F.lit(1).cast("bigint").alias("count"))
    lengths = docs.select(n).select(F.inline(F.array(whole, rest))).where("length > 0 and count > 0")
    lengths = lengths.groupBy("length").agg(F.sum("count").alias("count"))
    pieces = cut_texts(docs, id_col, text_col, context)
    # pieces that are equal in all of these are interchangeable
    pieces = pieces.withColumn("place", F.struct("id", "piece", "length", F.sha2("words", 256).alias("words")))
    return _fill_batches(pieces, lengths, buckets, batch_tokens).withColumnsRenamed({"id": id_col, "words": text_col})


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    context: int = CONTEXT,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Put every token of every text into a batch.

    Returns one row per piece: ``id_col``, ``piece`` (from 0), ``start`` and
    ``length`` in tokens, ``bucket`` (the length it is padded to), ``batch``
    (number within the bucket) and ``slot`` (place within the batch).  A batch
    holds ``batch_tokens // bucket`` pieces, one at least.  Texts with no
    tokens or a null length have nothing to pack and no row.  ``id_col`` need
    not be unique: repeated texts are packed as often as they come.
    """
    columns = docs.select(F.col(id_col).alias("id"), F.col(length_col).cast("bigint").alias("n")).where("n > 0")
    # repeated ids get numbers, so that every row has an order of its own
    rows = columns.groupBy("id", "n").agg(F.count("*").alias("copies"))
    rows = rows.select("id", "n", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    last = F.floor((F.col("n") - 1) / context)
    pieces = rows.select("id", "n", "copy", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("piece")).select(
        "id",
        "piece",
        (F.col("piece") * context).alias("start"),
        F.least(F.lit(context).cast("bigint"), F.col("n") - F.col("piece") * context).alias("length"),
        F.struct("id", "n", "copy", "piece").alias("place"),
    )
    return _fill_batches(pieces, pieces.groupBy("length").count(), buckets, batch_tokens).withColumnRenamed("id", id_col)


def _fill_batches(pieces: DataFrame, lengths: DataFrame, buckets: int, batch_tokens: int) -> DataFrame:
    """Give pieces their ``bucket``, ``batch`` and ``slot``; ``place`` orders them and is dropped.

    ``lengths`` has the number of pieces (``count``) of every length.
    """
    histogram = lengths.orderBy("length").toPandas()  # at most one row per length of the context
    ends = best_boundaries(histogram["length"].to_numpy(), histogram["count"].to_numpy(), buckets)
    bucket = F.lit(None).cast("bigint")
    for end in reversed(ends):
        bucket = F.when(F.col("length") <= end, F.lit(end).cast("bigint")).otherwise(bucket)
    numbered = running_offsets(pieces.withColumn("bucket", bucket), "bucket", "place", F.lit(1), "number", int(histogram["count"].sum()))
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket")))
    return numbered.select(
        *(c for c in pieces.columns if c != "place"),
        "bucket",
        F.floor(F.col("number") / room).alias("batch"),
        (F.col("number") % room).alias("slot"),
    )

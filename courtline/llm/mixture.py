"""Mixing sources to target shares of words.

Each source's texts form one stream of words, cut into blocks of fixed length.
The mix is written in shards of equal size.  Every shard draws how many blocks
it takes from each source from a multinomial distribution with the target
shares.  A source's blocks are numbered through all shards in a row, and a
pseudorandom permutation of its block numbers, a new one for each pass over the
source, says which block each number stands for; texts and mix then meet in a
join by block.  Draws that would exceed a source's target go to sources that
fell short, so targets are met whatever the draws were.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.batches import few_rows
from courtline.llm.numbering import running_offsets
from courtline.llm.shingles import mix as scramble
from courtline.session import ship_package

BLOCK_WORDS = 64
SHARD_BLOCKS = 4096
SHARE = 1.5  # words of the mix over words of all sources
PASSES = 2  # times a source may be gone through at most
MAX_SOURCES = 100_000  # sources are planned on the driver; more raise an error

WORD = r"[^\x20\x09-\x0D]+"


def cycling_weights(sources: list[str | None]) -> list[float]:
    """Weights 3, 1, 2, repeating over the sources by name, null last."""
    order = sorted(range(len(sources)), key=lambda i: (sources[i] is None, sources[i] or ""))
    out = [0.0] * len(sources)
    for place, i in enumerate(order):
        out[i] = (3.0, 1.0, 2.0)[place % 3]
    return out


def share_out(sizes: np.ndarray, weights: np.ndarray, total: float, passes: float = PASSES) -> np.ndarray:
    """Split ``total`` by weight, no part above ``passes`` times its size; what is over is shared again."""
    targets = np.zeros(len(sizes))
    full = np.zeros(len(sizes), bool)
    while not full.all():
        left = total - targets[full].sum()
        targets[~full] = left * weights[~full] / weights[~full].sum()
        over = ~full & (targets > passes * sizes)
        if not over.any():
            break
        targets[over] = passes * sizes[over]
        full |= over
    return targets


def permuted(places: np.ndarray, n: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Each place's image under the pseudorandom permutation of 0..n-1 that its seed stands for.

    A Feistel network permutes the next power of four; images beyond n are
    sent through again until they fall below it.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(n, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for k in range(4):
            turned = scramble(right + scramble(seed[todo] + np.uint64(k)))
            left, right = right, left ^ (turned & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def plan_mix(
    docs: DataFrame,
    source_col: str = "source",
    size_col: str = "size",
    weights: Callable[[list[str | None]], list[float]] = cycling_weights,
    share: float = SHARE,
) -> pd.DataFrame:
    """Size, target, blocks and blocks to take (quota) of every source."""
    found = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size_col).alias("source_size")).limit(MAX_SOURCES + 1)
    rows = found.collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    plan = pd.DataFrame({"source": [r["source"] for r in rows], "source_size": [int(r["source_size"] or 0) for r in rows]})
    sizes = plan["source_size"].to_numpy(float)
    plan["target"] = share_out(sizes, np.array(weights(list(plan["source"])), float), share * sizes.sum())
    plan["blocks"] = -(-plan["source_size"] // BLOCK_WORDS)
    quota = np.rint(plan["target"] * plan["blocks"] / np.maximum(sizes, 1)).astype(int)
    plan["quota"] = np.minimum(quota, PASSES * plan["blocks"])
    plan["number"] = range(len(plan))
    return plan


def draw_blocks(docs: DataFrame, plan: pd.DataFrame, seed: int = 0) -> DataFrame:
    """The blocks of the mix: ``shard``, ``number`` (of the source), ``pass`` and ``block``."""
    spark = docs.sparkSession
    ship_package(spark)
    quotas, blocks = plan["quota"].to_numpy(np.int64), plan["blocks"].to_numpy(np.int64)
    total = int(quotas.sum())

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["shard"]:
                room = min(SHARD_BLOCKS, total - shard * SHARD_BLOCKS)
                drawn = np.random.default_rng([seed, shard]).multinomial(room, quotas / total)
                own = np.flatnonzero(drawn)
                yield pd.DataFrame({"shard": shard, "number": own, "drawn": drawn[own]})

    schema = "shard bigint, number bigint, drawn bigint"
    shards = spark.range(-(-total // SHARD_BLOCKS)).withColumnRenamed("id", "shard")
    drawn = shards.mapInPandas(draw, schema)
    drawn = running_offsets(drawn, "number", "shard", F.col("drawn"), "first")
    quota = F.element_at(F.lit([int(q) for q in quotas] or [0]), (F.col("number") + 1).cast("int"))
    kept = F.greatest(F.lit(0), F.least("drawn", quota - F.col("first")))
    drawn = drawn.select("shard", "number", "first", kept.alias("kept"), (F.col("drawn") - kept).alias("over")).checkpoint()

    # what was drawn beyond quotas, place by place, takes what other sources still have
    taken = {r["number"]: r["kept"] for r in drawn.groupBy("number").agg(F.sum("kept").alias("kept")).collect()}
    short = pd.DataFrame({"number": range(len(plan)), "from": [int(taken.get(i, 0)) for i in range(len(plan))]})
    short["missing"] = quotas - short["from"]
    short["rank"] = short["missing"].cumsum() - short["missing"]
    each = F.sequence(F.lit(0).cast("bigint"), F.col("missing") - 1)
    gaps = (
        spark.createDataFrame(short[short["missing"] > 0], "number bigint, from bigint, missing bigint, rank bigint")
        .select("number", "from", "rank", F.explode(each).alias("k"))
        .select("number", (F.col("from") + F.col("k")).alias("first"), (F.col("rank") + F.col("k")).alias("rank"))
    )
    over = drawn.where("over > 0").withColumn("one", F.lit(0)).withColumn("place", F.struct("shard", "number"))
    over = running_offsets(over, "one", "place", F.col("over"), "rank")
    over = over.select("shard", F.explode(F.sequence(F.col("rank"), F.col("rank") + F.col("over") - 1)).alias("rank"))
    moved = over.join(gaps, "rank").select("shard", "number", "first", F.lit(1).cast("bigint").alias("kept"))

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                counts = part["kept"].to_numpy()
                source = np.repeat(part["number"].to_numpy(), counts)
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                index = np.repeat(part["first"].to_numpy(), counts) + within
                n = blocks[source]
                turn = index // n
                key = scramble((source * (PASSES + 1) + turn).astype(np.uint64) + scramble(np.full(1, seed, np.uint64)))
                yield pd.DataFrame(
                    {
                        "shard": np.repeat(part["shard"].to_numpy(), counts),
                        "number": source,
                        "pass": turn,
                        "block": permuted(index % n, n, key),
                    }
                )

    rows = drawn.where("kept > 0").select("shard", "number", "first", "kept").unionByName(moved)
    return rows.mapInPandas(number, "shard bigint, number bigint, pass bigint, block bigint")


def cut_blocks(docs: DataFrame, plan: pd.DataFrame, id_col: str, source_col: str, size_col: str) -> DataFrame:
    """Which words of which text each block holds: id, ``number``, ``block``, ``from`` and ``to`` (exclusive)."""
    spark = docs.sparkSession
    numbers = spark.createDataFrame(plan[["source", "number"]], "source string, number bigint")
    rows = docs.select(id_col, F.col(source_col).alias("source"), F.col(size_col).cast("bigint").alias("size")).where("size > 0")
    rows = rows.join(F.broadcast(numbers), rows["source"].eqNullSafe(numbers["source"])).select(id_col, "number", "size")
    placed = running_offsets(rows, "number", id_col, F.col("size"), "start")
    last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    cut = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), last)))
    edge = F.col("block") * BLOCK_WORDS - F.col("start")
    return cut.select(
        id_col,
        "number",
        "block",
        F.greatest(F.lit(0).cast("bigint"), edge).alias("from"),
        F.least("size", edge + BLOCK_WORDS).alias("to"),
    )


def mix_amounts(docs: DataFrame, plan: pd.DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size") -> DataFrame:
    """Words that the mix takes of every text, repeats counted: ``id_col`` and ``taken``.

    Ids must be unique.  Texts without words and those left out take part with 0.
    """
    times = draw_blocks(docs, plan).groupBy("number", "block").agg(F.count("*").alias("times"))
    pieces = cut_blocks(docs, plan, id_col, source_col, size_col).join(times, ["number", "block"])
    taken = pieces.groupBy(id_col).agg(F.sum((F.col("to") - F.col("from")) * F.col("times")).alias("taken"))
    return docs.select(id_col).join(taken, id_col, "left").select(id_col, F.coalesce("taken", F.lit(0)).alias("taken"))


_WORD = re.compile(WORD)


def slice_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """The words of the given ranges with the spacing between them; separate ranges start new lines."""
    joined: list[list[int]] = []
    for start, end in sorted(ranges):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    spans = [m.span() for m in _WORD.finditer(text)]
    if joined == [[0, len(spans)]]:
        return text
    return "\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in joined)


def mix_texts(docs: DataFrame, plan: pd.DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", size_col: str = "size") -> DataFrame:
    """The mix as texts: one row per text and pass over its source, with the words that were drawn.

    All columns of ``docs`` are kept; only the text is cut.  A text that is
    drawn whole stays as it is, and one that is not drawn at all has no row.
    """
    blocks = draw_blocks(docs, plan)
    pieces = cut_blocks(docs, plan, id_col, source_col, size_col).join(blocks, ["number", "block"])
    ranges = pieces.groupBy(id_col, "pass").agg(F.collect_list(F.struct("from", "to")).alias("_ranges")).drop("pass")
    rows = docs.join(ranges, id_col).select(*docs.columns, "_ranges")
    place, held = rows.columns.index(text_col), rows.columns.index("_ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts = [
                slice_words(text, [(r["from"], r["to"]) for r in ranges])
                for text, ranges in zip(batch.column(place).to_pylist(), batch.column(held).to_pylist())
            ]
            columns = [pa.array(texts, pa.string()) if i == place else c for i, c in enumerate(batch.columns) if i != held]
            yield pa.RecordBatch.from_arrays(columns, names=[n for i, n in enumerate(batch.schema.names) if i != held])

    return rows.mapInArrow(cut, docs.schema)

"""A set of queries against all rows, a block of each at a time, for searches over integer vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS = 8192  # of a block
QUERIES = 512  # of a block


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int, *others: str) -> DataFrame:
    """``id``, ``vector`` of ``floor(scale * x)`` for every component x, and the columns ``others``.

    Rows with a null id are left out, and so are vectors that are null or hold a
    null or non-finite component.  Of rows that share an id, one counts: the
    smallest by ``others``, then vector.
    """
    whole = F.col(vector_col).cast("array<double>")
    given = rows.select(F.col(id_col).cast("bigint").alias("id"), *others, whole.alias("x"))
    given = given.where(F.col("id").isNotNull() & F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    vector = F.transform("x", lambda x: F.floor(x * float(scale))).alias("vector")
    return given.select("id", *others, vector).groupBy("id").agg(F.min(F.struct(*others, "vector")).alias("row")).select("id", "row.*")


def pair_blocks(queries: DataFrame, rows: DataFrame, part: str | None = None):
    """Cogroup every query with all rows, or with those of the same ``part``, a block at a time.

    Both sides have a column ``id``.  No group holds more than about ``QUERIES``
    queries and ``ROWS`` rows, so a part with most of the rows is spread like
    any other.
    """
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])  # both sides may come from one table
    if part is None:
        keys = ["i", "j"]
        sizes = [F.lit(max(1, -(-side.count() // size))).alias(name) for side, size, name in ((rows, ROWS, "i_n"), (queries, QUERIES, "j_n"))]
        rows, queries = rows.select("*", *sizes), queries.select("*", *sizes)
    else:
        keys = [part, "i", "j"]
        blocks = lambda size: F.ceil(F.count("*") / size)
        sizes = rows.groupBy(part).agg(blocks(ROWS).alias("i_n")).join(queries.groupBy(part).agg(blocks(QUERIES).alias("j_n")), part)
        rows, queries = rows.join(sizes, part), queries.join(sizes, part)
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n).cast("bigint"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n).cast("bigint") - 1))
    rows = rows.withColumn("i", place("i_n")).withColumn("j", every("j_n")).drop("i_n", "j_n")
    queries = queries.withColumn("j", place("j_n")).withColumn("i", every("i_n")).drop("i_n", "j_n")
    return queries.groupBy(*keys).cogroup(rows.groupBy(*keys))


def best(found: DataFrame, k: int, score: str, row_id: str, *groups: str | Column) -> DataFrame:
    """The ``k`` rows of each group with the highest scores, ties to the smaller id, with their ``rank`` from 1.

    Spark cuts each group to ``k`` rows before the shuffle.
    """
    order = Window.partitionBy(*groups).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Integer vectors as rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``; what leaves the range of a long is clipped to it."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = np.abs(a.astype(float)).max(initial=0) * np.abs(b.astype(float)).max(initial=0) * width
    if most < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    limits = np.iinfo(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, limits.min, limits.max).astype(np.int64)

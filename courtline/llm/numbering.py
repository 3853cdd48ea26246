"""Running totals over tables of any size, without sorting a whole key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 4096  # rows of a key that one window sorts


def running_offsets(rows: DataFrame, key: str, order: str, size: Column, name: str, total: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows of the same key that come before.

    Rows of a key follow each other in a fixed pseudorandom order derived from
    ``order``, a column that is unique within the key.  They are dealt into
    chunks of about ``CHUNK`` rows; totals of chunks give each chunk's start,
    and a window inside the chunk the rest.  So a key that holds most rows is
    spread like any other.  A null key is a key of its own.  ``total`` is the
    number of rows where it is known already.
    """
    chunks = max(1, (rows.count() if total is None else total) // CHUNK)
    chunk = f"_{name}_chunk"
    dealt = rows.withColumn(chunk, F.pmod(F.xxhash64(F.lit(name), order), F.lit(chunks)))
    start = Window.partitionBy("k").orderBy("c").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col(key).alias("k"), F.col(chunk).alias("c"))
        .agg(F.sum(size).alias("s"))
        .select("k", "c", F.coalesce(F.sum("s").over(start), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(key, chunk).orderBy(F.xxhash64(order), order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn(name, F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(starts, dealt[key].eqNullSafe(starts["k"]) & (dealt[chunk] == starts["c"]), "left")
        .withColumn(name, F.col(name) + F.col("_start"))
        .drop("k", "c", "_start", chunk)
    )

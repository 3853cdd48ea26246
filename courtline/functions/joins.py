"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unchanged, so the planner falls back to a shuffle join (and AQE may still
    broadcast it when its runtime size is small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def parallel_partitions(df: DataFrame) -> int:
    """Partitions for CPU-heavy grouped work on little data.

    Such data is small in bytes, so adaptive execution would coalesce its
    shuffle into a few tasks; an explicit count keeps every core busy.
    """
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def together(df: DataFrame, *keys: str) -> DataFrame:
    """Rows equal in ``keys``, such as those of one league and day, in the same partition.

    Tables brought together by the same keys are joined by these without another
    shuffle, and grouped by them and any further columns.  The number of partitions
    is fixed, so they stay small enough to be sorted in memory.
    """
    return df.repartition(parallel_partitions(df), *keys)


def lookup(df: DataFrame, keys: Sequence[str], name: str, value: str) -> DataFrame:
    """One row per ``keys`` with ``found``, a map from each ``name`` to its only ``value``.

    It travels with all rows of its keys, such as the players of a day, so they
    are joined as they lie and not shuffled by name.
    """
    entry = F.struct(name, value)
    return df.where(F.col(name).isNotNull()).groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("found"))

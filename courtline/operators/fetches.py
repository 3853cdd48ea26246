"""Choosing the current fetch of each landed page.

Pages are fetched again hours or days later, and some landings are repeated.
Only the rows of a page's latest fetch count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_fetch(df: DataFrame, page_keys: Sequence[str], ts: str = "fetched_at") -> DataFrame:
    """Rows of each page's latest ``ts``; repeated rows of that fetch all stay.

    The page maximum is an aggregate, applied with a semi join that adaptive
    execution can split when one page is hot.
    """
    page_keys = list(page_keys)
    newest = df.groupBy(*page_keys).agg(F.max(ts).alias(ts))
    return df.join(newest, on=page_keys + [ts], how="left_semi")


def latest_distinct_fetch(df: DataFrame, page_keys: Sequence[str], ts: str = "fetched_at", together: Sequence[str] = ()) -> DataFrame:
    """Rows of each page's latest ``ts``, equal rows once, in a single pass over ``df``.

    Rows that differ in nothing but the time are reduced to the newest before
    they are shuffled, so a page that was landed thousands of times arrives as
    one page.  A row belongs to the current fetch when its newest time is the
    page's, which a window over the few rows left of each page tells.  With
    ``together``, some of the page keys, rows equal in these stay in one
    partition, so later steps by these keys need no shuffle.
    """
    content = [c for c in df.columns if c != ts]
    newest = df.groupBy(*content).agg(F.max(ts).alias(ts))
    newest = newest.repartition(*together) if together else newest
    latest = F.max(ts).over(Window.partitionBy(*page_keys))
    return newest.withColumn("_latest", latest).where(F.col(ts) == F.col("_latest")).select(*df.columns)

"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two integer columns, the ends of each link in any order;
    repeated links, links of a node to itself and links with a null end are
    harmless.  Returns ``node`` and ``component`` for every node that is linked
    with another.  Each step hangs a node's larger neighbours on its smallest
    one (large star), then its smaller neighbours on the smallest (small star),
    until nothing changes; the number of steps grows with the logarithm of the
    graph.  Only aggregates and equi-joins of narrow rows are used, so a node
    with very many links is split like any skewed join.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    stars = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    )
    stars = stars.distinct().checkpoint()
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = (
            both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.unionByName(smallest.withColumnRenamed("m", "v")).distinct().checkpoint()
        before, state = state, _state(stars)
        if state == before:
            break
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(stars: DataFrame) -> tuple:
    """What tells two sets of links apart: their number and the sum of their hashes."""
    hashed = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(stars.agg(F.count("*"), F.sum(hashed)).first())

"""Fantasy-point scoring.

FP = PTS + 1.2 TRB + 1.5 AST + 3 BLK + 3 STL - TOV, with no bonuses.  The sum
is taken in whole tenths, so every score (and every sum of scores) is exact to
one decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of each counting stat, in tenths of a fantasy point.
FP_WEIGHTS_TENTHS = {"pts": 10, "trb": 12, "ast": 15, "blk": 30, "stl": 30, "tov": -10}


def fp_tenths(stats: dict[str, Column] | None = None) -> Column:
    """Fantasy points in tenths from integer stat columns (nulls count 0)."""
    stats = stats or {name: F.col(name) for name in FP_WEIGHTS_TENTHS}
    terms = [F.coalesce(stats[name], F.lit(0)).cast("long") * weight for name, weight in FP_WEIGHTS_TENTHS.items()]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def tenths_to_points(tenths: Column) -> Column:
    return tenths.cast("double") / F.lit(10.0)


def sum_points(fp: Column | str) -> Column:
    """Exact sum of one-decimal scores."""
    fp = F.col(fp) if isinstance(fp, str) else fp
    return tenths_to_points(F.sum(F.round(fp * 10).cast("long")))

"""Team codes.

The projection site writes some teams with its own codes; the box-score site's
three-letter codes are canonical.  The translation is a fixed map applied as a
JVM-side expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.joins import bounded_broadcast

# Projection-site code -> canonical code.  Any other code is already canonical.
TEAM_CODE_ALIASES = {
    "BKN": "BRK",
    "UTAH": "UTA",
    "SA": "SAS",
    "GS": "GSW",
    "NY": "NYK",
    "WSH": "WAS",
    "PHX": "PHO",
    "NO": "NOP",
    "CHA": "CHO",
}

# team_map holds one row per city of the league; it never grows with the data.
TEAM_MAP_MAX_ROWS = 1000


def canonical_team(code: Column | str) -> Column:
    """Translate a team code to its canonical form; unknown codes pass through."""
    code = F.col(code) if isinstance(code, str) else code
    pairs = [F.lit(x) for item in TEAM_CODE_ALIASES.items() for x in item]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code), code)


def city_codes(team_map: DataFrame) -> DataFrame:
    """City -> canonical team code, ready for a join on ``city``."""
    codes = team_map.select("city", canonical_team("code").alias("code"))
    return bounded_broadcast(codes, TEAM_MAP_MAX_ROWS)


def code_of_city(city: Column, code: Column) -> Column:
    """The looked-up code, failing the job when a city has none."""
    return F.when(code.isNull(), F.raise_error(F.concat(F.lit("unknown city: "), F.coalesce(city, F.lit("NULL"))))).otherwise(code)

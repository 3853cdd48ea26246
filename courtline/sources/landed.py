"""Landed tables: fixed schemas and readers.

Each table is one Parquet dataset below a root folder, ``<root>/<name>.parquet``.
Reading with a declared schema skips inference and lets Catalyst prune columns
and push filters into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_STAT_CELLS = (
    "fg fga fg_pct fg3 fg3a fg3_pct ft fta ft_pct orb drb trb ast stl blk tov pf pts plus_minus"
).split()

SCHEMAS: dict[str, str] = {
    "team_map": "city STRING, code STRING",
    "name_aliases": "alias STRING, name STRING",
    "scoreboard_lines": (
        "league BIGINT, game_date DATE, table_no INT, n_tables INT, line INT, city STRING, "
        "score INT, status STRING, fetched_at TIMESTAMP"
    ),
    "box_rows": (
        "league BIGINT, game_date DATE, home STRING, n_tables INT, table_no INT, row_no INT, "
        "starters STRING, mp STRING, "
        + ", ".join(f"{c} STRING" for c in _STAT_CELLS)
        + ", fetched_at TIMESTAMP"
    ),
    "projection_rows": (
        "league BIGINT, slate_date DATE, fetched_at TIMESTAMP, row_no INT, player STRING, fp STRING, "
        "cost STRING, value STRING, minutes STRING, pts STRING, reb STRING, ast STRING, stl STRING, "
        "blk STRING, tov STRING"
    ),
    "saved_lineups": (
        "league BIGINT, slate_date DATE, round INT, name STRING, pos STRING, team STRING, opp STRING, "
        "game STRING, fp DOUBLE, cost INT, value DOUBLE, minutes DOUBLE, pts DOUBLE, reb DOUBLE, "
        "ast DOUBLE, stl DOUBLE, blk DOUBLE, tov DOUBLE, is_pg INT, is_sg INT, is_sf INT, is_pf INT, "
        "is_c INT, player_team STRING, loc STRING, saved_at TIMESTAMP"
    ),
    "page_store": (
        "page_id BIGINT, kind STRING, league BIGINT, page_date DATE, home STRING, "
        "fetched_at TIMESTAMP, html STRING"
    ),
}


def in_range(date_col: str, start: dt.date | None, end: dt.date | None) -> Column:
    """Whether a date lies from ``start`` to ``end``, both included; a missing limit leaves that end open."""
    condition = F.lit(True)
    if start is not None:
        condition = condition & (F.col(date_col) >= F.lit(start))
    if end is not None:
        condition = condition & (F.col(date_col) <= F.lit(end))
    return condition


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


# The date column of each dated table.
SLATE_TABLES = {"projection_rows": "slate_date", "saved_lineups": "slate_date"}
RESULT_TABLES = {"scoreboard_lines": "game_date", "box_rows": "game_date", "page_store": "page_date"}

# Rosters look back 28 days from a slate, ratings and the day before's defense scores 17.
HISTORY_DAYS = 28


class Landed:
    """Lazy access to the landed tables below one root folder.

    With ``start`` or ``end``, slate tables hold only slates of that range, both
    ends included.  Result tables hold the same days and ``history`` days before
    ``start``.  The limits are plain filters on the date columns, so they reach
    the scans.
    """

    def __init__(
        self, spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None, history: int = 0
    ):
        self.spark = spark
        self.root = root
        self.start = start
        self.end = end
        self.history = history
        self.kept: dict[str, DataFrame] = {}  # results that several steps of a job share

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        table = read_table(self.spark, self.root, name)
        if name in SLATE_TABLES:
            return table.where(in_range(SLATE_TABLES[name], self.start, self.end))
        if name in RESULT_TABLES:
            first = self.start - dt.timedelta(days=self.history) if self.start else None
            return table.where(in_range(RESULT_TABLES[name], first, self.end))
        return table

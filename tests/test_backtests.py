"""Replayed slates, lineups in hindsight, and the two result sites against each other."""

import contextlib
import datetime as dt
import io
import os

import pytest

from courtline.operators import reconcile
from courtline.plans import queries

DAY = dt.date(2026, 1, 5)
FIRST, MIDDLE, LAST = dt.date(2025, 10, 27), dt.date(2025, 10, 29), dt.date(2025, 10, 31)


def _rows(df):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()), key=str)


def test_every_status_of_reconciled_results(spark):
    """One made-up day with a game that agrees, one that differs, one without a page and a page without a game."""
    games = [(1, DAY, h, a, hs, as_) for h, a, hs, as_ in (("BOS", "NYK", 30, 12), ("BRK", "MIA", 30, 13), ("LAL", "GSW", 99, 98))]
    page = [("A", "30:00", "10", 0), ("B", None, "2", 0), ("Team Totals", "240", "12", 0), ("C", "12:00", "30", 2), ("D", "Did Not Play", "Did Not Play", 2), ("E", "1:00", None, 2)]
    older = [("A", "30:00", "99", 0)]
    rows = [
        (1, DAY, home, 4, table, n, name, mp, pts, None, None, None, None, None, dt.datetime(2026, 1, 6, hour))
        for home in ("BOS", "BKN", "DEN")
        for hour, lines in ((8, older), (9, page), (9, page))
        for n, (name, mp, pts, table) in enumerate(lines)
    ]
    schema = (
        "league BIGINT, game_date DATE, home STRING, n_tables INT, table_no INT, row_no INT, starters STRING, mp STRING, "
        "pts STRING, trb STRING, ast STRING, stl STRING, blk STRING, tov STRING, fetched_at TIMESTAMP"
    )
    played = spark.createDataFrame(games, "league BIGINT, game_date DATE, home STRING, away STRING, home_score INT, away_score INT")
    got = {r.home: tuple(r)[3:] for r in reconcile.reconcile_results(played, spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        "BOS": (30, 12, 30, 12, "ok"),
        "BRK": (30, 13, 30, 12, "differs"),
        "LAL": (99, 98, None, None, "no_page"),
        "DEN": (None, None, 30, 12, "no_game"),
    }

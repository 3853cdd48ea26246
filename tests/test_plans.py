"""Physical plans: no pairwise joins, filters and column pruning reach the scans, shuffles are reused."""

import contextlib
import inspect
import io

import pytest

from courtline.plans import queries
from tests.conftest import sf_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_date_range_reaches_the_scans(spark):
    plan = _plan(queries.stat_range(spark, sf_dir("sf0.001")))
    lines = plan.splitlines()
    # every scan of a dated table (box rows, scoreboard lines) carries the range
    dated = [lines[i] for i, line in enumerate(lines) if line.startswith("ReadSchema") and "game_date" in line]
    pushed = [lines[i - 1] for i, line in enumerate(lines) if line.startswith("ReadSchema") and "game_date" in line]
    assert len(dated) == 2
    assert all("GreaterThanOrEqual(game_date,2025-11-01)" in p and "LessThanOrEqual(game_date,2025-12-15)" in p for p in pushed)


def test_unused_box_cells_are_not_read(spark):
    plan = _plan(queries.ingest_box_scores(spark, sf_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "starters" in line]
    assert schemas and not any("plus_minus" in s or "fg_pct" in s for s in schemas)


def test_latest_box_rows_take_one_scan_and_combine_before_the_shuffle(spark):
    plan = _plan(queries.latest_box_pages(spark, sf_dir("sf0.001")))
    assert plan.count("ReadSchema") == 1 and "Join" not in plan
    steps = [line.split(") ")[1].strip() for line in plan.splitlines() if line.startswith("(")]
    assert steps.index("HashAggregate") < steps.index("Exchange")


def test_player_games_shuffle_the_box_rows_once(spark):
    plan = _plan(queries.ingest_box_scores(spark, sf_dir("sf0.001")))
    blocks = [block for block in plan.split("\n\n") if "Exchange" in block.splitlines()[0] and "mp#" in block]
    assert len([block for block in blocks if "hashpartitioning" in block]) == 1

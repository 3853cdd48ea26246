"""Lineup files made outdated by later fetches: each slate worked out on its own, and late corrections."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.operators import box, games, outdated
from courtline.plans import queries
from courtline.sources.landed import Landed
from tests.conftest import sf_dir


def one_by_one(t, saves):
    """The same answer from two whole ingests per slate."""
    out = {}
    for league, day, saved_at in saves:
        window = (F.col("league") == league) & F.col("game_date").between(day - dt.timedelta(days=28), day - dt.timedelta(days=1))
        views = []
        for known in (F.lit(True), F.col("fetched_at") <= F.lit(saved_at)):
            day_games = games.scoreboard_games(t.scoreboard_lines.where(window & known), t.team_map)
            players = box.ingest_box_scores(t.box_rows.where(window & known), day_games)
            views.append(({(r.game_date, r.home): r for r in day_games.collect()}, {(r.game_date, r.team, r.player): r for r in players.collect()}))
        counts = [sum(now.get(k) != then.get(k) for k in now.keys() | then.keys()) for now, then in zip(*views)]
        pool = t.projection_rows.where((F.col("league") == league) & (F.col("slate_date") == day) & (F.col("fetched_at") > F.lit(saved_at))).count() > 0
        if pool or any(counts):
            out[(league, day)] = (pool, *counts)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_slate_equals_two_whole_ingests(spark, folder):
    root = sf_dir(folder)
    t = Landed(spark, root)
    saves = t.saved_lineups.groupBy("league", "slate_date").agg(F.max("saved_at")).orderBy("league", "slate_date").collect()
    some = [tuple(r) for r in saves[:: max(1, len(saves) // 5)]]
    got = {(r.league, r.slate_date): (r.new_pool, r.games, r.player_games) for r in queries.outdated_lineups(spark, root).collect()}
    expected = one_by_one(t, some)
    assert {k: v for k, v in got.items() if k in {(league, day) for league, day, _ in some}} == expected


def test_late_corrections_count_and_late_copies_do_not(spark):
    t = Landed(spark, sf_dir("sf0.001"))
    save = t.saved_lineups.groupBy("league", "slate_date").agg(F.max("saved_at").alias("saved_at")).orderBy(F.desc("slate_date")).first()
    saved = t.saved_lineups.where((F.col("league") == save.league) & (F.col("slate_date") == save.slate_date))
    before = F.col("fetched_at") <= F.lit(save.saved_at)
    rows, lines, pool = t.box_rows.where(before), t.scoreboard_lines.where(before), t.projection_rows.where(before)
    player = box.ingest_box_scores(rows, games.scoreboard_games(lines, t.team_map)).where(F.col("loc") == "Home").orderBy("game_date", "player").first()
    page = rows.where((F.col("league") == save.league) & (F.col("game_date") == player.game_date) & (F.col("home") == player.team))
    later = page.withColumn("fetched_at", F.lit(save.saved_at + dt.timedelta(hours=1)))
    find = lambda box_rows: [tuple(r)[3:] for r in outdated.outdated_lineups(saved, pool, box_rows, lines, t.team_map).collect()]
    assert find(rows) == [] and find(rows.unionByName(later)) == []
    corrected = later.withColumn("trb", F.when(F.col("starters") == player.player, F.lit("99")).otherwise(F.col("trb")))
    assert find(rows.unionByName(corrected)) == [(False, 0, 1)]


def test_only_pages_that_a_later_fetch_concerns_are_worked_out_again(spark):
    day, saved_at = dt.date(2026, 1, 1), dt.datetime(2026, 1, 2, 12)
    early, late = saved_at - dt.timedelta(hours=9), saved_at + dt.timedelta(hours=9)
    team_map = spark.createDataFrame([("Boston", "BOS"), ("Miami", "MIA"), ("Denver", "DEN"), ("Utah", "UTA")], "city STRING, code STRING")
    days = spark.createDataFrame([(1, day, day + dt.timedelta(days=1), saved_at)], "league BIGINT, game_date DATE, slate_date DATE, saved_at TIMESTAMP")
    rows = spark.createDataFrame([(1, day, "BOS", early), (1, day, "BOS", late), (1, day, "DEN", early)], "league BIGINT, game_date DATE, home STRING, fetched_at TIMESTAMP")

    def found(second, fetched_at):
        listed = [(0, "Miami"), (0, "Boston"), (3, second), (3, "Denver")]
        lines = spark.createDataFrame([(1, day, t, c, fetched_at) for t, c in listed], "league BIGINT, game_date DATE, table_no INT, city STRING, fetched_at TIMESTAMP")
        return sorted(r.page_home for r in outdated._late_pages(days, rows, lines, team_map).collect())

    assert found("Utah", early) == ["BOS"]
    assert found("Utah", late) == ["BOS", "DEN"]
    assert found("Boston", early) == ["BOS", "DEN"]  # results of one team from two pages

"""Named jobs over a folder of landed tables.

Each job takes a session and the folder holding the landed Parquet tables
and returns its result as a DataFrame (nothing is collected).  The building
blocks at the top are functions of one ``Landed`` set of tables, shared by
the jobs and by ``courtline.plans.jobs``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.names import with_name_key
from courtline.operators import (
    archetypes,
    backtests,
    box,
    games,
    outdated,
    projections,
    reconcile,
)
from courtline.session import checkpoint_root, compute_once, work_path
from courtline.sources.landed import HISTORY_DAYS, Landed, in_range
from courtline.streaming import ingest as streams


# ---------------------------------------------------------------- helpers

def _games(t: Landed) -> DataFrame:
    return t.kept["games"] if "games" in t.kept else games.scoreboard_games(t.scoreboard_lines, t.team_map)


def _team_games(t: Landed) -> DataFrame:
    return games.team_game_rows(_games(t))


def _player_games(t: Landed) -> DataFrame:
    return t.kept["player_games"] if "player_games" in t.kept else box.ingest_box_scores(t.box_rows, _games(t))


def player_games_of(t: Landed) -> DataFrame:
    """Scored player-games of the landed tables."""
    return _player_games(t)


def _team_game_fp(t: Landed) -> DataFrame:
    return box.team_game_fp(_team_games(t), box.team_fp_totals(_player_games(t)))


def _slates(t: Landed) -> DataFrame:
    """(league, as_of) for every slate date with landed projections."""
    return t.projection_rows.select("league", F.col("slate_date").alias("as_of")).distinct()


def _pool(t: Landed) -> DataFrame:
    return t.kept["pool"] if "pool" in t.kept else projections.ingest_projections(t.projection_rows)


def _keyed_games(t: Landed) -> DataFrame:
    """Player-games with the player's name key."""
    return with_name_key(_player_games(t), "player", t.name_aliases)


def _history(t: Landed) -> DataFrame:
    return games.game_history(_team_games(t), _slates(t))


def _keep(t: Landed, *names: str) -> Landed:
    """Work out ``games``, ``player_games`` or ``pool`` once and store them, for jobs with several steps that read them."""
    steps = {"games": _games, "player_games": _player_games, "pool": _pool}
    for name in names:
        t.kept[name] = compute_once(steps[name](t), name.replace("_", "-"))
    return t


# ---------------------------------------------------------------- games

def scoreboard_games(spark: SparkSession, root: str) -> DataFrame:
    """One row per played game with home and away codes and final scores."""
    return _games(Landed(spark, root))


def team_game_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every game as two team-game rows, one per side."""
    return _team_games(Landed(spark, root))


def game_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of games per league and day."""
    return games.game_count(_games(Landed(spark, root)))


def team_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean points scored and allowed per team over all its games."""
    return games.team_means(_team_games(Landed(spark, root)))


def missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Season days of each league with no stored scoreboard line."""
    return games.missing_dates(Landed(spark, root).scoreboard_lines)


def game_history(spark: SparkSession, root: str) -> DataFrame:
    """For each slate, the team-games of the 16 days before it."""
    return _history(Landed(spark, root))


def reconcile_results(spark: SparkSession, root: str) -> DataFrame:
    """Games and box-score pages next to each other, with what is missing or differs."""
    t = Landed(spark, root)
    return reconcile.reconcile_results(_games(t), t.box_rows)


# ---------------------------------------------------------------- box scores

def drop_summary_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed box rows without the 'Reserves' and 'Team Totals' rows."""
    rows = Landed(spark, root).box_rows
    return box.drop_summary_rows(rows).select(
        "league", "game_date", "home", "fetched_at", "table_no", "row_no", "starters", "mp", "pts"
    )


def drop_inactive(spark: SparkSession, root: str) -> DataFrame:
    """Landed box rows without players who did not take part."""
    rows = Landed(spark, root).box_rows
    return box.drop_inactive(rows).select(
        "league", "game_date", "home", "fetched_at", "table_no", "row_no", "starters", "mp"
    )


def fantasy_points(spark: SparkSession, root: str) -> DataFrame:
    """Fantasy points of every played row of the current fetches."""
    return box.fantasy_points(Landed(spark, root).box_rows)


def box_score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current box rows tagged with side, team and opponent."""
    t = Landed(spark, root)
    return box.box_score_rows(t.box_rows, _games(t))


def ingest_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scored, typed player-game rows."""
    return _player_games(Landed(spark, root))


def box_ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current box rows that ingest rejects, with the reason."""
    t = Landed(spark, root)
    return box.box_ingest_quarantine(t.box_rows, _games(t))


def latest_box_pages(spark: SparkSession, root: str) -> DataFrame:
    """The current box-score table: latest fetch of every page."""
    return box.latest_box_pages(Landed(spark, root).box_rows).select(
        "league", "game_date", "home", "table_no", "row_no", "n_tables", "starters", "mp", "pts", "trb", "fetched_at"
    )


STAT_RANGE_START = dt.date(2025, 11, 1)
STAT_RANGE_END = dt.date(2025, 12, 15)


def stat_range(spark: SparkSession, root: str, start: dt.date = STAT_RANGE_START, end: dt.date = STAT_RANGE_END) -> DataFrame:
    """Scored player-games with start <= game_date <= end.

    The range is applied to the landed scans, so Parquet row groups outside it
    are skipped.  A page's rows and its game share the page's date.
    """
    t = Landed(spark, root)
    in_range = F.col("game_date").between(F.lit(start), F.lit(end))
    day_games = games.scoreboard_games(t.scoreboard_lines.where(in_range), t.team_map)
    rows = box.ingest_box_scores(t.box_rows.where(in_range), day_games)
    return rows.select("league", "game_date", "team", "player", "opp", "loc", "fp")


def team_fp_totals(spark: SparkSession, root: str) -> DataFrame:
    """Fantasy points per league, day and team."""
    return box.team_fp_totals(_player_games(Landed(spark, root)))


def team_game_fp(spark: SparkSession, root: str) -> DataFrame:
    """Team-games with the fantasy points the offense produced."""
    return _team_game_fp(Landed(spark, root))


def team_fp_allowed(spark: SparkSession, root: str) -> DataFrame:
    """Mean fantasy points per game scored by each team and allowed by its defense."""
    return games.side_means(_team_game_fp(Landed(spark, root)), "fp", "fp_scored", "fp_allowed")


# ---------------------------------------------------------------- projections and rosters

def ingest_projections(spark: SparkSession, root: str) -> DataFrame:
    """Typed player pool of each slate's latest projection fetch."""
    return _pool(Landed(spark, root))


def parse_player_cells(spark: SparkSession, root: str) -> DataFrame:
    """Distinct projection player cells split into their fields."""
    return projections.parse_player_cells(Landed(spark, root).projection_rows)


def parse_salaries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct salary texts read as whole dollars."""
    return projections.parse_salaries(Landed(spark, root).projection_rows)


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Every player name seen on either site and its shared join key."""
    t = Landed(spark, root)
    return projections.normalize_names(t.box_rows, t.projection_rows, t.name_aliases)


def translate_team_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every team code used by the sites and its canonical code."""
    t = Landed(spark, root)
    return projections.translate_team_codes(t.team_map, t.projection_rows, t.saved_lineups)


# ---------------------------------------------------------------- saved lineups


def outdated_lineups(spark: SparkSession, root: str) -> DataFrame:
    """Saved lineup files that later fetches have made outdated, with what has changed."""
    checkpoint_root(spark)
    t = Landed(spark, root)
    return outdated.outdated_lineups(t.saved_lineups, t.projection_rows, t.box_rows, t.scoreboard_lines, t.team_map)


# ---------------------------------------------------------------- lineups


# ---------------------------------------------------------------- ratings and features


def projection_accuracy(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """How far the projections of every stat were off, for slates from ``start`` to ``end``."""
    t = Landed(spark, root, start, end)
    return backtests.projection_accuracy(_pool(t), _player_games(t), t.name_aliases)


# ---------------------------------------------------------------- archetypes

def _moments(t: Landed) -> DataFrame:
    return archetypes.player_moments(_player_games(t))


def _profiles(t: Landed) -> DataFrame:
    return archetypes.player_profiles(_player_games(t))


def _unit_profiles(t: Landed) -> DataFrame:
    return archetypes.normalize_profiles(_profiles(t), archetypes.qualified_players(_moments(t)))


def _archetypes(t: Landed) -> DataFrame:
    return archetypes.player_archetypes(_profiles(t), _unit_profiles(t))


def _zscores(t: Landed) -> DataFrame:
    return archetypes.player_zscore(_player_games(t), _moments(t))


def player_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each player's games played and average line."""
    return _profiles(Landed(spark, root))


def player_moments(spark: SparkSession, root: str) -> DataFrame:
    """Each player's mean and sample deviation of fantasy points."""
    return _moments(Landed(spark, root))


def player_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Each performance in units of the player's own deviation from their mean."""
    return _zscores(Landed(spark, root))


def qualified_players(spark: SparkSession, root: str) -> DataFrame:
    """Players averaging more than 15 fantasy points per game."""
    return archetypes.qualified_players(_moments(Landed(spark, root)))


def normalize_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length average line of every qualified player."""
    return _unit_profiles(Landed(spark, root))


def reduce_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Five-component principal projection of the unit profiles, per league."""
    return archetypes.reduce_profiles(_unit_profiles(Landed(spark, root)))


def player_archetypes(spark: SparkSession, root: str) -> DataFrame:
    """Seven archetypes per league from clustering; -1 for every other player."""
    return _archetypes(_keep(Landed(spark, root), "player_games"))


def archetype_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit the archetype model, save it, load it back and label every profiled player with it."""
    t = _keep(Landed(spark, root), "player_games")
    path = model_path or work_path(spark, "archetype-model")
    archetypes.ArchetypeModel.fit(_unit_profiles(t)).save(path)
    model = archetypes.ArchetypeModel.load(spark, path)
    return model.label(_profiles(t), _unit_profiles(t))


def median_performance(spark: SparkSession, root: str) -> DataFrame:
    """Median per-player z-score per opponent and archetype (-1 included)."""
    t = _keep(Landed(spark, root), "player_games")
    return archetypes.median_performance(_zscores(t), _archetypes(t)).select("league", "opp", "cat", "perf")


def defense_vs_archetype(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """How each opponent shifts each archetype's output: median z-score and games counted.

    Players' averages, archetypes and performances all come from the games from ``start`` to ``end``.
    """
    t = _keep(Landed(spark, root, start, end), "player_games")
    return archetypes.median_performance(_zscores(t), _archetypes(t))


# ---------------------------------------------------------------- stored pages


# ---------------------------------------------------------------- streams

def stream_scoreboard_games(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the games stream over everything landed so far and return the maintained games table."""
    t = Landed(spark, root)
    store = store or work_path(spark, "stream-scoreboard-games")
    streams.start_scoreboard_games(spark, root, t.team_map, store, f"{store}/_checkpoint").awaitTermination()
    return streams.read_games(spark, store)


def stream_box_scores(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the player-game stream over everything landed so far and return the maintained table."""
    t = Landed(spark, root)
    store = store or work_path(spark, "stream-box-scores")
    streams.start_box_scores(spark, root, t.team_map, store, f"{store}/_checkpoint").awaitTermination()
    return streams.read_player_games(spark, store)


def stream_projections(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the projection stream over everything landed so far and return the maintained pool."""
    store = store or work_path(spark, "stream-projections")
    streams.start_projections(spark, root, store, f"{store}/_checkpoint").awaitTermination()
    return streams.read_pool(spark, store)


# ---------------------------------------------------------------- the daily run

def daily_slate_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the daily job for every league's newest slate; returns that slate's lineups with features."""
    from courtline.plans.jobs import daily_slate_run as run

    return run(spark, root, out or work_path(spark, "daily-slate-run"))


def backfill_slates(
    spark: SparkSession, root: str, out: str | None = None, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Replay all past slates and return their lineups with features and real points."""
    from courtline.plans import jobs

    out = out or work_path(spark, "backfill")
    jobs.backfill_slates_job(spark, root, out, start, end)
    return jobs.replayed_slates(spark, out, start, end)


# ---------------------------------------------------------------- ingest diagnostics

def box_quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected box-score rows per league, day and reason."""
    return box_ingest_quarantine(spark, root).groupBy("league", "game_date", "reason").agg(
        F.count(F.lit(1)).alias("rows")
    )

"""Jobs that store their results as dated datasets.

Each job reads the landed tables below ``root`` and writes below ``out``,
replacing only the (league, date) partitions it processed, so reruns are safe.
``start`` and ``end`` limit a job to the dates between them, both included.
``daily_slate_run`` chains the jobs for one day per league, ``backfill_slates_job``
for every slate of a range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from courtline.functions.names import with_name_key
from courtline.operators import box, features, games, lineups, pages, projections, ratings, rosters, saved
from courtline.operators.fetches import latest_distinct_fetch
from courtline.plans import queries
from courtline.session import checkpoint_root, compute_once
from courtline.sources.daily import append_daily, covered_days, read_daily, union_batches, write_daily
from courtline.sources.landed import HISTORY_DAYS, SCHEMAS, Landed, in_range
from courtline.streaming.ingest import PLAYER_GAMES, PROJECTIONS  # stored alike by jobs and streams

QUARANTINE = "league BIGINT, game_date DATE, home STRING, table_no INT, row_no INT, starters STRING, mp STRING, reason STRING"
TEAM_GAMES = "league BIGINT, game_date DATE, offense STRING, defense STRING, score INT"
ROSTERS = "league BIGINT, as_of DATE, player STRING, team STRING"
RATINGS = "league BIGINT, as_of DATE, team STRING, ortg DOUBLE, drtg DOUBLE"
DEFENSE_SCORES = "league BIGINT, as_of DATE, defense STRING, drtg DOUBLE"
LINEUPS = (
    "league BIGINT, slate_date DATE, round INT, name STRING, pos STRING, team STRING, opp STRING, "
    "player_team STRING, loc STRING, fp DOUBLE, cost INT"
)
FEATURES = (
    "league BIGINT, slate_date DATE, round INT, name STRING, team STRING, opp STRING, fp DOUBLE, cost INT, "
    "ortg DOUBLE, drtg DOUBLE, games DOUBLE, l_ortg DOUBLE, l_drtg DOUBLE, dscore DOUBLE"
)


# ---------------------------------------------------------------- ingest

def ingest_box_scores_job(
    spark: SparkSession, root: str, out: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Ingest box scores of ``start .. end`` into ``<out>/player_games``; quarantine rejects.

    Returns the quarantine counts per league, date and reason.  Only the dates
    with landed rows in the range are replaced.
    """
    t = Landed(spark, root, start, end)
    rows = t.box_rows
    day_games = games.scoreboard_games(t.scoreboard_lines, t.team_map)
    processed = rows.select("league", "game_date").distinct()
    write_daily(box.ingest_box_scores(rows, day_games), f"{out}/player_games", "game_date", processed)
    write_daily(box.box_ingest_quarantine(rows, day_games), f"{out}/quarantine", "game_date", processed)
    stored = read_daily(spark, f"{out}/quarantine", QUARANTINE, "game_date", start, end)
    return stored.groupBy("league", "game_date", "reason").agg(F.count(F.lit(1)).alias("rows"))


def ingest_projections_job(
    spark: SparkSession, root: str, out: str, start: dt.date | None = None, end: dt.date | None = None
) -> None:
    """Typed pool per slate into ``<out>/projections``, replacing only the slates landed."""
    rows = Landed(spark, root, start, end).projection_rows
    processed = rows.select("league", "slate_date").distinct()
    write_daily(projections.ingest_projections(rows), f"{out}/projections", "slate_date", processed)


def merge_box_pages_job(spark: SparkSession, root: str, store: str) -> None:
    """Add landed box rows that the store lacks, each page and fetch with its own rows.

    Stored rows stay as they are, and ``current_box_pages`` picks the latest
    fetch.  A run that stopped half way is completed by the next one, and a
    repeated run adds nothing.
    """
    incoming = Landed(spark, root).box_rows.distinct()
    slot = [*box.PAGE_KEYS, *box.SLOT_KEYS, "fetched_at"]
    stored = _read_or_empty(spark, store, SCHEMAS["box_rows"], "game_date").select(*slot)
    append_daily(incoming.join(stored, slot, "left_anti"), store, "game_date")


def current_box_pages(spark: SparkSession, store: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The latest fetch of every page that ``merge_box_pages_job`` has stored, from ``start`` to ``end``."""
    return latest_distinct_fetch(read_daily(spark, store, SCHEMAS["box_rows"], "game_date", start, end), box.PAGE_KEYS)


def page_box_scores_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Score stored box pages into ``<out>/player_games`` for days without landed box rows.

    Returns the number of error pages without a table, per league and day.
    """
    checkpoint_root(spark)
    t = Landed(spark, root)
    landed = t.box_rows.select("league", "game_date").distinct()
    rows = pages.box_page_rows(t.page_store).join(landed, ["league", "game_date"], "left_anti").checkpoint()
    scored = box.player_games(rows, pages.page_scoreboard_games(t.page_store, t.team_map))
    write_daily(scored, f"{out}/player_games", "game_date", rows.select("league", "game_date").distinct())
    return pages.skipped_box_pages(t.page_store)


def refresh_game_history_job(spark: SparkSession, root: str, history: str) -> None:
    """Add team-games of (league, day)s the stored history lacks.

    Landed scoreboard lines come first; stored scoreboard pages fill days with
    no landed lines.  Days already stored are never rewritten, so a rerun adds
    nothing.  The first run creates the history.
    """
    t = Landed(spark, root)
    landed = games.team_game_rows(games.scoreboard_games(t.scoreboard_lines, t.team_map))
    from_pages = games.team_game_rows(pages.page_scoreboard_games(t.page_store, t.team_map))
    incoming = games.refresh_game_history(landed, from_pages)
    stored = _read_or_empty(spark, history, TEAM_GAMES, "game_date")
    new_days = (
        incoming.select("league", "game_date").distinct()
        .join(stored.select("league", "game_date").distinct(), ["league", "game_date"], "left_anti")
        .checkpoint(eager=True)
    )
    write_daily(incoming.join(new_days, ["league", "game_date"], "left_semi"), history, "game_date", new_days)


def _read_or_empty(spark: SparkSession, path: str, schema: str, date_col: str) -> DataFrame:
    try:
        return read_daily(spark, path, schema, date_col)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing stored yet


# ---------------------------------------------------------------- per-date model inputs

def update_rosters_job(
    spark: SparkSession, root: str, out: str, start: dt.date | None = None, end: dt.date | None = None
) -> None:
    """One roster per slate date into ``<out>/rosters``."""
    t = Landed(spark, root, start, end, HISTORY_DAYS)
    slates = t.projection_rows.select("league", F.col("slate_date").alias("as_of")).distinct()
    keyed = with_name_key(box.ingest_box_scores(t.box_rows, games.scoreboard_games(t.scoreboard_lines, t.team_map)), "player", t.name_aliases)
    write_daily(rosters.update_rosters(keyed, slates), f"{out}/rosters", "as_of", slates)


def team_ratings_job(
    spark: SparkSession, root: str, out: str, start: dt.date | None = None, end: dt.date | None = None
) -> None:
    """Ratings fitted on each slate's 16-day history into ``<out>/ratings`` (one as-of date each)."""
    t = Landed(spark, root, start, end, HISTORY_DAYS)
    slates = t.projection_rows.select("league", F.col("slate_date").alias("as_of")).distinct()
    history = games.game_history(games.team_game_rows(games.scoreboard_games(t.scoreboard_lines, t.team_map)), slates)
    write_daily(ratings.team_ratings_all_dates(history), f"{out}/ratings", "as_of", slates)


def fp_defense_scores_job(
    spark: SparkSession, root: str, out: str, start: dt.date | None = None, end: dt.date | None = None
) -> None:
    """Defense scores per game day into ``<out>/defense_scores`` (one file set per as-of date)."""
    t = Landed(spark, root, start, end, HISTORY_DAYS)
    day_games = games.scoreboard_games(t.scoreboard_lines, t.team_map)
    totals = box.team_fp_totals(box.ingest_box_scores(t.box_rows, day_games))
    days = day_games.select("league", F.col("game_date").alias("as_of")).where(in_range("as_of", start, end)).distinct()
    scores = ratings.fp_defense_scores(box.team_game_fp(games.team_game_rows(day_games), totals), days)
    write_daily(scores, f"{out}/defense_scores", "as_of", days)


def generate_lineups_job(
    spark: SparkSession, root: str, out: str, rounds: int = lineups.ROUNDS, start: dt.date | None = None, end: dt.date | None = None
) -> None:
    """Lineup file per slate into ``<out>/lineups``.

    A slate's rounds are computed by one task and its partition is replaced
    only at job commit, so a stopped run never leaves partial rounds.
    """
    t = Landed(spark, root, start, end, HISTORY_DAYS)
    slates = t.projection_rows.select("league", "slate_date").distinct()
    write_daily(lineups.generate_lineups(queries.lineup_pool(t), rounds), f"{out}/lineups", "slate_date", slates)


def predicted_lineups_job(
    spark: SparkSession, root: str, out: str, start: dt.date | None = None, end: dt.date | None = None
) -> None:
    """Lineups by predicted points into ``<out>/predicted_lineups``, one folder per slate."""
    slates = Landed(spark, root, start, end).projection_rows.select("league", "slate_date").distinct()
    write_daily(queries.predicted_lineups(spark, root, start, end), f"{out}/predicted_lineups", "slate_date", slates)


def build_features_job(
    spark: SparkSession, root: str, out: str, start: dt.date | None = None, end: dt.date | None = None
) -> None:
    """Feature table per slate date into ``<out>/features``."""
    t = Landed(spark, root, start, end, HISTORY_DAYS)
    rows = queries.lineup_features(t).select(*features.BUILD_FEATURES_COLUMNS)
    slates = t.saved_lineups.select("league", "slate_date").distinct()
    write_daily(rows, f"{out}/features", "slate_date", slates)


EVALUATION = (
    "league BIGINT, slate_date DATE, round INT, name STRING, team STRING, opp STRING, player_team STRING, "
    "loc STRING, fp DOUBLE, actual DOUBLE"
)


def projected_vs_actual_job(
    spark: SparkSession, root: str, out: str, start: dt.date | None = None, end: dt.date | None = None
) -> None:
    """Saved lineups with actual points into ``<out>/evaluation``, one folder per slate date.

    Rows are written by slate date, then name, then round.
    """
    t = Landed(spark, root, start, end)
    compared = features.projected_vs_actual(
        saved.latest_saved_lineups(t.saved_lineups), queries.player_games_of(t), t.name_aliases
    )
    write_daily(compared, f"{out}/evaluation", "slate_date", sort_by=["name", "round"])


# ---------------------------------------------------------------- all steps of a slate

def _slate_work(
    results: DataFrame, team_games: DataFrame, pool: DataFrame, slates: DataFrame, score_days: DataFrame, aliases: DataFrame
) -> dict[str, DataFrame]:
    """Rosters, ratings, defense scores, lineups and their features of all slates.

    ``results`` are scored player-games and ``team_games`` the games of the days
    before the slates; each step takes only those before a slate's own date.
    ``slates`` and ``score_days``, the days that get defense scores, have league
    and as_of.
    """
    roster = rosters.update_rosters(with_name_key(results, "player", aliases), slates)
    scores = compute_once(ratings.fp_defense_scores(box.team_game_fp(team_games, box.team_fp_totals(results)), score_days), "defense-scores")
    slate_ratings = compute_once(ratings.team_ratings_all_dates(games.game_history(team_games, slates)), "ratings")
    prepared = projections.prepare_projections(pool, roster, aliases)
    picked = compute_once(lineups.generate_lineups(lineups.lineup_pool(prepared)), "lineups")
    context = features.slate_context(pool, slate_ratings)
    return {
        "rosters": roster,
        "ratings": slate_ratings,
        "defense_scores": scores,
        "lineups": picked,
        "features": features.attach_features(picked, context, scores).select(*features.BUILD_FEATURES_COLUMNS),
    }


def backfill_slates_job(
    spark: SparkSession,
    root: str,
    out: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    skip_done: bool = False,
) -> None:
    """Replay every past slate from ``start`` to ``end`` as if it were the day itself.

    Rosters, ratings, defense scores, lineups, features and evaluation are
    written below ``out``, one folder per date, and only dates of the range are
    replaced.  A slate sees only games before its date, so ranges can be run in
    any order and cut anywhere.  The evaluation is written last: with
    ``skip_done`` a run after a stop leaves out the slates that have one.
    """
    checkpoint_root(spark)
    t = Landed(spark, root, start, end, HISTORY_DAYS)
    landed = t.projection_rows
    if skip_done:
        done = covered_days(spark, f"{out}/evaluation", "slate_date")
        landed = landed.join(done, ["league", "slate_date"], "left_anti") if done is not None else landed
    pool = compute_once(projections.ingest_projections(landed), "pool")
    slates = landed.select("league", "slate_date").distinct().checkpoint()
    day_games = compute_once(games.scoreboard_games(t.scoreboard_lines, t.team_map), "games")
    results = compute_once(box.ingest_box_scores(t.box_rows, day_games), "player-games")
    days = day_games.select("league", F.col("game_date").alias("as_of")).distinct()
    as_of = slates.withColumnRenamed("slate_date", "as_of")
    work = _slate_work(results, games.team_game_rows(day_games), pool, as_of, days, t.name_aliases)

    scored = days.where(in_range("as_of", start, end))
    write_daily(work["rosters"], f"{out}/rosters", "as_of", as_of)
    write_daily(work["ratings"], f"{out}/ratings", "as_of", as_of)
    write_daily(work["defense_scores"].where(in_range("as_of", start, end)), f"{out}/defense_scores", "as_of", scored)
    write_daily(work["lineups"], f"{out}/lineups", "slate_date", slates)
    write_daily(work["features"], f"{out}/features", "slate_date", slates)
    compared = features.projected_vs_actual(work["lineups"], results, t.name_aliases)
    write_daily(compared, f"{out}/evaluation", "slate_date", slates)


def replayed_slates(spark: SparkSession, out: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Backfilled lineups with their features and the points really scored, from ``start`` to ``end``."""
    key = ["league", "slate_date", "round", "name"]
    stored = lambda name, schema: read_daily(spark, f"{out}/{name}", schema, "slate_date", start, end)
    context = stored("features", FEATURES).select(*key, "ortg", "drtg", "games", "l_ortg", "l_drtg", "dscore")
    actual = stored("evaluation", EVALUATION).select(*key, "actual")
    return stored("lineups", LINEUPS).join(context, key, "left").join(actual, key, "left").select(
        *key, "pos", "team", "opp", "player_team", "loc", "fp", "cost", "ortg", "drtg", "games", "l_ortg", "l_drtg", "dscore", "actual"
    )


# ---------------------------------------------------------------- the daily run

def _window(df: DataFrame, date_col: str, run_dates: DataFrame, days_before: int, days_after: int = 0) -> DataFrame:
    """Rows dated from ``run_date - days_before`` to ``run_date + days_after`` of their league."""
    d = F.col(date_col)
    return df.join(run_dates, "league").where(
        (d >= F.date_sub("run_date", days_before)) & (d <= F.date_add("run_date", days_after))
    ).drop("run_date")


def run_dates_of(t: Landed) -> DataFrame:
    """Each league's newest slate date, landed or stored as a page."""
    landed = t.projection_rows.select("league", F.col("slate_date").alias("d"))
    stored = t.page_store.where(F.col("kind") == "projection").select("league", F.col("page_date").alias("d"))
    return landed.unionByName(stored).groupBy("league").agg(F.max("d").alias("run_date"))


def daily_slate_run(spark: SparkSession, root: str, out: str, run_dates: DataFrame | None = None) -> DataFrame:
    """The daily entry point for every league at once.

    For each league's run date D (default: its newest slate): ingest D-1's
    results (landed rows, or stored pages for days not landed), refresh the
    game history, rosters as of D and defense scores as of D-1, ingest D's
    projections, then write D's lineups and their features.  Only the days that
    the run needs are read.  Returns D's lineups with their features.
    """
    checkpoint_root(spark)
    run_dates = run_dates if run_dates is not None else run_dates_of(Landed(spark, root))
    run_dates = run_dates.checkpoint()
    first, last = run_dates.agg(F.min("run_date"), F.max("run_date")).first()
    t = Landed(spark, root, first, last, HISTORY_DAYS)
    yesterday = run_dates.select("league", F.date_sub("run_date", 1).alias("game_date"))
    today = run_dates.select("league", F.col("run_date").alias("slate_date"))

    # results and games of the window, landed first, stored pages for missing days
    lines = _window(t.scoreboard_lines, "game_date", run_dates, HISTORY_DAYS)
    landed_games = games.scoreboard_games(lines, t.team_map)
    store = _window(t.page_store.withColumnRenamed("page_date", "game_date"), "game_date", run_dates, HISTORY_DAYS).withColumnRenamed("game_date", "page_date")
    page_games = pages.page_scoreboard_games(store, t.team_map)
    all_games = games.refresh_game_history(games.team_game_rows(landed_games), games.team_game_rows(page_games))
    landed_results = box.ingest_box_scores(_window(t.box_rows, "game_date", run_dates, HISTORY_DAYS), landed_games)
    page_results = pages.page_box_scores(store, page_games).join(
        landed_results.select("league", "game_date").distinct(), ["league", "game_date"], "left_anti"
    )
    results = union_batches([landed_results, page_results]).checkpoint(eager=True)
    write_daily(results.join(yesterday, ["league", "game_date"], "left_semi"), f"{out}/player_games", "game_date", yesterday)
    write_daily(all_games.join(yesterday, ["league", "game_date"], "left_semi"), f"{out}/game_history", "game_date", yesterday)

    # today's projections: landed, or the stored page when none landed
    landed_pool = projections.ingest_projections(t.projection_rows.join(today, ["league", "slate_date"], "left_semi"))
    page_pool = pages.page_projections(store).join(today, ["league", "slate_date"], "left_semi").join(
        landed_pool.select("league", "slate_date").distinct(), ["league", "slate_date"], "left_anti"
    )
    pool = union_batches([landed_pool, page_pool]).checkpoint(eager=True)
    write_daily(pool, f"{out}/projections", "slate_date", today)

    # rosters and ratings as of D, defense scores as of D-1, today's lineups and their features
    as_of_today = today.withColumnRenamed("slate_date", "as_of")
    as_of_yesterday = yesterday.withColumnRenamed("game_date", "as_of")
    work = _slate_work(results, all_games, pool, as_of_today, as_of_yesterday, t.name_aliases)
    write_daily(work["rosters"], f"{out}/rosters", "as_of", as_of_today)
    write_daily(work["defense_scores"], f"{out}/defense_scores", "as_of", as_of_yesterday)
    write_daily(work["lineups"], f"{out}/lineups", "slate_date", today)
    write_daily(work["features"], f"{out}/features", "slate_date", today)
    return read_daily(spark, f"{out}/features", FEATURES, "slate_date").join(today, ["league", "slate_date"], "left_semi")

"""Box-score rows: current fetch, side tagging, filters, scoring and ingest.

A box-score page (league, game_date, home) holds the away table at position 0
and the home table at position ``n_tables / 2``.  Each table has starters, a
'Reserves' label row, reserves and a 'Team Totals' row.  Players who did not
take part carry a status such as 'Did Not Play' in the minutes cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.parsing import WHOLE_NUMBER, starts_inactive, whole_number_or_null
from courtline.functions.scoring import fp_tenths, sum_points, tenths_to_points
from courtline.functions.teams import canonical_team
from courtline.operators.fetches import latest_distinct_fetch

DAY_KEYS = ["league", "game_date"]
PAGE_KEYS = [*DAY_KEYS, "home"]
SLOT_KEYS = ["table_no", "row_no"]
SUMMARY_ROWS = ("Reserves", "Team Totals")
SCORED_STATS = ("pts", "trb", "ast", "stl", "blk", "tov")

PLAYER_GAME_COLUMNS = [
    "league", "game_date", "team", "player", "opp", "loc", "mp",
    "pts", "trb", "ast", "stl", "blk", "tov", "fp",
]


def drop_summary_rows(rows: DataFrame, name_col: str = "starters") -> DataFrame:
    """Remove the 'Reserves' and 'Team Totals' rows (exact, case-sensitive)."""
    return rows.where(~F.col(name_col).isin(*SUMMARY_ROWS))


def drop_inactive(rows: DataFrame, mp_col: str = "mp") -> DataFrame:
    """Remove rows whose minutes cell starts with 'Did' or 'Not'; a null cell stays."""
    return rows.where(~starts_inactive(mp_col))


def stats_unreadable() -> Column:
    """Whether a scored stat cell is neither null nor a whole number."""
    cond = F.lit(False)
    for stat in SCORED_STATS:
        cond = cond | ~whole_number_or_null(stat)
    return cond


# Landed columns the box-score operators use; selecting them first keeps the
# whole-row de-duplication from reading the other stat cells.
USED_COLUMNS = PAGE_KEYS + ["n_tables"] + SLOT_KEYS + ["starters", "mp", *SCORED_STATS, "fetched_at"]


def current_box_rows(box_rows: DataFrame) -> DataFrame:
    """Rows of each page's latest fetch, repeated landings once (used columns only)."""
    return latest_distinct_fetch(box_rows.select(*USED_COLUMNS), PAGE_KEYS, together=DAY_KEYS)


def is_scored() -> Column:
    """Whether a row is a player who took part and whose stats can be read."""
    return ~F.col("starters").isin(*SUMMARY_ROWS) & ~starts_inactive("mp") & ~stats_unreadable()


def typed_stats() -> dict[str, Column]:
    """The scored stats as whole numbers; nulls count 0, and so do cells that are none.

    Only digits are cast: a failed cast costs many times a good one, and every
    inactive player's row has six such cells.
    """
    return {s: F.coalesce(F.when(F.col(s).rlike(WHOLE_NUMBER), F.col(s).try_cast("int")), F.lit(0)) for s in SCORED_STATS}


def score_rows(rows: DataFrame) -> DataFrame:
    """Played rows with typed stats (nulls count 0) and their fantasy points."""
    return rows.where(is_scored()).withColumns(typed_stats()).withColumn("fp", tenths_to_points(fp_tenths()))


def fantasy_points(box_rows: DataFrame) -> DataFrame:
    """Fantasy points of every played row of the current fetches, by row position."""
    return score_rows(current_box_rows(box_rows)).select(
        "league", "game_date", "home", "table_no", "row_no", "starters", "fp"
    )


def tag_sides(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Attach loc, team and opp from the page's game; pages without a game are dropped.

    Table 0 is the away side, table ``n_tables / 2`` the home side; other tables are dropped.
    The few games of a day travel as one list, so the rows are joined by day, as they already lie.
    """
    days = games.groupBy(*DAY_KEYS).agg(F.collect_list(F.struct(F.col("home").alias("_g_home"), F.col("away").alias("_g_away"))).alias("_games"))
    coded = rows.withColumn("_page_home", canonical_team("home")).join(days, DAY_KEYS)
    joined = coded.select("*", F.inline(F.filter("_games", lambda game: game["_g_home"] == F.col("_page_home")))).drop("_games")
    away = F.col("table_no") == 0
    home = F.col("table_no") == F.expr("n_tables div 2")
    tagged = joined.where(away | home).withColumns({
        "loc": F.when(away, F.lit("Away")).otherwise(F.lit("Home")),
        "team": F.when(away, F.col("_g_away")).otherwise(F.col("_g_home")),
        "opp": F.when(away, F.col("_g_home")).otherwise(F.col("_g_away")),
    })
    return tagged.drop("_page_home", "_g_home", "_g_away")


def box_score_rows(box_rows: DataFrame, games: DataFrame) -> DataFrame:
    """Every current row (summary and inactive rows included) with its side, team and opponent."""
    return tag_sides(current_box_rows(box_rows), games).select(
        "league", "game_date", "home", "table_no", "row_no", "starters", "loc", "team", "opp"
    )


def first_of_repeated_names(rows: DataFrame, name_col: str = "player") -> DataFrame:
    """A name repeated within one table keeps its lowest row position."""
    w = Window.partitionBy("league", "game_date", "home", "table_no", name_col).orderBy("row_no")
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def player_games(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Current box rows -> scored, typed player-game rows tagged with their side."""
    scored = score_rows(tag_sides(rows, games)).withColumnRenamed("starters", "player")
    return first_of_repeated_names(scored).select(*PLAYER_GAME_COLUMNS)


def current_players(box_rows: DataFrame) -> DataFrame:
    """Typed rows of the players who took part, from each page's latest fetch; a repeated name or landing once.

    Rows are typed first, then shuffled once, by day, and sorted once: the order
    serves both the page's latest time and the first of repeated names.
    """
    typed = box_rows.select(
        *PAGE_KEYS, "fetched_at", "n_tables", *SLOT_KEYS, F.col("starters").alias("player"), "mp",
        *[stat.alias(name) for name, stat in typed_stats().items()], is_scored().alias("_scored"),
    )
    rows = typed.repartition(*DAY_KEYS).sortWithinPartitions(*PAGE_KEYS, "table_no", "player", "row_no")
    latest = F.max("fetched_at").over(Window.partitionBy(*PAGE_KEYS))
    current = rows.withColumn("_latest", latest).where((F.col("fetched_at") == F.col("_latest")) & F.col("_scored"))
    return first_of_repeated_names(current).drop("_latest", "_scored", "fetched_at")


def ingest_box_scores(box_rows: DataFrame, games: DataFrame) -> DataFrame:
    """Landed box-score rows -> one scored row per player-game."""
    tagged = tag_sides(current_players(box_rows), games)
    return tagged.withColumn("fp", tenths_to_points(fp_tenths())).select(*PLAYER_GAME_COLUMNS)


def box_ingest_quarantine(box_rows: DataFrame, games: DataFrame) -> DataFrame:
    """Current rows that ingest rejects: 'no_game' for pages without a game, else 'bad_stats'."""
    rows = drop_summary_rows(current_box_rows(box_rows)).withColumn("_page_home", canonical_team("home"))
    g = games.select("league", "game_date", F.col("home").alias("_page_home"), F.lit(True).alias("_has_game"))
    checked = rows.join(g, ["league", "game_date", "_page_home"], "left")
    reason = (
        F.when(F.col("_has_game").isNull(), F.lit("no_game"))
        .when(~starts_inactive("mp") & stats_unreadable(), F.lit("bad_stats"))
    )
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("league", "game_date", "home", "table_no", "row_no", "starters", "mp", "reason")
    )


def latest_box_pages(box_rows: DataFrame) -> DataFrame:
    """The current table: every page's latest fetch only, repeated landings removed."""
    return current_box_rows(box_rows)


def merge_box_pages(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming landings into a current table, page by page.

    A page's rows are replaced when a later fetch arrives; older or repeated
    fetches change nothing.  Merging the result again is a no-op.
    """
    return latest_distinct_fetch(current.unionByName(incoming), PAGE_KEYS)


def team_fp_totals(player_games_df: DataFrame) -> DataFrame:
    """Fantasy points per league, day and team, exact to one decimal."""
    return player_games_df.groupBy("league", "game_date", "team").agg(sum_points("fp").alias("fp"))


def team_game_fp(team_games: DataFrame, totals: DataFrame) -> DataFrame:
    """Team-games with the offense's fantasy-point total; team-games without a total are dropped."""
    t = totals.select("league", "game_date", F.col("team").alias("offense"), "fp")
    return team_games.join(t, ["league", "game_date", "offense"], "inner").select(
        "league", "game_date", "offense", "defense", "score", "fp"
    )

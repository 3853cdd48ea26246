"""Saved lineup files that fetches after their saving have made outdated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.teams import canonical_team, city_codes
from courtline.operators.box import ingest_box_scores
from courtline.operators.games import scoreboard_games

WINDOW_DAYS = 28  # days before a slate whose results its lineups rest on
SLATE = ["league", "slate_date"]
DAY = ["league", "game_date"]


def _late_days(saves: DataFrame, *tables: DataFrame) -> DataFrame:
    """Days before each slate on which some page was fetched after the slate's save."""
    fetched = None
    for table in tables:
        newest = table.groupBy("league", "game_date").agg(F.max("fetched_at").alias("newest"))
        fetched = newest if fetched is None else fetched.unionByName(newest)
    served = F.sequence(F.date_add("game_date", 1), F.date_add("game_date", WINDOW_DAYS))
    days = fetched.select("*", F.explode(served).alias("slate_date")).join(saves, SLATE)
    return days.where("newest > saved_at").select("league", "game_date", "slate_date", "saved_at").distinct()


def _late_pages(days: DataFrame, box_rows: DataFrame, lines: DataFrame, team_map: DataFrame) -> DataFrame:
    """The box pages of the late ``days`` whose results can have changed since the save.

    A page's results rest on its own rows and on its day's scoreboard.  So a late
    scoreboard concerns all pages of its day, a late box page only itself, unless
    some team is listed for several games of the day.
    """
    pages = box_rows.groupBy(*DAY, canonical_team("home").alias("page_home")).agg(F.max("fetched_at").alias("page_fetched"))
    boards = lines.groupBy(*DAY).agg(F.max("fetched_at").alias("board_fetched"))
    tables = lines.join(city_codes(team_map), "city").groupBy(*DAY, "code").agg((F.min("table_no") < F.max("table_no")).alias("several"))
    several = tables.where("several").select(*DAY, "several").distinct()
    found = days.join(pages, DAY).join(boards, DAY, "left").join(several, DAY, "left")
    return found.where("page_fetched > saved_at or board_fetched > saved_at or several").select(*days.columns, "page_home")


def _differences(now: DataFrame, then: DataFrame, key: list[str]) -> DataFrame:
    """Per slate, how many rows only one side has or hold other values."""
    content = F.struct(*[c for c in now.columns if c not in key])
    both = now.select(*key, content.alias("now")).join(then.select(*key, content.alias("then")), key, "full_outer")
    changed = both.where(~F.col("now").eqNullSafe(F.col("then")))
    return changed.groupBy(F.col("league.league").alias("league"), F.col("league.slate_date").alias("slate_date")).agg(F.count("*").alias("n"))


def outdated_lineups(saved: DataFrame, projection_rows: DataFrame, box_rows: DataFrame, lines: DataFrame, team_map: DataFrame) -> DataFrame:
    """Slates for which something has changed since their lineups were saved.

    ``new_pool`` says whether projections were fetched later; ``games`` and
    ``player_games`` count the results of the days before the slate that would
    read differently now.  Only pages that a later fetch concerns are worked out
    again, once with all rows and once with those known at the save.
    """
    saves = saved.groupBy(*SLATE).agg(F.max("saved_at").alias("saved_at"))
    pools = projection_rows.groupBy(*SLATE).agg(F.max("fetched_at").alias("fetched"))
    days = _late_days(saves, box_rows, lines).checkpoint()
    pages = _late_pages(days, box_rows, lines, team_map).checkpoint()
    paged_rows = box_rows.withColumn("page_home", canonical_team("home"))

    def results(known: Column) -> tuple[DataFrame, DataFrame]:
        # a slate's view of its league is a league of its own
        view = lambda table, late, key: (
            table.join(late, key).where(known).withColumn("league", F.struct("league", "slate_date")).drop("slate_date", "saved_at")
        )
        games = scoreboard_games(view(lines, days, DAY), team_map)
        return games, ingest_box_scores(view(paged_rows, pages, [*DAY, "page_home"]), games)

    games_now, players_now = results(F.lit(True))
    games_then, players_then = results(F.col("fetched_at") <= F.col("saved_at"))
    games = _differences(games_now, games_then, ["league", "game_date", "home"]).withColumnRenamed("n", "games")
    players = _differences(players_now, players_then, ["league", "game_date", "team", "player"]).withColumnRenamed("n", "player_games")
    found = saves.join(pools, SLATE, "left").join(games, SLATE, "left").join(players, SLATE, "left")
    return found.select(
        *SLATE,
        "saved_at",
        F.coalesce(F.col("fetched") > F.col("saved_at"), F.lit(False)).alias("new_pool"),
        F.coalesce("games", F.lit(0)).alias("games"),
        F.coalesce("player_games", F.lit(0)).alias("player_games"),
    ).where("new_pool or games > 0 or player_games > 0")

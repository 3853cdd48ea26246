"""Games and team-games from scoreboard lines.

A scoreboard page lists each game as a table of two lines, away then home.
Game tables sit at every third position; the last three tables of a page are
not games (a page that ends right after its last game table therefore loses
that game, as the scoreboard reader always has).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.teams import city_codes, code_of_city
from courtline.operators.fetches import latest_distinct_fetch

SEASON_START = dt.date(2025, 10, 21)


def scoreboard_games(lines: DataFrame, team_map: DataFrame) -> DataFrame:
    """One row per played game: league, game_date, home, away, home_score, away_score.

    Uses each page's latest fetch; an unknown city fails the job; games with a
    missing score on either line are dropped.
    """
    used = lines.select("league", "game_date", "table_no", "n_tables", "line", "city", "score", "fetched_at")
    current = latest_distinct_fetch(used, ["league", "game_date"])
    game_lines = current.where(((F.col("table_no") % 3) == 0) & (F.col("table_no") < F.col("n_tables") - 3))
    coded = game_lines.join(city_codes(team_map), "city", "left").select(
        "league", "game_date", "table_no", "line", "score",
        code_of_city(F.col("city"), F.col("code")).alias("code"),
    )
    # a filter, unlike an unused column, is never pruned: unknown cities fail whatever is selected later
    coded = coded.where(F.col("code").isNotNull())
    games = coded.groupBy("league", "game_date", "table_no").agg(
        F.max(F.when(F.col("line") == 1, F.col("code"))).alias("home"),
        F.max(F.when(F.col("line") == 0, F.col("code"))).alias("away"),
        F.max(F.when(F.col("line") == 1, F.col("score"))).alias("home_score"),
        F.max(F.when(F.col("line") == 0, F.col("score"))).alias("away_score"),
    )
    return games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).select(
        "league", "game_date", "home", "away", "home_score", "away_score"
    )


def team_game_rows(games: DataFrame) -> DataFrame:
    """Each game as two rows (offense, defense, score), one per side."""
    sides = F.array(
        F.struct(F.col("home").alias("offense"), F.col("away").alias("defense"), F.col("home_score").alias("score")),
        F.struct(F.col("away").alias("offense"), F.col("home").alias("defense"), F.col("away_score").alias("score")),
    )
    return games.select("league", "game_date", F.inline(sides))


def game_count(games: DataFrame) -> DataFrame:
    """Games per league and day; days without games are absent."""
    return games.groupBy("league", "game_date").agg(F.count(F.lit(1)).alias("games"))


def side_means(team_games: DataFrame, value: str, scored: str, allowed: str) -> DataFrame:
    """Per league and team: mean ``value`` as offense and as defense (null for a side without rows)."""
    sides = F.array(
        F.struct(F.col("offense").alias("team"), F.col(value).alias("as_offense"), F.lit(None).cast("double").alias("as_defense")),
        F.struct(F.col("defense").alias("team"), F.lit(None).cast("double").alias("as_offense"), F.col(value).cast("double").alias("as_defense")),
    )
    return (
        team_games.select("league", F.inline(sides))
        .groupBy("league", "team")
        .agg(F.avg("as_offense").alias(scored), F.avg("as_defense").alias(allowed))
    )


def team_means(team_games: DataFrame) -> DataFrame:
    """Mean points scored and allowed per team, the start of the ratings."""
    return side_means(team_games, "score", "mean_scored", "mean_allowed")


def missing_dates(lines: DataFrame, season_start: dt.date = SEASON_START) -> DataFrame:
    """Days from the season start to each league's latest stored day with no scoreboard line."""
    stored = lines.select("league", "game_date").distinct()
    start = F.lit(season_start)
    calendar = (
        stored.groupBy("league")
        .agg(F.max("game_date").alias("last"))
        .where(F.col("last") >= start)
        .select("league", F.explode(F.sequence(start, F.col("last"))).alias("missing_date"))
    )
    return calendar.join(
        stored.withColumnRenamed("game_date", "missing_date"), ["league", "missing_date"], "left_anti"
    )


def expand_to_as_of(df: DataFrame, date_col: str, first_offset: int, last_offset: int) -> DataFrame:
    """Repeat each row for every as-of date ``date + first_offset .. date + last_offset``.

    Turns a trailing-window lookup into an equi-join on (league, as_of): each
    row fans out by the window length, a constant, instead of comparing every
    row with every as-of date.
    """
    d = F.col(date_col)
    return df.withColumn("as_of", F.explode(F.sequence(F.date_add(d, first_offset), F.date_add(d, last_offset))))


def game_history(
    team_games: DataFrame,
    as_of_dates: DataFrame,
    lookback: int = 15,
    season_floor: dt.date = dt.date(2020, 12, 22),
) -> DataFrame:
    """Team-games of the ``lookback + 1`` days before each as-of date.

    For as-of D the window is max(D - 1 - lookback, season_floor) .. D - 1.
    ``as_of_dates`` has columns (league, as_of).
    """
    rows = team_games.where(F.col("game_date") >= F.lit(season_floor))
    expanded = expand_to_as_of(rows, "game_date", 1, lookback + 1)
    return expanded.join(as_of_dates.distinct(), ["league", "as_of"], "left_semi").select(
        "league", "as_of", "game_date", "offense", "defense", "score"
    )


def refresh_game_history(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored team-games plus incoming ones of (league, day)s the store does not have."""
    stored_days = stored.select("league", "game_date").distinct()
    added = incoming.join(stored_days, ["league", "game_date"], "left_anti")
    return stored.unionByName(added)

"""The scoreboard site and the box-score site checked against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.teams import canonical_team
from courtline.operators.box import current_box_rows, is_scored

GAME = ["league", "game_date", "home"]


def page_points(box_rows: DataFrame) -> DataFrame:
    """Points that the players of each side scored, for the latest fetch of every box-score page."""
    points = F.when(is_scored(), F.coalesce(F.col("pts").try_cast("bigint"), F.lit(0)))
    away, home = F.col("table_no") == 0, F.col("table_no") == F.expr("n_tables div 2")
    side = lambda where: F.coalesce(F.sum(F.when(where, points)), F.lit(0))
    return (
        current_box_rows(box_rows)
        .withColumn("home", canonical_team("home"))
        .groupBy(*GAME)
        .agg(side(home & ~away).alias("home_points"), side(away).alias("away_points"))
    )


def reconcile_results(games: DataFrame, box_rows: DataFrame) -> DataFrame:
    """Every game and every box-score page, and whether they agree.

    ``status`` is 'no_page' for a game without a page, 'no_game' for a page
    without a game, 'differs' when a side's players don't add up to its score,
    otherwise 'ok'.
    """
    both = games.select(*GAME, "home_score", "away_score").join(page_points(box_rows), GAME, "full_outer")
    differs = (F.col("home_score") != F.col("home_points")) | (F.col("away_score") != F.col("away_points"))
    status = (
        F.when(F.col("home_points").isNull(), "no_page").when(F.col("home_score").isNull(), "no_game").when(differs, "differs").otherwise("ok")
    )
    return both.select(*GAME, "home_score", "away_score", "home_points", "away_points", status.alias("status"))

"""How projections and lineups would have done on past slates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.names import with_name_key
from courtline.operators.features import attach_actuals
from courtline.operators.lineups import MICRO, ROUNDS, slate_lineups

SLATE = ["league", "slate_date"]
DECAYS = (85, 90, 95, 100)  # percent of the working points that a picked player keeps
PROJECTED_STATS = {"fp": "fp", "pts": "pts", "reb": "trb", "ast": "ast", "stl": "stl", "blk": "blk", "tov": "tov"}


def _sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _total(players: Column | str, value: str) -> Column:
    """Sum of one value of a lineup's players."""
    return _sum(F.transform(players, lambda player: player[value]))


def pool_with_actuals(pool: DataFrame, player_games: DataFrame, aliases: DataFrame) -> DataFrame:
    """The lineup pool of slates with results, and what each player really scored; a player without a game scored 0."""
    days = player_games.select("league", F.col("game_date").alias("slate_date")).distinct()
    scored = attach_actuals(pool.join(days, SLATE, "left_semi"), player_games, aliases)
    return scored.drop("name_key").withColumn("actual", F.coalesce("actual", F.lit(0.0)))


def backtest_lineups(scored_pool: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Per slate and round: projected and actual points of the lineup, and the most that any lineup could have scored.

    The best possible lineup comes from the same players under the same quotas
    and salary cap, so the actual points never exceed it.
    """
    slim = scored_pool.select(*SLATE, "name", "pos", "cost", "points", "fp", "actual")
    in_hindsight = slim.withColumn("points", F.round(F.col("actual") * MICRO).cast("long"))
    possible = slate_lineups(in_hindsight, 1).select(*SLATE, _total(F.get("lineups", 0), "actual").alias("possible"))
    rounds_of = slate_lineups(slim, rounds).select(*SLATE, F.posexplode("lineups").alias("round", "players"))
    totals = rounds_of.select(*SLATE, (F.col("round") + 1).alias("round"), _total("players", "fp").alias("projected"), _total("players", "actual").alias("actual"))
    return totals.join(possible, SLATE)


def tune_decay(scored_pool: DataFrame, decays: tuple[int, ...] = DECAYS, rounds: int = ROUNDS) -> DataFrame:
    """Points really scored by each slate's lineups under several markdowns of picked players.

    One row per league and decay: number of slates, and averaged over them the
    mean and the best round, and the number of different players picked.
    """
    slim = scored_pool.select(*SLATE, "name", "pos", "cost", "points", "actual")
    scores = F.transform("lineups", lambda players: _total(players, "actual"))
    by_slate = slate_lineups(slim, rounds, decays=decays).select(
        "league", "decay", scores.alias("scores"), F.size(F.array_distinct(F.flatten("lineups")["name"])).alias("players")
    ).select("league", "decay", "players", (_sum("scores") / F.size("scores")).alias("mean"), F.array_max("scores").alias("best"))
    return by_slate.groupBy("league", "decay").agg(
        F.count("*").alias("slates"), F.avg("mean").alias("mean_actual"), F.avg("best").alias("best_actual"), F.avg("players").alias("players")
    )


def projection_accuracy(pool: DataFrame, player_games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Mean and mean absolute error of every projected stat, over all projected players who played.

    The player-game is found by name key; of several, the one with the highest
    score counts, then the first team, then the first name.
    """
    stats = sorted(set(PROJECTED_STATS.values()) - {"fp"})
    choice = F.struct((-F.col("fp")).alias("less"), "team", "player", "fp", *stats)
    games = with_name_key(player_games, "player", aliases).groupBy("league", F.col("game_date").alias("slate_date"), "name_key")
    compared = with_name_key(pool, "player", aliases).join(games.agg(F.min(choice).alias("best_game")), [*SLATE, "name_key"])
    errors = [
        F.struct(F.lit(stat).alias("stat"), (F.col(stat) - F.col("best_game")[played]).alias("error")) for stat, played in PROJECTED_STATS.items()
    ]
    return (
        compared.select("league", F.inline(F.array(*errors)))
        .where("error is not null")
        .groupBy("league", "stat")
        .agg(F.count("*").alias("compared"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mae"))
    )

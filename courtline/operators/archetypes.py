"""Player archetypes and how defenses shift each archetype's output.

Per league, qualified players (mean fantasy points above 15) are described by
their average line, scaled to unit length so the model compares shapes of
production rather than volume.  The unit profiles are centred and projected on
their five principal directions, then clustered into seven archetypes.
Every other player gets archetype -1.

Scale: the principal directions come from per-league sums of the profile
vectors and of their outer products, a Spark aggregate; only the 7 x 7
eigen-decomposition per league runs in NumPy, on one row per league.  K-means
runs per league in one grouped NumPy call over one row per qualified player
(k-means++ seeding, then Lloyd steps to convergence), so its input is bounded
by a league's roster, not by the volume of games; leagues run in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.joins import parallel_partitions
from courtline.session import checkpoint_root, ship_package

PROFILE_STATS = ["pts", "trb", "ast", "stl", "blk", "tov", "fp"]
MIN_MEAN_FP = 15.0
COMPONENTS = 5
ARCHETYPES = 7
KMEANS_SEED = 20211222
UNLABELLED = -1


# ----------------------------------------------------------------- per-player statistics

def player_profiles(player_games: DataFrame) -> DataFrame:
    """Per league and player (as written): games played and mean line."""
    return player_games.groupBy("league", "player").agg(
        F.count(F.lit(1)).alias("games"), *[F.avg(c).alias(c) for c in PROFILE_STATS]
    )


def player_moments(player_games: DataFrame) -> DataFrame:
    """Per league and player: mean fantasy points and sample deviation (1.0 for a single game)."""
    return player_games.groupBy("league", "player").agg(
        F.avg("fp").alias("fp_mean"),
        F.coalesce(F.stddev_samp("fp"), F.lit(1.0)).alias("fp_std"),
    )


def player_zscore(player_games: DataFrame, moments: DataFrame) -> DataFrame:
    """Each player-game's distance from the player's mean in deviations; zero deviation gives null.

    Moments come from an aggregate joined back, not a window, so a player with
    very many games is combined map-side instead of sorted in one task.
    """
    joined = player_games.join(moments, ["league", "player"])
    return joined.select(
        "league", "game_date", "team", "player", "opp",
        F.try_divide(F.col("fp") - F.col("fp_mean"), F.col("fp_std")).alias("z"),
    )


def qualified_players(moments: DataFrame, min_mean_fp: float = MIN_MEAN_FP) -> DataFrame:
    """Players whose mean is above ``min_mean_fp``; rounding keeps an exact tie from passing by a floating-point error."""
    return moments.where(F.round("fp_mean", 9) > min_mean_fp).select("league", "player", "fp_mean")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def normalize_profiles(profiles: DataFrame, qualified: DataFrame) -> DataFrame:
    """Unit-length profile vector of each qualified player (rows scaled, columns not)."""
    vec = F.array(*[F.col(c).cast("double") for c in PROFILE_STATS])
    rows = profiles.join(qualified.select("league", "player"), ["league", "player"], "left_semi")
    with_vec = rows.select("league", "player", vec.alias("v"))
    norm = F.sqrt(_dot(F.col("v"), F.col("v")))
    return with_vec.select("league", "player", F.transform("v", lambda x: x / norm).alias("vector"))


# ----------------------------------------------------------------- principal directions

def _eigen_directions(k: int, dim: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in pdf.itertuples(index=False):
            n = float(row.n)
            mean = np.asarray(row.s, dtype=np.float64) / n
            outer = np.asarray(row.ss, dtype=np.float64).reshape(dim, dim)
            cov = (outer - n * np.outer(mean, mean)) / max(n - 1.0, 1.0)
            values, vectors = np.linalg.eigh((cov + cov.T) / 2.0)
            top = np.argsort(values)[::-1][:k]
            out.append((row.league, mean.tolist(), [vectors[:, j].tolist() for j in top]))
        return pd.DataFrame(out, columns=["league", "mean", "components"])

    return fit


def principal_directions(vectors: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """Per league with at least ``k`` players: mean vector and the ``k`` leading directions."""
    ship_package(vectors.sparkSession)
    dim = len(PROFILE_STATS)
    v = F.col("vector")
    moments = vectors.groupBy("league").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.get(v, i)) for i in range(dim)]).alias("s"),
        F.array(*[F.sum(F.get(v, i) * F.get(v, j)) for i in range(dim) for j in range(dim)]).alias("ss"),
    ).where(F.col("n") >= k)
    schema = "league bigint, mean array<double>, components array<array<double>>"
    return moments.groupBy("league").applyInPandas(_eigen_directions(k, dim), schema)


def project(vectors: DataFrame, directions: DataFrame) -> DataFrame:
    """Centre each vector on its league's mean and project on the league's directions."""
    joined = vectors.join(directions, "league")
    centred = F.zip_with("vector", "mean", lambda x, m: x - m)
    return joined.select(
        "league", "player", F.transform("components", lambda w: _dot(centred, w)).alias("pc")
    )


def reduce_profiles(vectors: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """Five-component principal projection of each league's unit profiles."""
    return project(vectors, principal_directions(vectors, k))


# ----------------------------------------------------------------- k-means

def _squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def _nearest(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Each point with the id of its nearest centre (ties: the smaller id)."""
    joined = points.join(centres, "league")
    scored = F.transform("centres", lambda c: F.struct(_squared_distance(F.col("pc"), c["center"]).alias("d"), c["cid"].alias("cid")))
    return joined.select("league", "player", "pc", F.array_min(scored)["cid"].alias("cid"))


def lloyd(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Cluster ids from k-means++ seeding and Lloyd steps until no point changes cluster.

    Ties in distance go to the smaller cluster id; a cluster that loses all
    its members keeps its centre.  Steps that come back to an earlier
    clustering would never end and raise an error.
    """
    n = len(points)
    rng = np.random.default_rng(seed)
    k = min(k, n)
    centres = [points[rng.integers(n)]]
    for _ in range(1, k):
        d2 = ((points[:, None, :] - np.asarray(centres)[None, :, :]) ** 2).sum(axis=2).min(axis=1)
        if d2.sum() <= 0:
            break
        centres.append(points[rng.choice(n, p=d2 / d2.sum())])
    centres = np.asarray(centres)
    labels, seen = None, set()
    while True:
        new = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        if labels is not None and np.array_equal(new, labels):
            return labels
        labels = new
        if labels.tobytes() in seen:
            raise RuntimeError("k-means does not settle")
        seen.add(labels.tobytes())
        for c in range(len(centres)):
            members = points[labels == c]
            if len(members):
                centres[c] = members.mean(axis=0)


def _cluster_league(k: int, seed: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("player", kind="stable")
        league = int(pdf["league"].iloc[0])
        labels = lloyd(np.stack(pdf["pc"].to_numpy()), k, seed + league % 1_000_003)
        return pd.DataFrame({"league": league, "player": pdf["player"].to_numpy(), "cid": labels.astype("int32")})

    return fit


def kmeans(points: DataFrame, k: int = ARCHETYPES, seed: int = KMEANS_SEED) -> tuple[DataFrame, DataFrame]:
    """K-means per league; returns (assignments (league, player, cid), centres (league, cid, center)).

    A league's input is one row per qualified player, so a league is one
    grouped call and leagues cluster in parallel.  Centres are the means of
    their members, which at convergence reproduce every assignment.
    """
    ship_package(points.sparkSession)
    slim = _materialize(points.select("league", "player", "pc"))
    by_league = slim.repartition(parallel_partitions(slim), "league")
    assigned = by_league.groupBy("league").applyInPandas(
        _cluster_league(k, seed), "league bigint, player string, cid int"
    )
    assigned = _materialize(assigned)
    centres = assigned.join(slim, ["league", "player"]).groupBy("league", "cid").agg(
        F.array(*[F.avg(F.get(F.col("pc"), i)) for i in range(COMPONENTS)]).alias("center")
    )
    return assigned, centres


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small per-player table that several jobs of a fit read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def label_by_smallest_member(assigned: DataFrame) -> DataFrame:
    """Cluster number per (league, cid): 0.. in the order of each cluster's alphabetically first member."""
    firsts = assigned.groupBy("league", "cid").agg(F.min("player").alias("_first"))
    w = Window.partitionBy("league").orderBy("_first")
    return firsts.select("league", "cid", (F.row_number().over(w) - 1).cast("int").alias("cat"))


class ArchetypeModel:
    """Fitted per-league profile projection and archetype centres, stored as two tables.

    ``directions``: (league, mean, components); ``centres``: (league, cat, center).
    """

    def __init__(self, directions: DataFrame, centres: DataFrame):
        self.directions = directions
        self.centres = centres

    @classmethod
    def fit(cls, vectors: DataFrame, k: int = ARCHETYPES, seed: int = KMEANS_SEED, components: int = COMPONENTS) -> "ArchetypeModel":
        vectors = _materialize(vectors)
        directions = principal_directions(vectors, components)
        assigned, centres = kmeans(project(vectors, directions), k, seed)
        numbers = label_by_smallest_member(assigned)
        labelled = centres.join(numbers, ["league", "cid"]).select("league", "cat", "center")
        return cls(directions, labelled)

    def save(self, path: str) -> None:
        self.directions.write.mode("overwrite").parquet(f"{path}/directions")
        self.centres.write.mode("overwrite").parquet(f"{path}/centres")

    @classmethod
    def load(cls, spark, path: str) -> "ArchetypeModel":
        return cls(spark.read.parquet(f"{path}/directions"), spark.read.parquet(f"{path}/centres"))

    def label(self, profiles: DataFrame, vectors: DataFrame) -> DataFrame:
        """Archetype of every profiled player; players without a vector (or league model) get -1."""
        pc = project(vectors, self.directions)
        arrays = self.centres.groupBy("league").agg(
            F.collect_list(F.struct(F.col("cat").alias("cid"), "center")).alias("centres")
        )
        labels = _nearest(pc, arrays).select("league", "player", F.col("cid").alias("cat"))
        return profiles.select("league", "player").join(labels, ["league", "player"], "left").select(
            "league", "player", F.coalesce(F.col("cat"), F.lit(UNLABELLED)).alias("cat")
        )


def player_archetypes(profiles: DataFrame, vectors: DataFrame, k: int = ARCHETYPES, seed: int = KMEANS_SEED) -> DataFrame:
    """Archetype of every profiled player: a cluster number, or -1 when not clustered."""
    vectors = _materialize(vectors)
    directions = principal_directions(vectors)
    assigned, _ = kmeans(project(vectors, directions), k, seed)
    numbered = assigned.join(label_by_smallest_member(assigned), ["league", "cid"]).select("league", "player", "cat")
    return profiles.select("league", "player").join(numbered, ["league", "player"], "left").select(
        "league", "player", F.coalesce(F.col("cat"), F.lit(UNLABELLED)).alias("cat")
    )


# ----------------------------------------------------------------- defense against archetypes

def median_performance(zscores: DataFrame, archetypes: DataFrame) -> DataFrame:
    """Exact interpolated median z-score per league, opponent and archetype (-1 included).

    A group's values are bounded by one league's games against one opponent.
    """
    rows = zscores.join(archetypes, ["league", "player"], "left").withColumn(
        "cat", F.coalesce(F.col("cat"), F.lit(UNLABELLED))
    )
    return rows.groupBy("league", "opp", "cat").agg(F.median("z").alias("perf"), F.count(F.lit(1)).alias("games"))

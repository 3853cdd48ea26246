"""Archetypes: z-score medians by hand, principal projection against NumPy, planted clusters, model round trip."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators import archetypes
from courtline.plans import queries
from tests.conftest import sf_dir

GAME_SCHEMA = "league BIGINT, game_date DATE, team STRING, player STRING, opp STRING, fp DOUBLE"


def test_zscore_medians_by_hand(spark):
    d = dt.date(2026, 1, 1)
    # player: (archetype, [(opponent, fp), ...])
    players = {
        "A": (0, [("BOS", 10.0), ("MIA", 20.0), ("BOS", 30.0)]),
        "B": (0, [("BOS", 40.0), ("MIA", 20.0)]),
        "C": (-1, [("MIA", 8.0)]),
        "D": (-1, [("DEN", 5.0), ("DEN", 5.0)]),
    }
    rows, cats = [], []
    for name, (cat, games) in players.items():
        cats.append((1, name, cat))
        for i, (opp, fp) in enumerate(games):
            rows.append((1, d + dt.timedelta(days=i), "XXX", name, opp, fp))
    games = spark.createDataFrame(rows, GAME_SCHEMA)
    labels = spark.createDataFrame(cats, "league BIGINT, player STRING, cat INT")
    z = archetypes.player_zscore(games, archetypes.player_moments(games))
    got = {(r.opp, r.cat): r.perf for r in archetypes.median_performance(z, labels).collect()}
    assert got[("BOS", 0)] == pytest.approx(0.707107, abs=1e-6)
    assert got[("MIA", 0)] == pytest.approx(-0.353553, abs=1e-6)
    assert got[("MIA", -1)] == 0.0
    assert got[("DEN", -1)] is None


def test_moments_single_and_equal_games(spark):
    d = dt.date(2026, 1, 1)
    rows = [(1, d, "X", "one", "Y", 12.5), (1, d, "X", "same", "Y", 7.0), (1, d + dt.timedelta(days=1), "X", "same", "Y", 7.0)]
    m = {r.player: (r.fp_mean, r.fp_std) for r in archetypes.player_moments(spark.createDataFrame(rows, GAME_SCHEMA)).collect()}
    assert m == {"one": (12.5, 1.0), "same": (7.0, 0.0)}


def _pairwise(x):
    return np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_principal_projection_distances_match_numpy(spark, folder):
    vectors = queries.normalize_profiles(spark, sf_dir(folder)).toPandas()
    reduced = queries.reduce_profiles(spark, sf_dir(folder)).toPandas()
    for league, part in vectors.groupby("league"):
        x = np.stack(part.sort_values("player")["vector"].to_numpy())
        centred = x - x.mean(axis=0)
        _, _, vt = np.linalg.svd(centred, full_matrices=False)
        exact = centred @ vt[:5].T
        got = np.stack(reduced[reduced.league == league].sort_values("player")["pc"].to_numpy())
        assert got.shape == exact.shape
        np.testing.assert_allclose(_pairwise(got), _pairwise(exact), rtol=1e-6, atol=1e-9)


def test_league_with_too_few_players_gives_no_projection(spark):
    rows = [(7, f"p{i}", [float(i == j) for j in range(7)]) for i in range(4)]
    vectors = spark.createDataFrame(rows, "league BIGINT, player STRING, vector ARRAY<DOUBLE>")
    assert archetypes.reduce_profiles(vectors).count() == 0


def test_planted_clusters_are_recovered(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 10, size=(7, 5))
    rows, truth = [], {}
    for league in (1, 2):
        for c in range(7):
            for i in range(12):
                name = f"L{league}C{c}P{i:02d}"
                rows.append((league, name, (centres[c] + rng.normal(0, 0.1, 5)).tolist()))
                truth[(league, name)] = c
    points = spark.createDataFrame(rows, "league BIGINT, player STRING, pc ARRAY<DOUBLE>")
    assigned, _ = archetypes.kmeans(points, k=7, seed=11)
    got = {(r.league, r.player): r.cid for r in assigned.collect()}
    for league in (1, 2):
        pairs = {(truth[k], got[k]) for k in truth if k[0] == league}
        # the map between planted and found clusters is one-to-one
        assert len(pairs) == 7
        assert len({a for a, _ in pairs}) == 7 and len({b for _, b in pairs}) == 7


def test_model_round_trip_labels_like_the_fit(spark, scratch):
    root = sf_dir("sf0.01")
    fitted = {(r.league, r.player): r.cat for r in queries.player_archetypes(spark, root).collect()}
    loaded = {(r.league, r.player): r.cat for r in queries.archetype_model(spark, root, scratch + "/model").collect()}
    assert fitted == loaded
    cats = set(fitted.values())
    assert -1 in cats and cats - {-1} == set(range(7))


def test_saved_model_labels_new_players(spark, scratch):
    from courtline.sources.landed import Landed

    path = scratch + "/model"
    queries.archetype_model(spark, sf_dir("sf0.01"), path)
    model = archetypes.ArchetypeModel.load(spark, path)
    other = Landed(spark, sf_dir("sf0.001"))
    profiles = queries._profiles(other)
    vectors = queries._unit_profiles(other)
    labels = {(r.league, r.player): r.cat for r in model.label(profiles, vectors).collect()}
    qualified = {(r.league, r.player) for r in vectors.select("league", "player").collect()}
    assert qualified and all(0 <= labels[k] < 7 for k in qualified)
    assert all(v == -1 for k, v in labels.items() if k not in qualified)


def test_box_rows_are_scored_once_for_all_steps(spark):
    performance = queries.median_performance(spark, sf_dir("sf0.001"))
    assert not [path for path in performance.inputFiles() if "box_rows" in path]

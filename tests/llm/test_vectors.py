"""Searches over embeddings against plain comparisons of all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from courtline.llm import blocks, exact_search, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, part string, score int"


def made_rows(n=900, seed=3):
    """Clustered vectors with copies, ties, odd lengths, unusable ones and clashing columns."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 12))
    vectors = [(centres[rng.integers(6)] + rng.normal(size=12) * 0.4).round(2).tolist() for _ in range(n)]
    for i in range(0, n, 3):
        vectors[i] = vectors[1]  # a third of all rows are copies of one
    labels = [int(x) for x in rng.integers(0, 4, n)]
    vectors[10], vectors[11], vectors[12], vectors[13] = None, [1.0, None], [math.nan] * 12, [math.inf] * 12
    vectors[14], vectors[15], vectors[16] = [], [0.0] * 12, [1.0, 2.0]
    labels[20], vectors[100] = None, None
    rows = [(i, v, l, "x", "y", 1) for i, (v, l) in enumerate(zip(vectors, labels))]
    return rows + [(None, [1.0] * 12, 1, "x", "y", 1), rows[50], rows[0]]


def usable(rows, scale, labelled=False):
    out = {}
    for i, v, label, *_ in rows:
        if i is None or v is None or any(x is None or not math.isfinite(x) for x in v) or (labelled and label is None):
            continue
        out[i] = ([math.floor(scale * float(np.float32(x))) for x in v], label)
    return out


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def test_top_k_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS", 200)
    monkeypatch.setattr(blocks, "QUERIES", 10)
    monkeypatch.setattr(exact_search, "SAMPLE_VECTORS", 300)
    rows = made_rows()
    table = spark.createDataFrame(rows, SCHEMA)
    got = exact_search.top_k(table, table.where("vec_id % 20 = 0"), k=7).collect()
    vectors = usable(rows, 1024)
    expected = set()
    for q in (i for i in vectors if i % 20 == 0):
        ranked = sorted((-dot(vectors[q][0], v), i) for i, (v, _) in vectors.items() if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_top_k_of_few_rows_returns_them_all(spark):
    table = spark.createDataFrame([(0, [1e200]), (1, [1.0]), (2, [-1e200])], "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in exact_search.top_k(table, table.where("vec_id = 0")).collect()}
    assert got == {(0, 1): (1, 2**63 - 1), (0, 2): (2, -(2**63))}
    assert exact_search.top_k(table.limit(0), table.limit(0)).count() == 0
    assert exact_search.top_k(table, table.limit(0)).count() == 0


def test_pivots_leave_most_rows_unscored():
    rng = np.random.default_rng(0)
    rows = (np.repeat(rng.normal(size=(20, 8)) * 2000, 100, axis=0) + rng.normal(size=(2000, 8)) * 50).astype(np.int64)
    pivots = exact_search.choose_pivots(rows)
    table = exact_search.pivot_distances(rows, pivots)
    squares = (rows.astype(float) ** 2).sum(axis=1)
    scored = []

    def counted(a, b):
        scored.append(len(b))
        return blocks.inner_products(a, b)

    original, exact_search.inner_products = exact_search.inner_products, counted
    try:
        exact_search.search_block(rows[0], 0, table[0], -(2**63), rows, np.arange(2000), table, squares, 10)
    finally:
        exact_search.inner_products = original
    assert sum(scored) < 1000


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS", 200)
    monkeypatch.setattr(blocks, "QUERIES", 10)
    rows = made_rows()
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 20 == 0).collect()
    vectors = usable(rows, 256, labelled=True)
    expected = set()
    for a in (i for i in vectors if i % 20 == 0):
        own, label = vectors[a]
        ranked = sorted((-dot(own, v), i, l) for i, (v, l) in vectors.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            window = [(-s, i) for s, i, l in ranked if l != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            expected |= {(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(window, 1)}
    assert expected and {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_hard_negatives_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.col("id") % 20 == 0).count() == 0

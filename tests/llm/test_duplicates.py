"""Near-duplicate texts and vectors against comparison of all pairs, on small rows made up here."""

import random

import numpy as np
import pytest

from courtline.llm import near_duplicates as near_duplicates_module
from courtline.llm.embeddings import near_duplicate_vectors
from courtline.llm.fingerprints import compare, fingerprint_texts, merge
from courtline.llm.near_duplicates import agreement, minhash, near_duplicates, sketch_bytes


def groups(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_texts_match_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"word{i}" for i in range(500)]
    texts = {900: None, 901: "", 902: " \n\t ", 903: "one two", 904: "One  TWO", 905: "long " * 60_000}
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([8, 60, 300]))
        for copy in range(6):
            changed = list(words)
            for _ in range(copy * len(words) // 100):
                changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts[base * 10 + copy] = " ".join(changed)
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, component_id string")
    sets = {i: shingles(t) for i, t in texts.items()}
    expected = groups(texts, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = {r["doc_id"]: r for r in near_duplicates(rows).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == expected
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_sketches_tell_long_texts_apart():
    rng = np.random.default_rng(5)
    sets = [rng.integers(0, 1 << 64, 2000, dtype=np.uint64) for _ in range(40)]
    alike = [np.concatenate([own[:1800], rng.integers(0, 1 << 64, 200, dtype=np.uint64)]) for own in sets]  # similarity 0.82
    a, b = (sketch_bytes(np.array([minhash(own) for own in some])) for some in (sets, alike))
    assert (agreement(a, b) > 0).all()
    assert not agreement(a, np.roll(b, 1, axis=0)).any()


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = {}
    for base in range(60):
        centre = rng.normal(size=16)
        for copy in range(8):
            vectors[base * 10 + copy] = (centre + rng.normal(size=16) * 0.05 * copy).tolist()
    for i in range(300):
        vectors[5000 + i] = [2.0 * x for x in vectors[0]]
    for i in range(40):  # shorter vectors, near each other but not equal
        vectors[6000 + i] = (np.array([3.0, -2.0, 1.0]) + rng.normal(size=3) * 0.1).tolist()
    odd = {9000: None, 9001: [], 9002: [0.0] * 16, 9003: [None] + [1.0] * 15, 9004: [float("nan")] * 16}
    unit = {i: np.pad(v, (0, 16 - len(v))) / np.linalg.norm(v) for i, v in vectors.items()}
    linked = lambda a, b: a in unit and b in unit and unit[a] @ unit[b] >= 0.95
    rows = spark.createDataFrame(list((vectors | odd).items()), "vec_id bigint, embedding array<double>")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(rows).collect()}
    ids = sorted(vectors | odd)
    assert {i: got[i]["component_id"] for i in ids} == groups(ids, linked)
    counts = {i: sum(linked(i, j) for j in ids if j != i) for i in ids}
    assert {i: got[i]["n_links"] for i in ids} == counts


@pytest.mark.parametrize("operator, schema", [
    (near_duplicates, "doc_id bigint, text string"),
    (near_duplicate_vectors, "vec_id bigint, embedding array<float>"),
])
def test_empty_tables_give_no_rows(spark, operator, schema):
    assert operator(spark.createDataFrame([], schema)).count() == 0


def test_fingerprints_estimate_similarity_and_merge(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(20_000)]
    whole, half = " ".join(words), " ".join(words[:10_000])
    rest = " ".join(words[10_000:])
    rows = spark.createDataFrame([(1, whole), (2, half), (3, rest), (4, None), (5, ""), (6, "a b"), (7, whole)], "id int, text string")
    made = {r["id"]: r["print"] for r in fingerprint_texts(rows, {"text": "print"}).collect()}
    similarity, contained = compare(made[1], made[2])
    assert abs(similarity - 0.5) < 0.05 and contained > 0.99
    assert made[1] == made[7] and made[4] == made[5] == "" and made[6]
    assert compare(merge(made[2], made[3]), made[1])[0] > 0.99
    assert compare("", "") == (1.0, 1.0) and compare("", made[6]) == (0.0, 0.0)


def test_fingerprints_of_short_texts_are_right_on_average(spark):
    rng = random.Random(4)
    pairs = []
    for n in list(range(10, 101, 5)) * 20:
        words = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        pairs.append((len(pairs), " ".join(words), " ".join(words[: n - n // 4] + ["other"] * (n // 4)), "x"))
    rows = spark.createDataFrame(pairs, "id int, a string, b string, text string")
    made = fingerprint_texts(rows, {"a": "x", "b": "y"}, {"near": ("a", "b"), "same": ("a", "a")}).collect()
    expected = {i: len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for i, a, b, _ in pairs}
    errors = [r["near"] - expected[r["id"]] for r in made]
    assert abs(np.mean(errors)) < 0.02 and np.mean(np.abs(errors)) < 0.12
    assert all(r["same"] == 1 and r["x"] for r in made)
    assert [r["near"] for r in made] == [compare(r["x"], r["y"])[0] for r in made]
    kept, whole = sum(len(r["x"]) for r in made) / 12, sum(len(shingles(a)) for _, a, _, _ in pairs)
    assert 0.45 < kept / whole < 0.55


def test_a_large_group_below_the_threshold_gives_no_more_links_than_texts(spark, monkeypatch):
    """Texts that share about 65% of their shingles; a few pairs are close enough to link."""
    rng = random.Random(6)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(300):
        words = list(base)
        for place in rng.sample(range(0, 120, 6), 3):
            words[place] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    sets = {i: shingles(t) for i, t in texts.items()}
    expected = groups(texts, lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    assert 1 < len(set(expected.values())) < 300

    links, original = [], near_duplicates_module.connected_components
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 64)
    monkeypatch.setattr(near_duplicates_module, "connected_components", lambda df: (links.append(df.count()), original(df))[1])
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(rows).collect()} == expected
    assert max(links) <= 2 * len(texts)

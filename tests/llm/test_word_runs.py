"""Periodic runs against a search over all periods."""

import random

from courtline.llm import word_runs


def all_runs(words):
    """Every run, by comparing the text with itself at each distance."""
    found, taken = [], set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                inside = any(a <= start and start + length <= b for a, b in taken)
                if not inside:
                    found.append((start, length, period))
                    taken.add((start, start + length))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def made_texts(count=400, seed=5):
    """Made-up texts: few words, nested repetitions, ends cut off, and noise between."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 6)):
            unit = [rng.choice("abcAé") for _ in range(rng.randint(1, 12))]
            if rng.random() < 0.4:
                unit = unit[:3] * rng.randint(1, 6) + unit
            words += (unit * rng.randint(1, 9))[: rng.randint(1, 80)]
        texts.append(words)
    return texts


def check(spark, texts):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id int, text string, runs string, id string")
    got = {r.doc_id: r for r in word_runs.find_runs(table).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split(" ") if text else []
        runs = all_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].collapsed == collapse(words, runs)


def test_runs_equal_a_search_over_all_periods(spark):
    check(spark, [" ".join(words) for words in made_texts()])


def test_texts_are_cut_into_slices_without_losing_runs(spark, monkeypatch):
    check(spark, [" ".join(words) for words in made_texts(60, seed=9)] + [None, "", "a", "a a a a a", "a a a a a a"])


def test_long_periods_and_long_texts(spark):
    rng = random.Random(1)
    unit = [str(rng.randint(0, 50_000)) for _ in range(7_001)]
    words = ["start", *unit * 4, *unit[:500], "end", *["again"] * 100_000, *[str(i) for i in range(50_000)]]
    table = spark.createDataFrame([(1, " ".join(words)), (1, None), (None, "\ta\x0ba\r\na  a a a\x0c")], "doc_id int, text string")
    got = {(r.doc_id, bool(r.collapsed)): r for r in word_runs.find_runs(table).collect()}
    assert [tuple(r) for r in got[(1, True)].runs] == [(1, 7_001 * 4 + 500, 7_001), (7_001 * 4 + 502, 100_000, 1)]
    assert len(got[(1, True)].collapsed.split()) == 1 + 7_001 + 1 + 1 + 50_000
    assert got[(1, False)].runs == []
    assert [tuple(r) for r in got[(None, True)].runs] == [(0, 6, 1)] and got[(None, True)].collapsed == "a"
    assert word_runs.find_runs(table.limit(0)).count() == 0

"""Language identification by word-first backoff.

A known word is scored by its log frequency in each language.  A word that was
never seen is scored by its character n-grams, longest first: the first length
of which any n-gram is known decides.  A text gets the language with the
largest sum over all its words.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.learning import bounded_sample
from courtline.session import ship_package

SAMPLE_TEXTS = 20_000  # labelled texts that frequencies are counted on
TEXTS_PER_TERM = 4_000  # a word or n-gram must come once in so many texts; rarer words are left to their n-grams
GRAM_LENGTHS = (5, 4, 3, 2, 1)
UNKNOWN = "und"

_WORDS = re.compile(r"[^\W\d_]+")


def _grams(word: str, n: int) -> list[str]:
    marked = f"<{word}>" if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: dict) -> pa.RecordBatch:
        flat = [(lang, len(t) if kind else 0, t, n) for (lang, kind), c in counts.items() for t, n in c.items()]
        lang, n, term, count = zip(*flat) if flat else ([], [], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(n, pa.int32()), pa.array(term, pa.string()), pa.array(count, pa.int64())],
            names=["lang", "n", "term", "count"],
        )

    counts: dict[tuple[str, bool], Counter] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1)):
            words = Counter(_WORDS.findall(text.as_py().lower()))
            lang = lang.as_py()
            counts.setdefault((lang, False), Counter()).update(words)
            grams = counts.setdefault((lang, True), Counter())
            for word, k in words.items():
                for n in GRAM_LENGTHS:
                    for gram in _grams(word, n):
                        grams[gram] += k
            if sum(map(len, counts.values())) > 500_000:
                yield rows(counts)
                counts = {}
    yield rows(counts)


class LanguageModel:
    """Log frequencies of words and n-grams by language."""

    def __init__(self, languages: list[str], tables: dict[int, tuple[list[str], np.ndarray]]):
        self.languages = languages
        self.known: dict[int, dict[str, int]] = {}
        self.scores: dict[int, np.ndarray] = {}
        for n, (terms, counts) in tables.items():
            self.known[n] = {term: i for i, term in enumerate(terms)}
            self.scores[n] = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(terms) + 1))
        self._backed_off: dict[str, np.ndarray] = {}

    def _back_off(self, word: str) -> np.ndarray:
        score = self._backed_off.get(word)
        if score is None:
            score = np.zeros(len(self.languages))
            for n in GRAM_LENGTHS:
                known = self.known.get(n, {})
                rows = [known[g] for g in _grams(word, n) if g in known]
                if rows:
                    score = self.scores[n][rows].mean(axis=0)
                    break
            if len(self._backed_off) >= 200_000:
                self._backed_off.clear()
            self._backed_off[word] = score
        return score

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its share of the posterior."""
        words = _WORDS.findall((text or "").lower())
        # some words are numbers, such as fractions or Roman numerals that are one character
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        known = self.known.get(0, {})
        rows = [known.get(w, -1) for w in words]
        seen = [r for r in rows if r >= 0]
        total = self.scores[0][seen].sum(axis=0) if seen else np.zeros(len(self.languages))
        if len(seen) < len(rows):
            for word, row in zip(words, rows):
                if row < 0:
                    total = total + self._back_off(word)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count word and n-gram frequencies on at most about ``SAMPLE_TEXTS`` labelled texts.

    Rows without text or language are left out; without any labelled row the
    model knows no language and answers ``und``.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(id_col, F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null"
    )
    sample = bounded_sample(labelled, id_col, SAMPLE_TEXTS).select("text", "lang")
    counts = (
        sample.mapInArrow(_count, "lang string, n int, term string, count bigint")
        .groupBy("n", "term", "lang")
        .agg(F.sum("count").alias("count"))
        .groupBy("n", "term")
        .agg(F.sum("count").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "count"))).alias("by"))
    )
    least = max(1, sample.count() // TEXTS_PER_TERM)
    found = counts.where(F.col("total") >= least).select("n", "term", F.to_json("by").alias("by")).orderBy("n", "term").toPandas()
    tables = {}
    by = [json.loads(x) for x in found["by"]]
    languages = sorted({lang for row in by for lang in row})
    counted = np.array([[row.get(lang, 0) for lang in languages] for row in by], dtype=float)
    for n in sorted(set(found["n"])):
        own = (found["n"] == n).to_numpy()
        tables[int(n)] = (found["term"][own].tolist(), counted[own])
    return LanguageModel(languages, tables)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) of every text.

    Whole texts are read.  A text that is null or has no letter is ``und`` with
    score 0.  Other columns of ``docs`` are not used.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = [own.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=[id_col, "lang_pred", "score"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")

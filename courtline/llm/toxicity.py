"""Toxicity by a weighted lexicon matched with Aho-Corasick.

Texts are folded first: lower case, accented and full-width letters to plain
ones, look-alike letters of other scripts to Latin ones, digits and signs that
stand for letters to those letters.  The lexicon holds words and word beginnings
with a weight each, learned from labelled texts.  A text's hits, without those inside exception phrases, are
summed over windows of the whole text and divided by a measure of the window's
length; a logistic curve turns the strongest window into a score.  So a few
weak hits here and there do not add up over a long text, and a toxic passage
counts wherever it stands.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.batches import few_rows
from courtline.llm.learning import bounded_sample
from courtline.session import ship_package

SAMPLE_TEXTS = 20_000  # labelled texts that weights are learned from
MIN_TEXTS = 5  # toxic texts that must hold a term, and clean ones that must hold an exception phrase
BEGINNINGS = (4, 5, 6, 7)  # lengths of word beginnings that can be terms
MIN_WEIGHT = 1.0
WINDOW = 1_000  # words whose hits are summed; windows overlap by half

# accented and full-width letters: those that decompose into one letter and marks
_VARIANTS = {
    c: bare[0]
    for c in map(chr, range(128, 1 << 16))
    if unicodedata.decomposition(c)
    and len(bare := [x for x in unicodedata.normalize("NFKD", c).lower() if unicodedata.category(x) != "Mn"]) == 1
    and bare[0].isalpha()
}
# look-alike Cyrillic and Greek letters, and digits and signs written for letters
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
}
_FOLD = str.maketrans({c: LOOKALIKES.get(bare, bare) for c, bare in _VARIANTS.items()} | LOOKALIKES | {"\n": " ", "\t": " "})  # words are counted by spaces
_WORDS = re.compile(r"[^\W_]+")
_EXCLAMATION = re.compile(r"!(?![^\W_])")  # stands for a letter only where one follows


def fold(text: str | None) -> str:
    """Lower case with look-alikes and substitutions undone and line breaks as spaces; as long as the lower-cased text."""
    text = (text or "").lower()
    if "!" in text:
        text = _EXCLAMATION.sub(".", text)
    return text.translate(_FOLD)


@dataclass
class ToxicityModel:
    """Terms with weights (a trailing ``*`` marks a word beginning), exception phrases and the score's curve."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    offset: float = -3.0

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_automaton"}

    def hits(self, folded: str) -> Iterator[tuple[int, int, float]]:
        """Start, end and weight of each term that begins a word, outside exception phrases."""
        if not self.weights:
            return
        automaton = self.__dict__.get("_automaton")
        if automaton is None:
            automaton = ahocorasick.Automaton()
            for bare in {term.rstrip("*") for term in self.weights}:
                automaton.add_word(bare, len(bare))
            automaton.make_automaton()
            self._automaton = automaton
        last = -1
        for end, length in automaton.iter(folded):
            start = end - length + 1
            if start == last or (start and folded[start - 1].isalnum()):
                continue
            match = _WORDS.match(folded, start)
            word = match.group()
            weight = self.weights.get(word, 0.0)
            for n in BEGINNINGS:
                if len(word) >= n:
                    weight = max(weight, self.weights.get(word[:n] + "*", 0.0))
            if weight and not (self.exceptions and _phrases(folded, match) & self.exceptions):
                last = start
                yield start, match.end(), weight

    def strength(self, text: str | None) -> float:
        """Summed weight of the hits over 1 + ln(1 + words), in the window where it is greatest.

        The k-th hit of the same word in a window counts 1/k², since a repeated
        word says little new.  Weights are log odds, so the log of the number of
        windows is taken off: among many, one is strong by chance.
        """
        folded = fold(text)
        spaces = folded.count(" ")
        long = spaces >= WINDOW
        sums: dict[int, float] = {}
        times: Counter = Counter()
        at = place = 0
        for start, end, weight in self.hits(folded):
            place += folded.count(" ", at, start)
            at = start
            half = place // (WINDOW // 2) if long else 0
            for window in (half - 1, half) if long else (0,):
                times[window, folded[start:end]] += 1
                sums[window] = sums.get(window, 0.0) + weight / times[window, folded[start:end]] ** 2
        if not sums:
            return 0.0
        chance = np.log(spaces / WINDOW) if long else 0.0
        return max(0.0, max(sums.values()) - chance) / (1 + np.log1p(min(spaces, WINDOW)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.slope * self.strength(text) + self.offset))))


def _phrases(folded: str, match: re.Match) -> set[str]:
    """The word with its left and with its right neighbour."""
    word = match.group()
    before = _WORDS.findall(folded[max(0, match.start() - 40) : match.start()])
    after = _WORDS.findall(folded[match.end() : match.end() + 40])
    return {f"{w} {word}" for w in before[-1:]} | {f"{word} {w}" for w in after[:1]}


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: tuple[Counter, Counter]) -> pa.RecordBatch:
        terms = list(counts[0].keys() | counts[1].keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
            names=["term", "clean", "toxic"],
        )

    counts = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1)):
            words = set(_WORDS.findall(fold(text.as_py())))
            counts[label.as_py()].update(words | {w[:n] + "*" for w in words for n in BEGINNINGS if len(w) >= n})
        if len(counts[0]) + len(counts[1]) > 500_000:
            yield rows(counts)
            counts = (Counter(), Counter())
    yield rows(counts)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Texts with their label, for at most about ``SAMPLE_TEXTS`` of the labelled ids.

    Labels are sampled before the join, so texts stay where they are.  Of an id
    with several labels the highest counts.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias(label_col))
    known = bounded_sample(known, id_col, SAMPLE_TEXTS)
    return docs.select(id_col, text_col).join(F.broadcast(known), id_col)


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn the lexicon from at most about ``SAMPLE_TEXTS`` texts labelled 0 or 1.

    A term's weight is its log odds of standing in a toxic rather than a clean
    text, less two standard errors, so chance finds weigh nothing.  Phrases in
    which a term is mostly found in clean texts become exceptions.  Rows without
    text or label are left out; with none left, every text scores alike and low.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(id_col, F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = bounded_sample(rows.where("text is not null and label in (0, 1)"), id_col, SAMPLE_TEXTS).select("text", "label")
    texts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    clean_texts, toxic_texts = texts.get(0, 0), texts.get(1, 0)
    if not clean_texts or not toxic_texts:
        return ToxicityModel()
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    odds = F.log((F.col("toxic") + 0.5) / (toxic_texts + 1)) - F.log((F.col("clean") + 0.5) / (clean_texts + 1))
    found = (
        rows.mapInArrow(_term_counts, "term string, clean bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= MIN_TEXTS)
        .withColumn("weight", odds - 2 * error)
        .where(F.col("weight") >= MIN_WEIGHT)
        .collect()
    )
    model = ToxicityModel({r["term"]: r["weight"] for r in found})
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            phrases, strengths = [], []
            for text in batch.column(0):
                folded = fold(text.as_py())
                near = set()
                for start, end, _ in own.hits(folded):
                    near |= _phrases(folded, _WORDS.match(folded, start, end))
                phrases.append(sorted(near))
                strengths.append(own.strength(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(phrases, pa.list_(pa.string())), pa.array(strengths, pa.float64())],
                names=["label", "phrases", "strength"],
            )

    examined = rows.mapInArrow(examine, "label int, phrases array<string>, strength double")
    excepted = (
        examined.select("label", F.explode("phrases").alias("phrase"))
        .groupBy("phrase")
        .agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic"))
        .where((F.col("clean") >= MIN_TEXTS) & (F.col("clean") > 20 * F.col("toxic")))
        .collect()
    )
    # the curve crosses one half where the fewest of these texts fall on the wrong side
    steps = F.round(F.col("strength") * 20) / 20
    seen = sorted(tuple(r) for r in examined.groupBy(steps.alias("s"), "label").count().collect())
    cuts = sorted({s for s, _, _ in seen} | {0.1})
    wrong = {c: sum(n for s, label, n in seen if (s >= c) != bool(label)) for c in cuts}
    best = min(cuts, key=lambda c: (wrong[c], c))
    below = max((s for s, _, _ in seen if s < best), default=0.0)
    middle = max((best + below) / 2, 0.025)
    return ToxicityModel(model.weights, frozenset(r["phrase"] for r in excepted), 3.0 / middle, -3.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher is more toxic) of every whole text; null counts as empty."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            scores = pa.array([own.score(text.as_py()) for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double")


def reject_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in few_rows(batches):
            yield batch.filter(pa.array([own.score(text.as_py()) < threshold for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

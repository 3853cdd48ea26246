"""Document fingerprints that grow with the text.

A fingerprint keeps the hash of every five-word shingle below a fixed limit,
which half of all hashes are.  Whether a hash is kept depends on the shingle
alone, so the kept hashes of two texts are a fair sample of what they share,
however unequal the texts are, and fingerprints of parts can be merged.  A text
of which no hash is low enough keeps its smallest one, so that equal texts are
known as equal; only a text without words has an empty fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.shingles import shingle_sets
from courtline.session import ship_package

ROWS = 100  # texts handled at once
LIMIT = np.uint64(1 << 63)  # hashes below are kept
DIGITS = 12  # hexadecimal digits kept of a hash


def kept_hashes(own: np.ndarray) -> np.ndarray:
    """What a fingerprint keeps of a text's sorted shingle hashes."""
    return own[: max(1, int(np.searchsorted(own, LIMIT)))] >> np.uint64(64 - 4 * DIGITS)


def fingerprint(kept: np.ndarray) -> str:
    """Kept hashes, ascending, as hexadecimal digits in a row."""
    return kept.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - DIGITS // 2 :].tobytes().hex()


def _alike(x: np.ndarray, y: np.ndarray) -> float:
    """Jaccard similarity of kept hashes."""
    if not len(x) or not len(y):
        return float(len(x) == len(y))
    x, y = np.unique(x), np.unique(y)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both)


def fingerprint_texts(docs: DataFrame, texts: dict[str, str], likeness: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add a fingerprint column for each text column: ``texts`` maps text columns to new names.

    ``likeness`` maps further new columns to two text columns each, whose
    fingerprints are compared on the spot (0 to 1).  All these text columns are
    dropped.  A text that is null, empty or only spaces has an empty
    fingerprint; equal texts have equal ones.
    """
    ship_package(docs.sparkSession)
    likeness = likeness or {}
    columns = list(dict.fromkeys([*texts, *(c for pair in likeness.values() for c in pair)]))
    others = [c for c in docs.columns if c not in columns]
    names = others + list(texts.values()) + list(likeness)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            kept = {c: [kept_hashes(own) for own in shingle_sets(batch.column(c))] for c in columns}
            made = [pa.array([fingerprint(own) for own in kept[c]], pa.string()) for c in texts]
            alike = [pa.array([_alike(x, y) for x, y in zip(kept[a], kept[b])], pa.float64()) for a, b in likeness.values()]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + made + alike, names=names)

    new = [F.lit("").alias(name) for name in texts.values()] + [F.lit(0.0).alias(name) for name in likeness]
    return docs.select(*others, *columns).mapInArrow(add, docs.select(*others, *new).schema)


def _hashes(fingerprint: str | None) -> frozenset[str]:
    text = fingerprint or ""
    return frozenset(text[i : i + DIGITS] for i in range(0, len(text), DIGITS))


def compare(a: str | None, b: str | None) -> tuple[float, float]:
    """Jaccard similarity, and share of the smaller one that the larger contains.

    Two empty fingerprints are alike; an empty one is unlike any other.
    """
    x, y = _hashes(a), _hashes(b)
    if not x or not y:
        return (1.0, 1.0) if not x and not y else (0.0, 0.0)
    both = len(x & y)
    return both / (len(x) + len(y) - both), both / min(len(x), len(y))


def containment(a: Column | str, b: Column | str) -> Column:
    """Share of the smaller text that the larger one contains, 0 to 1."""

    @F.pandas_udf("double")
    def share(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([compare(p, q)[1] for p, q in zip(x, y)], dtype=float)

    return share(a, b)


def merge(a: str | None, b: str | None) -> str:
    """Fingerprint of two parts together, shingles across their border aside."""
    return "".join(sorted(_hashes(a) | _hashes(b)))

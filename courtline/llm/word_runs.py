"""Periodic runs of words in texts, found through a grammar.

A run is a stretch of consecutive words that repeats itself at least four times:
words ``period`` apart are equal, no smaller period fits, and neither neighbour
continues it.  The words of a text are compressed by replacing repeated pairs,
most frequent first, until one symbol is left.  A run lies across the boundary
between the two halves of some symbol, so it is enough to look at that boundary
once per distinct symbol; what is found there holds wherever the symbol stands.
Pieces of the same run are then merged.

Every word sequence of a run comes back again and again, so stretches whose
words or triples of words are too rare in their text can't hold a run and are
left out of the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import ship_package

REPEATS = 4  # a run is at least this many periods long
SHORTEST = 6  # and has at least this many words
SLICE_WORDS = 200_000  # texts handled at once; a longer text is handled alone

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
NOTHING = np.zeros((0, 3), np.int64)


def _stretches(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and ends of all stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], wanted, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _places(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All places of the stretches, one after the other."""
    lengths = stops - starts
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _triples(words: np.ndarray) -> np.ndarray:
    """A number for the three words from each place on; equal for equal words."""
    _, pairs = np.unique(words[:-1] * (words.max() + 1) + words[1:], return_inverse=True)
    return np.unique(pairs[:-1] * (words.max() + 1) + words[2:], return_inverse=True)[1]


def repetitive(words: np.ndarray) -> np.ndarray:
    """Places of all words that can be in a run, as stretches that no run leaves.

    A run holds each of its words at least four times and each of its triples at
    least three times.  ``words`` are the numbers of the words of several texts,
    which have no number in common.
    """
    starts, stops = _stretches(np.bincount(words)[words] >= REPEATS)
    long = stops - starts >= SHORTEST
    at = _places(starts[long], stops[long])
    if not len(at):
        return at
    triples = _triples(words[at])
    common = (np.bincount(triples)[triples] >= REPEATS - 1) & (at[2:] == at[:-2] + 2)
    starts, stops = _stretches(common)
    long = stops + 2 - starts >= SHORTEST
    return at[_places(starts[long], stops[long] + 2)]


def _agree(words: np.ndarray, a: int, b: int, most: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on."""
    done, step = 0, 32
    while done < most:
        step = min(step, most - done)
        differ = words[a + done : a + done + step] != words[b + done : b + done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 4
    return most


def _squares(words: np.ndarray, triples: np.ndarray, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Periods that repeat at once from ``start`` on, and how far each holds."""
    half = (stop - start) // 2
    later = (np.flatnonzero(triples[start + 3 : start + half + 1] == triples[start]) + 3).tolist() if half > 2 else []
    reached = start
    for period in (1, 2, *later):
        if period > half or start + 2 * period <= reached:  # beyond reach, or a multiple of a period that holds
            continue
        end = start + period + _agree(words, start, start + period, stop - start - period)
        if end >= start + 2 * period:
            reached = max(reached, end)
            yield period, end


def runs_across(forward: tuple, backward: tuple, start: int, middle: int, stop: int) -> list[tuple[int, int, int]]:
    """Runs within ``start`` and ``stop`` that reach across ``middle``, as start, end and period.

    At least two periods of a run lie on one side of the middle.  ``forward``
    holds the words and their triples, ``backward`` the same read from the end.
    """
    n = len(forward[0])
    found = []
    for period, end in _squares(*forward, middle, stop):
        found.append((middle - _agree(backward[0], n - middle, n - middle - period, middle - start), end, period))
    for period, end in _squares(*backward, n - middle, n - start):
        found.append((n - end, middle + _agree(forward[0], middle, middle - period, stop - middle), period))
    return [(a, b, p) for a, b, p in found if b - a >= max(SHORTEST, REPEATS * p)]


def _peaks(weights: np.ndarray) -> np.ndarray:
    """Places whose weight tops that of both neighbours; every second one of equal neighbours."""
    starts = np.flatnonzero(np.concatenate([[True], weights[1:] != weights[:-1]]))
    values = np.concatenate([[-1], weights[starts], [-1]])
    top = (values[1:-1] > values[:-2]) & (values[1:-1] > values[2:])
    lengths = np.diff(np.append(starts, len(weights)))
    offset = np.arange(len(weights)) - np.repeat(starts, lengths)
    return np.flatnonzero(np.repeat(top, lengths) & (offset % 2 == 0))


def grammar_runs(words: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Runs of several stretches of words, as rows of start, end and period; ``last`` marks where a stretch ends."""
    n = len(words)
    if n < SHORTEST:
        return NOTHING
    triples = np.append(_triples(words), [-1, -2])
    forward, backward = (words, triples), (words[::-1], np.concatenate([[-1, -2], triples[:-2]])[::-1])
    backward = (backward[0], np.append(triples[:-2][::-1], [-1, -2]))
    order = np.argsort(triples, kind="stable")
    gaps = np.diff(order)
    gaps[triples[order][1:] != triples[order][:-1]] = n
    after, before = np.full(n, n), np.full(n, n)  # distances to the next and the last place with the same triple
    after[order[:-1]], before[order[1:]] = gaps, gaps
    near = np.zeros(n + 2, bool)  # whether the word comes again at once or after one other
    near[: n - 1] = words[1:] == words[:-1]
    near[: n - 2] |= words[2:] == words[:-2]

    symbols, starts, count = words.copy(), np.arange(n), int(words.max()) + 1
    ties = np.random.default_rng(0)
    found = [NOTHING]
    while True:
        inner = np.flatnonzero(~last[:-1])
        if not len(inner):
            break
        pairs, kind, often = np.unique(symbols[inner] * count + symbols[inner + 1], return_inverse=True, return_counts=True)
        weights = np.full(len(symbols) - 1, -1)
        weights[inner] = often[kind] * len(pairs) + ties.permutation(len(pairs))[kind]
        at = _peaks(weights)
        new = np.zeros(len(symbols), np.int64)
        new[inner] = kind
        _, first, rule = np.unique(new[at], return_index=True, return_inverse=True)
        low, middle, high = starts[at], starts[at + 1], np.append(starts, n)[at + 2]

        a, b, c = low[first], middle[first], high[first]
        ahead = (after[b] <= (c - b) // 2) | near[b]
        behind = (before[np.maximum(b - 3, 0)] <= (b - a) // 2) | near[np.maximum(b - 2, 0)] | near[np.maximum(b - 3, 0)]
        for r in np.flatnonzero((c - a >= SHORTEST) & (ahead | behind)):
            runs = runs_across(forward, backward, int(a[r]), int(b[r]), int(c[r]))
            if runs:
                shifts = low[rule == r] - a[r]
                found.extend(np.column_stack([shifts + x, shifts + y, np.full(len(shifts), p)]) for x, y, p in runs)

        symbols[at] = count + new[at]
        count += len(pairs)
        last[at] = last[at + 1]
        symbols, starts, last = (np.delete(x, at + 1) for x in (symbols, starts, last))
    return merge(np.concatenate(found), n)


def merge(pieces: np.ndarray, n: int) -> np.ndarray:
    """Join pieces with the same period that share at least one period of words."""
    if not len(pieces):
        return pieces
    base = pieces[:, 2] * (n + 1)
    order = np.argsort(base + pieces[:, 0], kind="stable")
    starts, stops, periods = (base + pieces[:, 0])[order], (base + pieces[:, 1])[order], pieces[order, 2]
    new = np.concatenate([[True], starts[1:] > np.maximum.accumulate(stops)[:-1] - periods[1:]])
    firsts = np.flatnonzero(new)
    periods = periods[firsts]
    return np.column_stack([starts[firsts], np.maximum.reduceat(stops, firsts), periods]) - np.outer(periods * (n + 1), [1, 1, 0])


def _texts(texts: list[bytes]) -> tuple[list[list[dict]], list[bytes]]:
    """Runs and collapsed form of every text."""
    split = [text.split() for text in texts]  # at spaces, tabs, line feeds and the like; other characters are words
    numbers, count = [], 0
    for words in split:
        known: dict[bytes, int] = {}
        numbers.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)) + count)
        count += len(known)
    begins = np.concatenate([[0], np.cumsum([len(words) for words in split])]).astype(np.int64)
    runs: list[list[dict]] = [[] for _ in texts]
    collapsed = [b" ".join(words) for words in split]
    numbers = np.concatenate(numbers)
    at = repetitive(numbers) if len(numbers) else numbers
    if len(at):
        # stretches end where places jump; two of them may share a few words
        found = grammar_runs(np.unique(numbers[at], return_inverse=True)[1], np.append(np.diff(at) != 1, True))
        starts, lengths, periods = at[found[:, 0]], found[:, 1] - found[:, 0], found[:, 2]
        order = np.lexsort((periods, starts))
        owners = np.searchsorted(begins, starts, side="right") - 1
        covered = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(covered, starts + periods, 1)
        np.add.at(covered, starts + lengths, -1)
        kept = np.cumsum(covered) == 0
        for k in order:
            t = owners[k]
            runs[t].append({"start": starts[k] - begins[t], "length": lengths[k], "period": periods[k]})
        for t in set(owners.tolist()):
            collapsed[t] = b" ".join(compress(split[t], kept[begins[t] : begins[t + 1]]))
    return runs, collapsed


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum([len(text) // 6 for text in batch.column(1).cast(pa.binary()).to_pylist()]) // SLICE_WORDS
        for k in np.unique(sizes):
            first, after = np.searchsorted(sizes, k), np.searchsorted(sizes, k, side="right")
            part = batch.slice(first, after - first)
            runs, collapsed = _texts(part.column(1).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(runs, RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())], names=["id", "runs", "collapsed"]
            )


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of every text, and the text without their repetitions.

    Words are separated by spaces, tabs, line feeds, vertical tabs, form feeds
    and carriage returns.  Returns the id, ``runs`` (``start`` as a word number
    from 0, ``length`` and ``period`` in words, by start, then period) and
    ``collapsed``: the words joined by one space, without those that a run holds
    after its first period.  One row comes back for each given row, repeated
    and null ids included; a null or empty text has no runs and is empty.
    """
    ship_package(docs.sparkSession)
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return given.mapInArrow(_batches, schema).withColumnRenamed("id", id_col)

"""Exact top-k search by inner product with a table of distances to pivots.

Distances of all vectors to a fixed set of pivots are computed once.  By the
triangle inequality, the largest difference between a query's and a row's
distances to the same pivot is a lower bound of the distance between the two,
and with both lengths it gives an upper bound of their inner product.  Rows are
scored in the order of that bound until it falls below the k-th score found, so
the result is exact whatever the pivots are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtline.llm.blocks import best, inner_products, integer_vectors, matrix, pair_blocks
from courtline.llm.learning import bounded_sample
from courtline.session import checkpoint_root, ship_package

PIVOTS = 64
SAMPLE_VECTORS = 8192  # pivots and first scores come from these; all rows are searched
LOWEST = np.iinfo(np.int64).min
FIRST = 64  # rows scored before the first look at the bound


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample that lie far apart: each is the one farthest from those before it."""
    rows = sample.astype(float)
    chosen = [0]
    nearest = ((rows - rows[0]) ** 2).sum(axis=1)
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((rows - rows[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of all vectors to all pivots."""
    vectors, pivots = vectors.astype(float), pivots.astype(float)
    width = min(vectors.shape[1], pivots.shape[1])
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors[:, :width] @ pivots[:, :width].T
    return np.sqrt(np.maximum(squares, 0))


def search_block(query: np.ndarray, own: int, far: np.ndarray, floor: int, rows: np.ndarray, ids: np.ndarray, table: np.ndarray, squares: np.ndarray, k: int):
    """Places and scores of the ``k`` best rows for one query, none of them below ``floor``."""
    square = float((query.astype(float) ** 2).sum())
    apart = np.abs(table - far).max(axis=1)
    apart = np.maximum(apart - 1e-6 * max(far.max(), table.max()), 0)  # distances are stored with seven digits
    bound = (square + squares - apart**2) / 2 + 1e-9 * (square + squares) + 1
    bound = np.maximum(bound, float(LOWEST))  # as scores are
    likely = np.flatnonzero((bound >= floor) & (ids != own))
    likely = likely[np.argsort(-bound[likely], kind="stable")]
    places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    done, step = 0, FIRST
    while done < len(likely) and bound[likely[done]] >= floor:
        part = likely[done : done + step]
        places = np.append(places, part)
        scores = np.append(scores, inner_products(query[None], rows[part])[0])
        top = np.lexsort((ids[places], -scores))[:k]
        places, scores = places[top], scores[top]
        if len(scores) == k:
            floor = max(floor, int(scores[-1]))
        done, step = done + step, step * 2
    kept = scores >= floor
    return places[kept], scores[kept]


def top_k(
    rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query, its own row left out.

    Components count as ``floor(scale * x)`` on both sides.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id, and a query with fewer than ``k`` other rows gets all of them.
    Vectors that are null or hold a null or non-finite component take no part.
    A shorter vector counts as ending in zeros.  A repeated id counts once, with
    its smallest vector.
    """
    spark = rows.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = integer_vectors(rows, id_col, vector_col, scale).checkpoint()
    sample = bounded_sample(rows, "id", SAMPLE_VECTORS).orderBy("id").toArrow()
    if not len(sample):
        sample = rows.limit(1).toArrow()
    first_ids, first = sample["id"].to_numpy(), matrix(sample["vector"])
    model = spark.sparkContext.broadcast((choose_pivots(first) if len(first) else first, first_ids, first))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = pivot_distances(matrix(batch.column("vector")), model.value[0]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(far)], names=["id", "vector", "far"])

    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k-th best score among the sample: no row below it can be in the result."""
        _, ids, vectors = model.value
        for batch in batches:
            own = batch.column("id").to_numpy()
            floors = np.full(len(own), LOWEST)
            if len(ids) > k:
                for a in range(0, len(own), 256):
                    scores = inner_products(matrix(batch.column("vector").slice(a, 256)), vectors)
                    scores[own[a : a + 256, None] == ids] = LOWEST
                    floors[a : a + 256] = np.partition(scores, -k, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floors)], names=["id", "vector", "far", "floor"])

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        ids, vectors, table = stored["id"].to_numpy(), matrix(stored["vector"]), _far(stored)
        squares = (vectors.astype(float) ** 2).sum(axis=1)
        found = [np.zeros((0, 3), np.int64)]
        if len(asked) and len(ids):
            for own, query, far, floor in zip(asked["id"].to_numpy(), matrix(asked["vector"]), _far(asked), asked["floor"].to_numpy()):
                places, scores = search_block(query, own, far, floor, vectors, ids, table, squares, k)
                found.append(np.column_stack([np.full(len(places), own), ids[places], scores]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(found).T)))

    schema = "id bigint, vector array<bigint>, far array<float>"
    table = rows.mapInArrow(measured, schema)
    asked = integer_vectors(queries, id_col, vector_col, scale).mapInArrow(measured, schema)
    asked = asked.mapInArrow(started, f"{schema}, floor bigint").checkpoint()
    found = pair_blocks(asked, table).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    return best(found, k, "score", "vec_id", "query_id").select("query_id", "rank", "vec_id", "score")


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _far(table: pa.Table) -> np.ndarray:
    return table["far"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

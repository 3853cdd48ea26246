"""Near-duplicate embeddings by product quantisation.

Vectors are scaled to unit length and equal ones count once.  Each goes to the
inverted list of its nearest coarse centroid; what is left after subtracting
the centroid is coded per subspace by the nearest codeword.  A query looks into
every list whose centroid is nearly as near as its own, adds up table entries
for the codes there, and the candidates that pass are confirmed with the exact
cosine in double precision.  The table look-up cannot lose a link: how far a
code is from its vector is known, and the limit of each vector allows for it.
Long lists are searched in blocks, and a block returns counts and groups, not
pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.learning import bounded_sample
from courtline.session import checkpoint_root, ship_package

THRESHOLD = 0.95
SAMPLE_VECTORS = 40_000  # vectors that centroids and codewords are fitted on; all are indexed
SUBSPACES = 8
CODEWORDS = 64
MARGIN = 0.15  # lists are searched whose centroid's cosine is this close to the best one's
BLOCK = 1024
STEPS = 10  # of k-means
PAIRS = 50_000  # candidates confirmed at once


@dataclass
class Quantiser:
    """Unit centroids of the lists, and a codebook for each subspace of the residuals."""

    centroids: np.ndarray
    parts: list[slice]
    books: list[np.ndarray]

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cosines to all centroids, own list, codes, and the least table sum that a linked query can have."""
        near = unit @ self.centroids.T
        home = near.argmax(axis=1)
        left = unit - self.centroids[home]
        codes = np.zeros((len(unit), len(self.books)), np.uint8)
        for s, (part, book) in enumerate(zip(self.parts, self.books)):
            codes[:, s] = _nearest(left[:, part], book)
            left[:, part] -= book[codes[:, s]]
        # a query at the threshold is within sqrt(2 - 2t) of the vector, which bounds what the coding error can hide
        reach = np.sqrt(2 - 2 * THRESHOLD)
        limit = THRESHOLD - (unit * left).sum(axis=1) - reach * np.linalg.norm(left, axis=1) - 1e-9
        return near, home, codes, limit


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def _k_means(rows: np.ndarray, k: int, rng: np.random.Generator, unit: bool = False) -> np.ndarray:
    """``k`` centres after a fixed number of steps; any centres give right results, good ones give short lists."""
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)].copy()
    for _ in range(STEPS):
        own = np.concatenate([_nearest(part, centres) for part in np.array_split(rows, -(-len(rows) // 4096))])
        order = np.argsort(own, kind="stable")
        held, first = np.unique(own[order], return_index=True)
        centres[held] = np.add.reduceat(rows[order], first) / np.diff(np.append(first, len(rows)))[:, None]
        if unit:
            centres /= np.maximum(np.linalg.norm(centres, axis=1), 1e-12)[:, None]
    return centres


def fit_quantiser(sample: np.ndarray, vectors: int, seed: int = 0) -> Quantiser:
    """Fit on a sample of unit vectors; lists grow in number with the root of ``vectors``."""
    rng = np.random.default_rng(seed)
    lists = max(1, min(round(vectors**0.5), len(sample) // 4))
    centroids = _k_means(sample, lists, rng, unit=True)
    left = sample - centroids[np.concatenate([(p @ centroids.T).argmax(axis=1) for p in np.array_split(sample, -(-len(sample) // 4096))])]
    edges = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
    parts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
    return Quantiser(centroids, parts, [_k_means(left[:, p], CODEWORDS, rng) for p in parts])


def _units(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Unit vectors of ``width`` components as bytes, and a key that equal ones share; null for vectors without a direction."""
    for batch in batches:
        keys, vectors = [], []
        for value in batch.column(1):
            row = None
            if value.is_valid and len(value):
                row = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
                most = np.abs(row).max()
                row = row / most if np.isfinite(most) and most > 0 else None
            if row is not None:
                row = np.pad(row / np.linalg.norm(row) + 0.0, (0, width - len(row)))
            vectors.append(None if row is None else row.tobytes())
            keys.append(None if row is None else hashlib.blake2b(vectors[-1], digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys, pa.binary()), pa.array(vectors, pa.binary())], names=["id", "key", "vector"]
        )


def _rows(vectors) -> np.ndarray:
    vectors = list(vectors)
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def _linked(queries: np.ndarray, members: np.ndarray, codes: np.ndarray, limits: np.ndarray, home: int, model: Quantiser):
    """Places of all linked pairs of a block: table look-up first, then exact cosines."""
    table = np.repeat((queries @ model.centroids[home])[:, None], len(members), axis=1)
    for s, (part, book) in enumerate(zip(model.parts, model.books)):
        table += (queries[:, part] @ book.T)[:, codes[:, s]]
    q, m = np.nonzero(table >= limits)
    sure = [np.zeros(0, bool)]
    for k in range(0, len(q), PAIRS):
        sure.append(np.einsum("ij,ij->i", queries[q[k : k + PAIRS]], members[m[k : k + PAIRS]]) >= THRESHOLD)
    sure = np.concatenate(sure)
    return q[sure], m[sure]


def _groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id in the links and the smallest id that it reaches over them."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == root).all():
            return ids, ids[root]
        root = new


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links and group of every vector by cosine.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (whether that is its own id), one row per vector.  Ids are
    integers; rows with a null id are left out.  Vectors that are null, empty,
    zero or hold a null or non-finite component are linked with nothing.  A
    shorter vector counts as ending in zeros.
    """
    spark = rows.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    given = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null")
    width = given.agg(F.max(F.size("v"))).first()[0] or 0
    units = given.mapInArrow(partial(_units, width=width), "id bigint, key binary, vector binary")
    classes = (
        units.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    ).checkpoint()
    distinct = classes.count()
    if not distinct:
        lone = F.col("id")
        return units.select(lone.alias("vec_id"), F.lit(0).cast("bigint").alias("n_links"), lone.alias("component_id"), F.lit(True).alias("kept"))
    sample = bounded_sample(classes.select("id", "vector"), "id", SAMPLE_VECTORS).orderBy("id").toPandas()
    if not len(sample):
        sample = classes.select("vector").limit(1).toPandas()
    model = spark.sparkContext.broadcast(fit_quantiser(_rows(sample["vector"]), distinct))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                near, home, codes, limit = model.value.encode(_rows(part.column("vector").to_pylist()))
                q, lists = np.nonzero(near >= near.max(axis=1)[:, None] - MARGIN)
                starts = np.searchsorted(q, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns,
                        pa.array(home, pa.int64()),
                        pa.array([c.tobytes() for c in codes], pa.binary()),
                        pa.array(limit),
                        pa.ListArray.from_arrays(starts, pa.array(lists, pa.int64())),
                    ],
                    names=["id", "copies", "vector", "home", "codes", "least", "probes"],
                )

    schema = "id bigint, copies bigint, vector binary, home bigint, codes binary, least double, probes array<bigint>"
    coded = classes.select("id", "copies", "vector").mapInArrow(encode, schema).checkpoint()
    members = coded.select(F.col("home").alias("list"), "id", "copies", "vector", "codes", "least")
    queries = coded.select(F.explode("probes").alias("list"), "id", "vector")
    blocks = lambda name: F.ceil(F.count("*") / BLOCK).alias(name)
    shape = members.groupBy("list").agg(blocks("i_n")).join(queries.groupBy("list").agg(blocks("j_n")), "list").checkpoint()
    shape = F.broadcast(shape)  # one row per list, at most a quarter of the sample
    place = F.xxhash64("id")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    members = members.join(shape, "list").select("list", F.pmod(place, "i_n").alias("i"), every("j_n").alias("j"), "id", "copies", "vector", "codes", "least")
    queries = queries.join(shape, "list").select("list", every("i_n").alias("i"), F.pmod(place, "j_n").alias("j"), "id", "vector")

    def search(block: pd.DataFrame) -> pd.DataFrame:
        stored = block["codes"].notna().to_numpy()
        own, asked = block[stored], block[~stored]
        if not len(own) or not len(asked):
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        codes = np.frombuffer(b"".join(own["codes"]), np.uint8).reshape(len(own), -1)
        home = int(block["list"].iloc[0])
        q, m = _linked(_rows(asked["vector"]), _rows(own["vector"]), codes, own["least"].to_numpy(float), home, model.value)
        a, b = asked["id"].to_numpy()[q], own["id"].to_numpy()[m]
        other = a != b
        a, b, copies = a[other], b[other], own["copies"].to_numpy(float)[m[other]]
        ids, roots = _groups(a, b)
        links = np.bincount(np.searchsorted(ids, a), copies, len(ids))
        return pd.DataFrame({"id": ids, "links": links.astype("int64"), "root": roots})

    found = (
        members.unionByName(queries, allowMissingColumns=True)
        .groupBy("list", "i", "j")
        .applyInPandas(search, "id bigint, links bigint, root bigint")
        .checkpoint()
    )
    groups = connected_components(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = (
        classes.select("key", "id", "copies")
        .join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "id")
    return units.select("id", "key").join(result, "key", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )

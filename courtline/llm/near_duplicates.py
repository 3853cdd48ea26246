"""Near-duplicate texts by MinHash with sequential Bayesian verification.

Every text becomes the set of its distinct five-word shingles.  Two texts are
linked when their sets' Jaccard similarity reaches the threshold.

1. A sketch of ``HASHES`` MinHash values per text is cut into bands; texts that
   agree on a band are candidates.  Texts with equal sets count once.
2. In each band's bucket every text is compared with the smallest id there, so
   a group of thousands of copies costs one comparison each, not all pairs.
3. A comparison looks at a few MinHash values at a time and stops as soon as the
   posterior probability of reaching the threshold falls below ``MISS``; the
   pairs that survive are confirmed on the full shingle sets.
4. Buckets whose texts are not all connected by then are compared in blocks,
   which hold each text's shingle set once.  A block confirms its pairs itself,
   leaves out those that are connected already, and returns only links that join
   two groups, so it never gives more links than it has texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.joins import bounded_broadcast
from courtline.llm.batches import few_rows
from courtline.llm.components import connected_components
from courtline.llm.shingles import WIDTH, mix, shingle_sets
from courtline.session import checkpoint_root, ship_package

THRESHOLD = 0.75
ROWS = 5  # MinHash values in a band
BANDS = 51  # a pair at the threshold shares no band with a probability of 1e-6
HASHES = ROWS * BANDS
STEP = 51  # MinHash values compared before each look at the posterior
MISS = 1e-4  # posterior probability of a link at which a pair is given up
BLOCK = 1024  # texts of a bucket compared at once
BLOCK_SHINGLES = 1 << 20  # and the shingles that they have in all
BROADCAST_ROWS = 2_000_000  # ids of candidates are broadcast up to here and shuffled beyond

_rng = np.random.default_rng(20)
_FACTOR = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_BAND = mix(_rng.integers(1, 1 << 63, BANDS, dtype=np.uint64))

SKETCH_SCHEMA = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch binary, bands array<bigint>"


def minhash(own: np.ndarray) -> np.ndarray:
    """The ``HASHES`` smallest values of a set of shingle hashes under as many orders."""
    low = (own >> np.uint64(32)).astype(np.uint32)[:, None]
    out = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    product = np.empty((256, HASHES), np.uint32)
    for k in range(0, len(low), 256):
        part = low[k : k + 256]
        np.multiply(part, _FACTOR, out=product[: len(part)])
        np.minimum(out, product[: len(part)].min(axis=0), out=out)
    return out


def sketch_bytes(values: np.ndarray) -> np.ndarray:
    """The low byte of each MinHash value; the high one is 0 for nearly every large set."""
    return values.astype(np.uint8)


def _band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of rows of MinHash values."""
    parts = values.reshape(len(values), BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(_BAND, (len(values), BANDS)).copy()
    for k in range(ROWS):
        key = mix(key ^ parts[:, :, k]) + _BAND
    return key


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch.column(1))
        for start in range(0, batch.num_rows, 1000):
            ids = batch.column(0).slice(start, 1000)
            sizes, sums, values = [], [], []
            for _ in range(len(ids)):
                own = next(sets)
                sizes.append(len(own))
                sums.append((int(own.sum(dtype=np.uint64)), int(mix(own ^ _BAND[0]).sum(dtype=np.uint64))))
                values.append(minhash(own))
            values = np.array(values)
            keys = _band_keys(values).view(np.int64)
            sums = np.array(sums, dtype=np.uint64).view(np.int64)
            sketch = sketch_bytes(values)
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(sizes, pa.int64()),
                    pa.array(sums[:, 0]),
                    pa.array(sums[:, 1]),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel()),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "sketch", "bands"],
            )


@cache
def least_matches(threshold: float = THRESHOLD, miss: float = MISS) -> list[tuple[int, int]]:
    """After how many compared values a pair needs how many matches to go on.

    With a uniform prior the similarity after m matches among n values has a
    beta posterior, whose mass above the threshold is a binomial sum.  One byte
    of each value is compared, so 1 in 256 different values also match.
    """
    t = threshold + (1 - threshold) / 256
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        mass, m = 0.0, 0
        while True:
            mass += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if mass >= miss:
                break
            m += 1
        out.append((n, m))
    return out


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Equal values of each pair of sketch rows (bytes); 0 if a look at the posterior gave the pair up."""
    alive = np.arange(len(a))
    matches = np.zeros(len(a), np.int64)
    seen = 0
    for n, least in least_matches():
        matches[alive] += (a[alive, seen:n] == b[alive, seen:n]).sum(axis=1)
        alive = alive[matches[alive] >= least]
        seen = n
    out = np.zeros(len(a), np.int64)
    out[alive] = matches[alive]
    return out


def _as_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), HASHES)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        packed = pa.array([own.tobytes() for own in shingle_sets(batch.column(1))], pa.large_binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), packed.cast(pa.binary())], names=["id", "shingles"])


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = agreement(_as_rows(batch.column("sketch_a")), _as_rows(batch.column("sketch_b"))) > 0
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    percent = round(100 * THRESHOLD)
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def first_band(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first band on which the sketches of each pair agree; ``BANDS`` if there is none."""
    same = (a == b).reshape(-1, BANDS, ROWS).all(axis=2)
    return np.where(same.any(axis=1), same.argmax(axis=1), BANDS)


def block_links(group: pa.Table) -> pa.RecordBatch:
    """Links that join groups of texts within one pair of blocks.

    Texts that share several buckets are compared in the first one only.
    """
    ids, sizes = group["id"].to_numpy(), group["n_shingles"].to_numpy()
    roots = group["component"].to_numpy().copy()
    sketch = _as_rows(group["sketch"].combine_chunks())
    band = group["band"][0].as_py()
    straggler = group["straggler"].to_numpy(zero_copy_only=False)
    shingles = np.frombuffer(b"".join(group["shingles"].to_pylist()), np.uint64)
    numbers = np.unique(shingles, return_inverse=True)[1]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    own = np.zeros(len(shingles), bool)
    rights = np.flatnonzero(~straggler)
    percent = round(100 * THRESHOLD)
    found = []
    for i in np.flatnonzero(straggler):
        j = rights[roots[rights] != roots[i]]
        j = j[np.minimum(sizes[j], sizes[i]) >= THRESHOLD * np.maximum(sizes[j], sizes[i])]
        mine = np.broadcast_to(sketch[i], (len(j), HASHES))
        at = first_band(mine, sketch[j]) == band
        j = j[at]
        j = j[agreement(mine[at], sketch[j]) > 0]
        if not len(j):
            continue
        own[numbers[begins[i] : begins[i + 1]]] = True
        starts = np.cumsum(sizes[j]) - sizes[j]
        both = np.add.reduceat(own[numbers[np.arange(sizes[j].sum()) + np.repeat(begins[j] - starts, sizes[j])]], starts, dtype=np.int64)
        own[numbers[begins[i] : begins[i + 1]]] = False
        j = j[(both > 0) & (100 * both >= percent * (sizes[i] + sizes[j] - both))]
        joined, first = np.unique(roots[j], return_index=True)
        found.extend((ids[i], ids[k]) for k in j[first])
        roots[np.isin(roots, joined)] = roots[i]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _all_block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by bucket and block, so a group is complete when the next one begins."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = np.stack([table[c].to_numpy() for c in ("bucket", "i", "j")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        start = 0
        for cut in cuts:
            yield block_links(table.slice(start, cut - start))
            start = cut
        rest = table.slice(start)
    if rest is not None and rest.num_rows:
        yield block_links(rest)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Near-duplicate group of every document.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id``
    (smallest id reachable over links, its own included) and ``kept`` (whether
    that is its own id), one row per document.  Ids must be unique integers;
    rows with a null id are left out.  A text that is null, empty or only
    spaces has no shingles and is linked with nothing.  Equal texts always
    share a group.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = texts.mapInArrow(_sketches, SKETCH_SCHEMA).checkpoint()

    # texts with equal sets are one text from here on, known by their smallest id
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copied = bounded_broadcast(classes.where("copies > 1").select("set_a", "set_b", "first").checkpoint(), BROADCAST_ROWS)
    copies = filled.select("id", "set_a", "set_b").join(copied, ["set_a", "set_b"]).select("id", "first").checkpoint()
    repeats = copies.where("id != first")
    firsts = filled.join(repeats, "id", "left_anti")

    # buckets of texts that agree on a band
    members = firsts.select("id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    shared = (
        members.groupBy("bucket")
        .agg(F.min("id").alias("pivot"), F.count("*").alias("members"))
        .where("members > 1")
    )
    members = members.join(shared, "bucket").checkpoint()
    near = bounded_broadcast(members.select("id").distinct().checkpoint(), BROADCAST_ROWS)
    known = firsts.join(near, "id").select("id", "n_shingles", "sketch").checkpoint()
    sets = texts.join(near, "id").select("id", "text").mapInArrow(_sets, "id bigint, shingles binary").checkpoint()

    # every text against the smallest id of its buckets
    pairs = members.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    pairs = pairs.join(known.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a").join(
        known.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b"
    )
    pairs = pairs.mapInArrow(_survivors, "a bigint, b bigint")
    pairs = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"
    )
    groups = connected_components(pairs.mapInArrow(_confirmed, "a bigint, b bigint"))

    # the other texts of buckets that hold several groups
    open_members = _open_members(members, groups).join(known.select("id", "sketch"), "id").join(sets, "id")
    links = _blocks(open_members).mapInArrow(_all_block_links, "a bigint, b bigint").checkpoint()
    groups = groups.toDF("a", "b").unionByName(links)
    groups = connected_components(groups.unionByName(repeats.select(F.col("first").alias("a"), F.col("id").alias("b"))))
    result = sketches.join(groups, sketches["id"] == groups["node"], "left")
    return result.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )


def _open_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts of the buckets that are not connected yet, with their component and the bucket's largest one.

    Buckets of two texts are settled by the comparison with the smallest id.
    Of buckets of several bands that hold the same texts, the first is enough.
    """
    placed = (
        members.where("members > 2")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("bucket", "band", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    )
    ids = F.sum(F.xxhash64("id").cast("decimal(38,0)"))
    blocks = lambda texts, shingles: F.ceil(F.greatest(texts / BLOCK, shingles / BLOCK_SHINGLES))
    largest = (
        placed.groupBy("bucket", "band", "component")
        .agg(F.count("*").alias("count"), F.sum("n_shingles").alias("shingles"), ids.alias("ids"))
        .groupBy("bucket", "band")
        .agg(
            F.max(F.struct("count", "component", "shingles")).alias("main"),
            F.sum("count").alias("all"),
            F.sum("shingles").alias("shingles"),
            F.sum("ids").alias("ids"),
        )
        .where("main.count < all")
        .groupBy("all", "ids")
        .agg(F.min(F.struct("band", "bucket", "main", "shingles")).alias("one"))
        .select(
            "one.bucket",
            F.col("one.main.component").alias("main"),
            blocks(F.col("all") - F.col("one.main.count"), F.col("one.shingles") - F.col("one.main.shingles")).alias("rows"),
            blocks(F.col("all"), F.col("one.shingles")).alias("columns"),
        )
    )
    return placed.join(largest, "bucket")


def _blocks(members: DataFrame) -> DataFrame:
    """Deal a bucket's texts into pairs of blocks: those outside its main group against all of them."""
    place = F.xxhash64("id")
    columns = ["bucket", "band", "i", "j", "id", "component", "n_shingles", "sketch", "shingles"]
    left = members.where("component != main").select(
        "*", F.pmod(place, "rows").alias("i"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("columns") - 1)).alias("j")
    )
    right = members.select(
        "*", F.pmod(place, "columns").alias("j"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("rows") - 1)).alias("i")
    )
    both = left.select(*columns, F.lit(True).alias("straggler")).unionByName(
        right.select(*columns, F.lit(False).alias("straggler"))
    )
    return both.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")

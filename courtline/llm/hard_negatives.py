"""Hard negatives of anchors: rows of another label that score nearly as high as a positive.

Each positive of an anchor sets a window of scores in which its negatives must
lie.  The windows of one anchor overlap, so they are not searched one by one:
the upper limits of all its positives split the scores into disjoint slots, and
only the best rows of each slot are kept, first per block of rows and then
overall.  The best rows up to a limit are then the best of its slot and all
lower ones, and those of them that reach the window's lower limit are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.blocks import best, inner_products, integer_vectors, matrix, pair_blocks
from courtline.session import checkpoint_root, ship_package

PAIRS = "anchor_id bigint, id bigint, score bigint"


def _ordered(scores: np.ndarray, ids: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """Places of the usable rows, highest score first, ties by smaller id."""
    at = np.flatnonzero(usable)
    return at[np.lexsort((ids[at], -scores[at]))]


def best_per_slot(scores: np.ndarray, ids: np.ndarray, usable: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and slots of the ``k`` best usable rows of every slot.

    ``limits`` are the slots' upper limits, highest first; slot s holds the
    scores up to ``limits[s]`` and above ``limits[s + 1]``.
    """
    order = _ordered(scores, ids, usable & (scores <= limits[0]))
    slots = len(limits) - 1 - np.searchsorted(limits[::-1], scores[order])
    within = np.arange(len(order)) - np.searchsorted(slots, slots)
    return order[within < k], slots[within < k]


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Negatives for every anchor and each of its positives.

    ``anchors`` is a condition on ``id`` that says which rows are anchors.  A
    score is the inner product of vectors of ``floor(scale * x)``; higher scores
    come first, ties by smaller id.  An anchor's positives are its best
    ``positives`` other rows of the same label.  For each of them the best
    ``negatives`` rows of other labels are returned whose score is at least
    ``low`` percent of the positive's and at most the same.  A positive with a
    score below zero therefore has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id or label, and
    vectors that are null or hold a null or non-finite component, take no part.
    A shorter vector counts as ending in zeros.  A repeated id counts once, with
    its smallest label, then vector.
    """
    spark = rows.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    given = rows.select(id_col, vector_col, F.col(label_col).alias("label")).where("label is not null")
    rows = integer_vectors(given, id_col, vector_col, scale, "label").checkpoint()
    asked = rows.where(anchors)

    def same_label(asked: pa.Table, stored: pa.Table) -> pa.Table:
        ids = stored["id"].to_numpy()
        found = [np.zeros((0, 3), np.int64)]
        if len(asked) and len(ids):
            all_scores = inner_products(matrix(asked["vector"]), matrix(stored["vector"]))
            for own, scores in zip(asked["id"].to_numpy(), all_scores):
                top = _ordered(scores, ids, ids != own)[:positives]
                found.append(np.column_stack([np.full(len(top), own), ids[top], scores[top]]))
        return pa.table(dict(zip(("anchor_id", "id", "score"), np.concatenate(found).T)))

    found = pair_blocks(asked, rows, "label").applyInArrow(same_label, PAIRS)
    chosen = best(found, positives, "score", "id", "anchor_id")
    chosen = chosen.select("anchor_id", F.struct("rank", F.col("id").alias("positive_id"), "score").alias("p"))
    chosen = chosen.groupBy("anchor_id").agg(F.array_sort(F.collect_list("p")).alias("positives")).checkpoint()
    chosen = chosen.withColumn("limits", F.sort_array(F.array_distinct("positives.score"), asc=False))

    def other_labels(asked: pa.Table, stored: pa.Table) -> pa.Table:
        ids, labels = stored["id"].to_numpy(), stored["label"].to_numpy()
        found = [np.zeros((0, 4), np.int64)]
        if len(asked) and len(ids):
            all_scores = inner_products(matrix(asked["vector"]), matrix(stored["vector"]))
            for own, label, limits, scores in zip(asked["id"].to_numpy(), asked["label"].to_numpy(), asked["limits"].to_pylist(), all_scores):
                top, slots = best_per_slot(scores, ids, labels != label, np.array(limits), negatives)
                found.append(np.column_stack([np.full(len(top), own), ids[top], scores[top], slots]))
        return pa.table(dict(zip(("anchor_id", "id", "score", "slot"), np.concatenate(found).T)))

    searching = asked.join(chosen.select(F.col("anchor_id").alias("id"), "limits"), "id")
    found = pair_blocks(searching, rows).applyInArrow(other_labels, f"{PAIRS}, slot bigint")
    slots = best(found, negatives, "score", "id", "anchor_id", "slot")
    merged = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("below"), "id"))).alias("ranked"))
    pairs = merged.join(chosen, "anchor_id").select("anchor_id", "ranked", F.explode("positives").alias("p"))
    # slots follow each other from high to low scores, so the first ones up to a limit are the best ones
    reached = F.slice(F.filter("ranked", lambda n: -n["below"] <= F.col("p.score")), 1, negatives)
    inside = F.filter(reached, lambda n: -n["below"] * 100 >= F.col("p.score") * low)
    return pairs.select("anchor_id", "p", F.posexplode(inside).alias("at", "n")).select(
        "anchor_id",
        F.col("p.positive_id").alias("positive_id"),
        (F.col("at") + 1).alias("rank"),
        F.col("n.id").alias("negative_id"),
        F.col("p.score").alias("positive_score"),
        (-F.col("n.below")).alias("negative_score"),
    )

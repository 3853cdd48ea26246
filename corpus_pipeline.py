"""The corpus pipeline: from landed documents to packed training batches.

Every stage takes what the stage before kept, as a DataFrame read back from
Parquet, and returns a DataFrame.  All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import mixture, near_duplicates, packing, secret_scan, toxicity
from courtline.llm.queries import read, word_count
from courtline.session import work_path

TOXIC = 0.5  # score from which a document is rejected


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic, by a lexicon learned from all labels."""
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, read(spark, sf_dir, "labels")))
    return toxicity.reject_toxic(docs, model, TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    return with_length(secret_scan.redact_texts(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words of each source up to its target; a text that is taken twice comes twice."""
    sized = docs.withColumn("_size", word_count())
    plan = mixture.plan_mix(sized, size_col="_size")
    return with_length(mixture.mix_texts(sized, plan, size_col="_size").drop("_size"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all words into padded batches of the length buckets that pad least; every piece comes with its words."""
    return packing.pack_texts(docs)


def with_length(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the length of the text as it is now."""
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    folder = work_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

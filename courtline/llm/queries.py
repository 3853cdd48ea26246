"""The operators applied to landed tables: one function of (session, folder of tables) per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import (
    chat,
    embeddings,
    exact_search,
    language,
    mixture,
    near_duplicates,
    packing,
    personal_data,
    secret_scan,
    toxicity,
    word_runs,
)
from courtline.llm.learning import id_remainder


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_count(text: str = "text") -> Column:
    """Number of words of a text; none in a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(mixture.WORD)), F.lit(0)).cast("bigint")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(spans: Column, kind: str | int) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and which one of each group to keep."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources, weighted 3, 1, 2 in turn, takes of every document."""
    docs = read(spark, root, "documents").select("doc_id", "source", word_count().alias("size")).checkpoint()
    plan = mixture.plan_mix(docs)
    sources = spark.createDataFrame(plan[["source", "source_size", "target"]], "source string, source_size bigint, target double")
    rows = docs.join(mixture.mix_amounts(docs, plan), "doc_id")
    return rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; the model never sees a third of them."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.where(id_remainder("doc_id", 3) != 1))
    return language.identify_language(docs, model).select(
        "doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document, by kind and place."""
    found = secret_scan.scan_secrets(read(spark, root, "documents")).drop("redacted")
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    kinds = [of_kind(F.col("secrets"), k).alias(f"n_{k}") for k in secret_scan.KINDS]
    return found.select(
        "doc_id", *kinds[:3], F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"), kinds[3]
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words in padded batches, in the length buckets that pad least."""
    return packing.pack_texts(read(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; labels of a fifth of them are never learned from."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").select("doc_id", "toxic").where(id_remainder("doc_id", 5) != 0)
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, labels))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the output.

    ``rows`` has conv_id, turn, role and text, each row a message of its own.
    """
    events = rows.select(
        "conv_id",
        F.monotonically_increasing_id().alias("message"),
        F.col("turn").alias("seq"),
        F.lit("delta").alias("kind"),
        "role",
        "text",
    )
    formatted = chat.read_back(chat.render(chat.final_messages(events)))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return formatted.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, whatever its label."""
    return embeddings.near_duplicate_vectors(read(spark, root, "embeddings"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document, by kind and place."""
    found = personal_data.find_personal_data(read(spark, root, "documents"))
    kinds = personal_data.KINDS
    named = F.transform(
        "spans", lambda s: F.struct(F.get(F.lit(list(kinds)), s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    counts = [of_kind(F.col("spans"), k).alias(f"n_{kind}") for k, kind in enumerate(kinds)]
    return found.select("*", named.alias("named")).select(
        "doc_id",
        *counts[:4],
        F.sha2(span_text(F.filter("named", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        span_text(F.col("named")).alias("spans"),
        counts[4],
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten other embeddings with the highest inner product for every hundredth one."""
    rows = read(spark, root, "embeddings")
    return exact_search.top_k(rows, rows.where("vec_id % 100 = 0"), k=10, scale=1024)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every text, its most repetitive run, and digests of all runs and of the collapsed text."""
    found = word_runs.find_runs(docs)
    # the quotients of two runs of one text differ by far more than a double's last digit
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("less"), r["start"], r["period"], r["length"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.col("top")
    return found.withColumn("top", F.array_min(ranked)).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        top["start"].alias("start"),
        top["length"].alias("length"),
        top["period"].alias("period"),
        F.floor(top["length"] * 1000 / top["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""The corpus pipeline from documents to packed batches, on rows made up for the test."""

import random

import corpus_pipeline


def test_the_whole_pipeline(spark, tmp_path):
    """"Fop" stands for an insult, and the credentials are invented."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("bcdfglmnrst") + rng.choice("aeiou") for _ in range(3))
    docs, labels = [], []
    for i in range(200):
        words = [word() for _ in range(rng.randint(20, 60))]
        toxic = i % 8 == 0
        if toxic:
            words[3], words[9], words[15] = "fop", "fop", "fop"
        docs.append([i, " ".join(words), "en", f"s{i % 4}", 0])
        labels.append((i, 1, int(toxic)))
    docs += [[300, docs[1][1], "en", "s1", 0], [301, docs[1][1] + " end", None, None, 0]]  # copies
    docs += [[302, "the password = hunter2hunter2 is invented " + word(), "en", "s0", 0], [303, None, None, "s1", None], [304, "", "en", "s2", 0]]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in packed}
    assert not kept & {i for i in range(0, 200, 8)} and not kept & {300, 301, 303, 304}
    assert "hunter2" not in " ".join(r["text"] for r in packed)
    # the mix takes half as many words again as there are
    size = sum(len(d[1].split()) for d in docs if d[1] and d[0] not in range(0, 200, 8) and d[0] not in (300, 301))
    assert abs(sum(r["length"] for r in packed) - 1.5 * size) < 0.1 * size


def test_the_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

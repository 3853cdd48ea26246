"""Operators that read or score texts. All texts, turns and credentials here are made up for the tests."""

import os
import re
import subprocess
import sys

import numpy as np

import corpus_pipeline
from courtline.llm import chat, language, mixture, packing, personal_data, queries, secret_scan, toxicity
from courtline.llm.mixture import cycling_weights, permuted, share_out, slice_words

LOG = "conv_id int, message int, seq int, kind string, role string, text string"


def read(events):
    return {r["conv_id"]: r for r in chat.read_back(chat.render(chat.final_messages(events))).collect()}


def test_log_is_folded_into_final_messages(spark):
    # invented turns
    log = [
        (1, 2, 3, "delta", "assistant", "Hel"), (1, 1, 1, "delta", "user", "hi"), (1, 2, 4, "delta", None, "lo"),
        (1, 2, 5, "regenerate", "assistant", None), (1, 2, 6, "delta", None, "Good "), (1, 2, 7, "delta", None, "day"),
        (1, 1, 8, "edit", "user", "hello"), (None, 1, 1, None, None, None),
    ]
    got = read(spark.createDataFrame(log, LOG))
    assert [tuple(t) for t in got[1]["turns"]] == [("user", "hello"), ("assistant", "Good day")]
    assert got[1]["learned"] == ["", "Good day"]
    assert [tuple(t) for t in got[None]["turns"]] == [("", "")]


def test_control_strings_survive_the_round_trip(spark):
    # deliberately hostile texts
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_sep|><|im_start|>", "<<|[[INST]<", "\n", "é\U0001f600<s>"]
    log = [(1, i, i, "delta", ("assistant", "user", "<|im_sep|>")[i % 3], t) for i, t in enumerate(texts)]
    row = read(spark.createDataFrame(log, LOG))[1]
    assert [t["text"] for t in row["turns"]] == texts
    assert [t["role"] for t in row["turns"]] == [e[4] for e in log]
    assert row["learned"] == [t if i % 3 == 0 else "" for i, t in enumerate(texts)]
    assert row["formatted"].count(chat.END) == len(texts)


def test_personal_data_matches_plain_patterns(spark):
    # invented addresses and numbers; the card numbers are well-known test numbers
    texts = [
        "a@b.c_d@e.f..g x@y", "1.2.3.4.5.6.7.8 999.1.1.1 10.0.0.1", "4111 1111-1111 1111, 4111111111111112 12",
        "call +49 (30) 1234-5678. or +1 2", "\U0001f600 é me@site.org", "5" * 5000 + " 378282246310005", None, "",
    ]
    digits = lambda v: re.sub("[^0-9]", "", v)
    luhn = lambda v: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(v))) % 10 == 0
    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    ]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    got = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in found.collect()}
    for i, text in enumerate(texts):
        expected = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(plain) for m in re.finditer(p, text or "") if ok(m.group())]
        assert got[i] == sorted(expected), text


def test_words_that_give_a_person_away_are_replaced(spark):
    # an invented nickname that only ever stands near one invented address
    rows = [(i, f"entry {'abcdefgh'[i] * 5} zorblatt wrote from kim@site.org about {'stuvwxyz'[i] * 6}") for i in range(6)]
    rows += [(10 + i, f"someone wrote about entry {i} from here") for i in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string"))
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(found).collect()}
    assert clean[0] == "entry aaaaa  wrote from [EMAIL] about ssssss"
    assert clean[10] == rows[6][1]


def test_secrets_and_random_strings_are_found(spark):
    # invented credentials
    random_key = "q7Zp2LkX9vRt4WbN8mYc3HsD"
    texts = [f"see {random_key} here", "PassWord = 'hunter2hunter2' ok", "id 123e4567-e89b-12d3-a456-426614174000", None, "plain words only"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r for r in secret_scan.scan_secrets(rows).collect()}
    assert got[0]["redacted"] == "see [SECRET] here"
    assert got[1]["redacted"].startswith("[SECRET]") and got[1]["secrets"][0]["kind"] == "assign"
    assert [got[i]["redacted"] for i in (2, 3, 4)] == texts[2:]
    assert [r["text"] for r in secret_scan.redact_texts(rows).orderBy("doc_id").collect()] == [got[i]["redacted"] for i in range(5)]


def test_long_rules_in_words_are_passed_in_linear_time():
    # made-up headings; run apart, so that a scan that never ends fails
    code = (
        "import re; from courtline.llm import secret_scan as s; allowed = re.compile(s._any_of(s.ALLOWED));"
        "assert not s.find_secrets('Part' + '-' * 40 + '2 and a' + '_=' * 50_000 + '7', allowed);"
        "assert allowed.fullmatch('joined-words/and_paths=' + '-' * 40) and not allowed.fullmatch('-Part')"
    )
    subprocess.run([sys.executable, "-c", code], check=True, timeout=60, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})


def test_language_of_unseen_texts(spark):
    known = {"en": "the house and the garden were green", "de": "das Haus und der Garten waren immer noch schön"}
    rows = spark.createDataFrame([(i, known[lang], lang) for i, lang in enumerate(["en", "de"] * 5)], "doc_id int, text string, lang string")
    model = language.fit_language_model(rows)
    asked = spark.createDataFrame([(1, "the greener gardens"), (2, "schöner Gartenhaus"), (3, None), (4, "12 !"), (5, "")], "doc_id int, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(asked, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}


def test_toxic_words_are_learned_and_disguises_seen_through(spark):
    # "grobnik" is an invented insult
    rows = [(i, f"you grobnik number {i}" if i % 2 else f"you friend number {i}", i % 2) for i in range(80)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    asked = spark.createDataFrame([(1, "such a GR0BN1K"), (2, "such a friend"), (3, None), (4, "")], "doc_id int, text string")
    assert [r["doc_id"] for r in toxicity.reject_toxic(asked, model).collect()] == [2, 3, 4]


def test_toxicity_of_very_long_texts():
    # invented insults, and words of clean texts with a weak weight
    model = toxicity.ToxicityModel({"grobnik": 4.5, "snarvel": 4.5, "plimpf": 4.5} | {f"weak{c}": 1.0 for c in "abcdefgh"}, slope=4.0)
    clean = [f"weak{'abcdefgh'[i // 500 % 8]}" if i % 500 == 0 else "word" for i in range(200_000)]
    passage = "you grobnik and snarvel you plimpf of a grobnik".split()
    assert model.score(" ".join(clean)) < 0.1
    for place in (0, 99_999, 200_000):
        assert model.score(" ".join(clean[:place] + passage + clean[place:])) > 0.5
    assert model.score(" ".join(passage * 20_000)) > 0.5


def test_mix_meets_targets_and_keeps_limits(spark):
    rows = [(i, " ".join(["w"] * (i % 90)), ("a", "b", None)[i % 3], i % 90) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, size int")
    plan = mixture.plan_mix(docs)
    taken = {r["doc_id"]: r["taken"] for r in mixture.mix_amounts(docs, plan).collect()}
    assert len(taken) == 3000 and all(taken[i] <= 2 * n for i, _, _, n in rows)
    for source, target in zip(plan["source"], plan["target"]):
        assert abs(sum(taken[i] for i, _, s, _ in rows if s == source) / target - 1) < 0.02
    words = sum(len((r["text"] or "").split()) for r in mixture.mix_texts(docs, plan).collect())
    assert words == sum(taken.values())


def test_mixing_helpers():
    assert cycling_weights(["b", None, "a", "c"]) == [1.0, 3.0, 3.0, 2.0]
    assert share_out(np.array([10.0, 90.0]), np.array([3.0, 1.0]), 150).tolist() == [20.0, 130.0]
    n = np.full(1000, 1000)
    assert sorted(permuted(np.arange(1000), n, np.full(1000, 7, np.uint64))) == list(range(1000))
    assert slice_words("a  b c d", [(0, 1), (2, 3), (1, 2)]) == "a  b c"


def test_packing_is_whole_and_pads_least(spark):
    lengths = [None, 0, 1, 5, 5, 9, 2048, 5000, 70]
    rows = spark.createDataFrame(list(enumerate(lengths)) + [(3, 5)], "doc_id int, n_tokens int")
    got = packing.pack(rows, buckets=3).collect()
    assert sum(r["length"] for r in got) == sum(n or 0 for n in lengths) + 5
    assert len({(r["bucket"], r["batch"], r["slot"]) for r in got}) == len(got)
    assert all(r["length"] <= r["bucket"] and (r["slot"] + 1) * r["bucket"] <= packing.BATCH_TOKENS for r in got)
    assert packing.best_boundaries(np.array([1, 2, 10, 11]), np.array([5, 1, 1, 5]), 2) == [2, 11]


def test_packed_batches_hold_the_words_of_every_text(spark):
    # invented texts; two of them share an id, as a text that is taken twice does
    texts = [(1, "a b  c"), (1, "x y z"), (2, " ".join(f"w{i}" for i in range(5000))), (2, "x y z"), (2, "x y z"), (3, None), (4, " \n")]
    got = corpus_pipeline.pack_batches(spark, spark.createDataFrame(texts, "doc_id int, text string"), "").collect()
    assert len({(r["bucket"], r["batch"], r["slot"]) for r in got}) == len(got) == 7
    assert all(len(r["text"].split()) == r["length"] <= r["bucket"] for r in got)
    assert sorted(r["text"] for r in got if r["length"] == 3) == ["a b  c", "x y z", "x y z", "x y z"]
    assert "".join(r["text"] for r in sorted(got, key=lambda r: r["start"]) if r["length"] > 3) == texts[2][1]


def test_personal_data_in_texts_with_very_many_parts(spark):
    """Made-up addresses: one with 200,000 host parts, and a text with 50,000 of them."""
    long_host = "a@" + ".".join(["b"] * 200_000)
    many = "é " + "x@y.zz, " * 50_000
    rows = spark.createDataFrame([(1, f"to {long_host} now"), (2, many)], "doc_id int, text string")
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(rows).collect()}
    assert [(s["start"], s["end"]) for s in got[1]] == [(3, 3 + len(long_host))]
    assert [(s["start"], s["end"]) for s in got[2]] == [(2 + 8 * i, 8 + 8 * i) for i in range(50_000)]


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, "the cat sat on the mat" if i % 2 else "der hund lag auf dem bett", "en" if i % 2 else "de") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.fit_language_model(docs)
    assert [model.predict(t)[0] for t in ("½", "² Ⅷ 12", "", None, "½ the cat", "hund²")] == ["und"] * 4 + ["en", "de"]


def test_folding_reads_signs_as_letters_only_inside_words():
    """"Fop" stands for an insult in this made-up lexicon."""
    model = toxicity.ToxicityModel({"fop": 9.0, "fip": 9.0})
    toxic = ["you fop", "you fop!", "you FOP!!", "you fôp.", "you \uff46\uff4f\uff50", "you f!p", "you f0p"]
    assert all(model.score(text) > 0.5 for text in toxic)
    assert model.score("you top! f! op") < 0.5


def test_packed_documents_carry_their_words(spark, tmp_path):
    texts = ["a b  c", "", None, "d " * 5_000, "a b  c"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = queries.packed_documents(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        pieces = [r for r in packed if r["doc_id"] == i]
        assert "".join(r["text"] for r in pieces).split() == (text or "").split()
        assert all(r["length"] == len(r["text"].split()) <= r["bucket"] for r in pieces)

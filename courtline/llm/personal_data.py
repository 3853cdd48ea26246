"""Personal data in texts: known forms, and words that give a protected person away.

Four patterns find mail addresses, network addresses, card and phone numbers.
A word can disclose a protected value without being one, when it hardly ever
stands anywhere but near that value.  How much a word discloses is estimated
from the whole corpus: the share of the texts holding the word that mention it
near the value.  Words over one threshold are generalised, over a higher one
removed.  Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.joins import bounded_broadcast
from courtline.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone", "term")

# Lookarounds keep a match from being tried inside a run that has failed already, so long runs take linear time.
# Repetitions that never give back what they took need no stack, however long they are.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

NEAR = 48  # characters before and after a value in which words count as near
LEAST_CONTEXTS = 3  # different surroundings in which a word must stand near the same value
GENERALISE, REMOVE = 0.5, 0.9  # disclosure from which a word is generalised, removed
BROADCAST_ROWS = 100_000
CHUNK = 256  # matches of a text placed at once; appending to short arrays keeps texts with very many matches fast

_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _valid_spans(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def located(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of a pattern as spans (start, kind, end, value), placed by the lengths of what lies between."""
    pieces = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)),
        lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")),
    )
    pieces = F.filter(pieces, lambda p: p["value"].isNotNull())
    number = F.lit(KINDS.index(kind))

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def place_chunk(placed: Column, chunk: Column) -> Column:
        at = F.coalesce(F.try_element_at(placed, F.lit(-1))["at"], F.lit(0))
        begin = F.struct(at.alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
        return F.concat(placed, F.array(F.aggregate(chunk, begin, place)))

    def place_all(pieces: Column) -> Column:
        chunks = F.transform(
            F.sequence(F.lit(0), F.floor(F.size(pieces) / CHUNK).cast("int")), lambda c: F.slice(pieces, c * CHUNK + 1, F.lit(CHUNK))
        )
        none = F.array().cast(f"array<struct<at:int,spans:array<{_SPAN}>>>")
        return F.flatten(F.transform(F.aggregate(chunks, none, place_chunk), lambda done: done["spans"]))

    return F.get(F.transform(F.array(pieces), place_all), 0)  # in a lambda the matches are found once, not once per chunk


def known_spans(text: Column) -> Column:
    """Valid matches of the four patterns, by start, then kind."""
    none = F.array().cast(f"array<{_SPAN}>")
    found = []
    for kind, pattern, sign in (("email", EMAIL, "@"), ("ip", IP, "."), ("card", CARD, None), ("phone", PHONE, "+")):
        spans = _valid_spans(located(text, F.lit(pattern), kind), kind)
        present = F.contains(text, F.lit(sign)) if sign else F.rlike(text, F.lit(pattern))
        found.append(F.when(present, spans).otherwise(none))
    return F.array_sort(F.concat(*found))


def _words(text: Column) -> Column:
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), lambda w: F.length(w) >= 4)


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """``id``, ``term`` and ``disclosure`` for every text of ``docs`` (id, text, known) that holds a disclosing word.

    Surroundings that are copies of each other count once, and so do copied texts.
    """
    mention = docs.select("text", F.explode("known").alias("span"))
    start, end = F.col("span.start"), F.col("span.end")
    before = F.substr("text", F.greatest(F.lit(1), start - NEAR + 1), F.least(F.lit(NEAR), start))
    around = F.concat_ws(" | ", before, F.substr("text", end + 1, F.lit(NEAR)))
    contexts = mention.select(F.xxhash64("span.value").alias("value"), around.alias("around")).distinct()
    near = contexts.select("value", F.explode(_words(F.col("around"))).alias("term")).groupBy("term", "value").count()
    candidates = (
        near.groupBy("term")
        .agg(F.max("count").alias("together"), F.sum("count").alias("anywhere"))
        .where((F.col("together") >= LEAST_CONTEXTS) & (F.col("together") >= GENERALISE * F.col("anywhere")))
        .select("term", "together")
        .checkpoint()
    )
    words = docs.select("id", F.xxhash64("text").alias("copy"), F.explode(_words(F.col("text"))).alias("term"))
    held = words.join(bounded_broadcast(candidates, BROADCAST_ROWS), "term").checkpoint()
    texts = held.select("term", "together", "copy").distinct().groupBy("term").agg(
        (F.max("together") / F.greatest(F.count("*"), F.max("together"))).alias("disclosure")
    )
    return held.select("id", "term").join(texts.where(F.col("disclosure") >= GENERALISE), "term")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every whole text: ``id_col``, ``text`` and ``spans``.

    A span has ``start`` and ``end`` in characters (the end exclusive),
    ``kind`` (a position in ``KINDS``) and ``value``; a disclosing word never
    overlaps another span.  A null text is empty.  Rows with equal ids share
    the words looked for; a row with a null id only gets the four patterns.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("known", known_spans(F.col("text")))
    terms = disclosing_terms(rows).groupBy("id").agg(
        F.array_sort(F.collect_set("term")).alias("terms"),
        F.array_sort(F.collect_set(F.when(F.col("disclosure") >= REMOVE, F.col("term")))).alias("removed"),
    )
    rows = rows.join(bounded_broadcast(terms.checkpoint(), BROADCAST_ROWS), "id", "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    free = F.filter(
        located(F.col("text"), pattern, "term"),
        lambda t: ~F.exists("known", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
    )
    spans = F.when(F.col("terms").isNull(), F.col("known")).otherwise(F.array_sort(F.concat("known", free)))
    return rows.select(F.col("id").alias(id_col), "text", spans.alias("spans"), "removed")


def sanitise(found: DataFrame) -> DataFrame:
    """Replace ``text`` of ``find_personal_data`` rows: values by their kind, words by ``[WORD]`` or by nothing.

    Where spans overlap, the first one stands for all of them.
    """
    label = F.array(*(F.lit(f"[{name}]") for name in ("EMAIL", "IP", "CARD", "PHONE", "WORD")))

    def step(state: Column, span: Column) -> Column:
        gone = F.coalesce(F.array_contains("removed", F.lower(span["value"])), F.lit(False)) & (span["kind"] == 4)
        gap = F.substr("text", state["at"] + 1, span["start"] - state["at"])
        new = F.concat(state["out"], gap, F.when(gone, "").otherwise(F.get(label, span["kind"])))
        inside = span["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.when(inside, state["out"]).otherwise(new).alias("out")
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("spans", begin, step, lambda s: F.concat(s["out"], F.substr("text", s["at"] + 1, F.length("text"))))
    return found.withColumn("text", clean).drop("spans", "removed")

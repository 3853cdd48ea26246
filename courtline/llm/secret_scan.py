"""Secrets in texts: known forms, and strings too random to be words.

Three patterns find assignments of passwords, keys and tokens, access key ids
and long hexadecimal strings.  Beyond those, every long unbroken string of key
characters is examined with a sliding window: the Shannon entropy of the
characters in the window is kept up to date by counting one character in and
one out, and must exceed a limit that depends on the character class.  Strings
on the allow list (identifiers that look random but are public) are left alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from courtline.llm.batches import few_rows
from courtline.session import ship_package

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}")
# least entropy of a window, in bits a character, by the characters the string is made of
ENTROPY_LIMITS = {"hex": 3.0, "letters and digits": 3.8, "base64": 3.9}
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    r"[0-9_=+/-]+",  # numbers, dates, rules
    r"[A-Za-z][A-Za-z_/=+-]*",  # words, joined words and paths
    r".*EXAMPLE.*",  # sample credentials of documentation
)

Span = tuple[str, int, int]


def known_spans(text: str) -> list[Span]:
    """Matches of the three patterns, by start, then kind; ends are exclusive."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def character_class(string: str) -> str:
    """The narrowest class that holds all characters of a candidate."""
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", string):
        return "hex"
    return "letters and digits" if string.isalnum() else "base64"


def random_ranges(string: str, limit: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Stretches of a string covered by windows whose entropy is at least ``limit``."""
    # one character is counted in before one is counted out
    terms = [0.0] + [n * math.log2(n) for n in range(1, window + 2)]
    counts: dict[str, int] = {}
    total = 0.0  # sum of n log n over the window's characters; entropy is log(window) - total / window
    most = (math.log2(window) - limit) * window + 1e-9
    begin = end = -1
    for i, char in enumerate(string):
        n = counts.get(char, 0)
        total += terms[n + 1] - terms[n]
        counts[char] = n + 1
        if i >= window:
            gone = string[i - window]
            n = counts[gone]
            total += terms[n - 1] - terms[n]
            counts[gone] = n - 1
        if i >= window - 1 and total <= most:
            if i - window + 1 > end:
                if end > 0:
                    yield begin, end
                begin = i - window + 1
            end = i + 1
    if end > 0:
        yield begin, end


def find_secrets(text: str | None, allowed: re.Pattern) -> list[Span]:
    """All spans of a text: those of the patterns, and random stretches that they do not touch."""
    text = text or ""
    found = known_spans(text)
    taken = bytearray(len(text)) if found else b""
    for _, start, end in found:
        taken[start:end] = b"\1" * (end - start)
    for match in CANDIDATE.finditer(text):
        string = match.group()
        if allowed.fullmatch(string):
            continue
        for start, end in random_ranges(string, ENTROPY_LIMITS[character_class(string)]):
            start, end = start + match.start(), end + match.start()
            if not any(taken[start:end]):
                found.append(("entropy", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by ``[SECRET]``; overlapping spans share one."""
    if text is None or not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _any_of(patterns: tuple[str, ...]) -> str:
    return "|".join(f"(?:{p})" for p in patterns) or r"(?!)"


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Secrets of every whole text.

    Returns ``id_col``, ``secrets`` (kind, start and end in characters, the end
    exclusive) and ``redacted``, the text with each secret replaced by
    ``[SECRET]``.  A null text has no secrets and stays null.  ``allow`` lists
    patterns of whole strings that the entropy test leaves alone.
    """
    ship_package(docs.sparkSession)
    pattern = _any_of(allow)
    kind = docs.schema[id_col].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = re.compile(pattern)
        for batch in few_rows(batches):
            spans, texts = [], []
            for text in batch.column(1).to_pylist():
                found = find_secrets(text, allowed)
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                texts.append(redact(text, found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, pa.list_(span)), pa.array(texts, pa.string())],
                names=[id_col, "secrets", "redacted"],
            )

    schema = f"`{id_col}` {kind}, secrets array<struct<kind:string,start:int,end:int>>, redacted string"
    return docs.select(id_col, text_col).mapInArrow(scan, schema)


def redact_texts(docs: DataFrame, text_col: str = "text", allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[SECRET]``; other columns stay as they are."""
    ship_package(docs.sparkSession)
    pattern = _any_of(allow)
    place = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = re.compile(pattern)
        for batch in few_rows(batches):
            texts = [redact(text, find_secrets(text, allowed)) for text in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(clean, docs.schema)

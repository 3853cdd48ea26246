"""Player-name keys shared by the box-score and projection sites.

The key of a name is built, in order, by: replacing a known alias by the
box-score spelling, removing accents (canonical decomposition, then dropping
combining marks, so 'ć' becomes 'c' while 'Ø', 'Đ' and 'Ł' stay), splitting on
single spaces, removing dots from the first token, and keeping the first two
tokens joined by one space.  A one-token name keeps its single token.  Case is
kept and nothing is trimmed.  Distinct players can share a key ('Jaren Jackson'
and 'Jaren Jackson Jr.'), which is why joins on the key pick one row per key.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.joins import bounded_broadcast

# name_aliases is a short fixed list of alternative spellings.
ALIASES_MAX_ROWS = 100_000


@cache
def accented_letters() -> tuple[str, str]:
    """Every letter that is one letter and combining marks, and that letter for each, in the same order."""
    accented, plain = [], []
    for letter in map(chr, range(sys.maxunicode + 1)):
        parts = unicodedata.decomposition(letter)
        if parts and not parts.startswith("<") and unicodedata.category(letter) != "Mn":
            left = [c for c in unicodedata.normalize("NFD", letter) if unicodedata.category(c) != "Mn"]
            if len(left) == 1:
                accented.append(letter)
                plain.append(left[0])
    return "".join(accented), "".join(plain)


def strip_accents(name: Column) -> Column:
    """Letters without their combining marks; signs made of several letters, such as Hangul syllables, stay whole."""
    accented, plain = accented_letters()
    stripped = F.regexp_replace(F.translate(name, accented, plain), r"\p{Mn}+", "")
    return F.when(name.rlike(r"[^\x00-\x7F]"), stripped).otherwise(name)


def key_from_unaccented(name: Column) -> Column:
    """First-token dots removed, first two tokens kept (built-in expressions only)."""
    parts = F.split(name, " ")
    first = F.regexp_replace(F.get(parts, 0), r"\.", "")
    return F.when(F.size(parts) >= 2, F.concat(first, F.lit(" "), F.get(parts, 1))).otherwise(first)


def with_name_key(df: DataFrame, name_col: str, aliases: DataFrame, out: str = "name_key") -> DataFrame:
    """Add the join key of ``name_col`` as column ``out``."""
    lookup = bounded_broadcast(
        aliases.select(F.col("alias").alias("_alias"), F.col("name").alias("_alias_name")),
        ALIASES_MAX_ROWS,
    )
    joined = df.join(lookup, F.col(name_col) == F.col("_alias"), "left")
    aliased = F.coalesce(F.col("_alias_name"), F.col(name_col))
    return joined.withColumn(out, key_from_unaccented(strip_accents(aliased))).drop("_alias", "_alias_name")

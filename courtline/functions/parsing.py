"""Cell parsing for landed text tables, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-based pieces of the multi-line projection player cell:
# initial and surname, full name, position, away code, '@', home code, tip time.
PLAYER_PIECES = {"name": 1, "pos": 2, "team": 5, "opp": 3, "game": 6}

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def player_cell_pieces(cell: Column | str) -> Column:
    """Split on newlines, strip spaces and tabs from both ends, drop empty pieces."""
    pieces = F.transform(F.split(_col(cell), "\n"), lambda p: F.btrim(p, F.lit(" \t")))
    return F.filter(pieces, lambda p: p != F.lit(""))


def player_cell_fields(cell: Column | str) -> dict[str, Column]:
    """name, pos, team (home side), opp (away side) and game of a player cell.

    Missing pieces give null.  Codes are returned as written.
    """
    pieces = player_cell_pieces(cell)
    return {field: F.get(pieces, idx) for field, idx in PLAYER_PIECES.items()}


def parse_salary(text: Column | str) -> Column:
    """'$10,500' -> 10500: drop the first character and every comma; null if unreadable."""
    digits = F.regexp_replace(F.substring(_col(text), 2, 1 << 30), ",", "")
    return F.when(digits.rlike(WHOLE_NUMBER), digits.try_cast("int"))


def parse_double(text: Column | str) -> Column:
    """Text -> double, null unless it is a number written in digits (so not ``NaN``, ``Infinity`` or ``12d``)."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def is_whole_number(text: Column | str) -> Column:
    """True when the cell is an integer written in digits (optionally signed) that fits an int."""
    text = _col(text)
    return text.rlike(WHOLE_NUMBER) & text.try_cast("int").isNotNull()


def whole_number_or_null(text: Column | str) -> Column:
    """True when the cell is null or a whole number."""
    text = _col(text)
    return text.isNull() | is_whole_number(text)


def starts_inactive(mp: Column | str) -> Column:
    """True when the minutes cell starts with 'Did' or 'Not' (case-sensitive); false for null."""
    return F.coalesce(F.substring(_col(mp), 1, 3).isin("Did", "Not"), F.lit(False))


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space, keeping inner newlines."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")

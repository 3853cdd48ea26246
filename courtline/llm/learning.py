"""Helpers of the operators that learn from labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(id_col: Column | str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fixed split of rows into folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor if isinstance(id_col, str) else (
        F.crc32(id_col.cast("string").cast("binary")) % divisor
    )


def bounded_sample(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of their id, or all rows when there are no more than that.

    The same rows are chosen in every run.
    """
    total = rows.select(id_col).count()
    if total <= size:
        return rows
    step = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(step)) < int(step * size / total))

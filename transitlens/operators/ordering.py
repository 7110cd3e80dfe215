"""Final ordering of a report and single-key slices for inspection.

Reports carry no order of their own; a sort is applied only on request, as the
last step, because a global sort is a range-partitioning shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered(df: DataFrame, keys: list[str], descending: tuple[str, ...] = ()) -> DataFrame:
    """Sort by ``keys``: ascending with nulls last, or descending with nulls
    first for the keys named in ``descending``. Text compares by code point."""
    cols = [
        F.col(k).desc_nulls_first() if k in descending else F.col(k).asc_nulls_last()
        for k in keys
    ]
    return df.orderBy(*cols)


def slice_by(df: DataFrame, column: str, value) -> DataFrame:
    """Every column of the rows whose ``column`` equals ``value``; nulls never match."""
    return df.where(F.col(column) == F.lit(value))

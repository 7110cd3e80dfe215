"""Counts of keys, present, missing and distinct."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_keyed(df: DataFrame, by: str, key: str, name: str = "keyed_rows") -> DataFrame:
    """Rows with a non-null ``key`` per ``by``; groups without one do not appear."""
    return df.where(F.col(key).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias(name))


def null_counts(df: DataFrame, by: list[str], key: str) -> DataFrame:
    """Null, non-null and distinct non-null values of ``key`` per group."""
    return df.groupBy(*by).agg(
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count(F.col(key)).alias("non_null_keys"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
    )

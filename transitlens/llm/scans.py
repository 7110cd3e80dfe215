"""Running totals along large keys, intermediate tables, and lists small enough to broadcast."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.sources.writers import new_output_folder, write_parquet

# Rows and elements of lists, together, that are broadcast at most.
BROADCAST_ELEMENTS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that what is built on it
    never computes it anew."""
    path = new_output_folder(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running(
    rows: DataFrame, keys: list[str], chunk: str, order: list[str | Column], values: dict[str, Column],
    total: Callable[[Column], Column] = F.sum, add: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """``rows`` with running totals of ``values``, each row's own included, along
    ``chunk`` and ``order`` within equal ``keys``.

    A task sorts the rows of one chunk only, so a key may hold any share of all
    rows. Keys and chunks are never null. Names in ``values`` are new columns.
    """
    inside = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    names = {name: f"ahead_{name}" for name in values}
    ahead = rows.groupBy(*keys, chunk).agg(*[total(v).alias(n) for n, v in values.items()]).select(
        *keys, chunk, *[F.coalesce(total(F.col(n)).over(before), F.lit(0)).alias(a) for n, a in names.items()])
    return rows.join(ahead, [*keys, chunk]).withColumns(
        {n: add(F.col(names[n]), total(v).over(inside)) for n, v in values.items()}).drop(*names.values())


def broadcast_short_lists(df: DataFrame, column: str) -> DataFrame:
    """``df`` kept in the shared folder, and marked for broadcast if its rows and the
    elements of the lists in ``column`` are few."""
    df = df.checkpoint()
    elements = df.agg(F.sum(F.size(column) + 1)).first()[0] or 0
    return F.broadcast(df) if elements <= BROADCAST_ELEMENTS else df

"""Reading the source tables with declared schemas.

Every reader takes a path, so the same code serves a local folder, HDFS or an
object store. Nothing here triggers a Spark job except the row-count check
before a broadcast (``broadcast_if_small``), which a lookup table small on disk
skips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.sources.schemas import LOOKUP_TABLES, SCHEMAS, TRANSFER_TABLES
from transitlens.sources.writers import stored_bytes

# A lookup is broadcast to every task only when it holds at most this many rows.
# The station, period and stop lookups hold at most a few thousand rows.
BROADCAST_ROW_LIMIT = 200_000

# A lookup table whose stored files total at most this many bytes is broadcast
# without counting its rows: the file system's listing proves the bound, so no
# Spark job runs. Larger tables fall back to the row count.
BROADCAST_STORED_BYTES = 8 * 1024 * 1024

# A text that never occurs in a field. Used as the CSV reader's null marker, it
# leaves nulls to empty fields only, so a quoted empty string stays a string.
NO_NULL_TEXT = "\u0002"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table (a file or a folder) with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, *, check_header: bool = True
) -> DataFrame:
    """Read a quoted CSV with a header line, failing on any malformed line.

    With ``check_header`` the header names must match the schema, compared
    case-insensitively, so a file whose columns moved fails instead of binding
    values to the wrong column. Doubled quotes inside a quoted value are read
    as one quote, and a quoted value may hold line breaks; CRLF and LF line ends
    read the same. An empty field reads as
    null and a quoted empty string ``""`` as an empty string.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", NO_NULL_TEXT)
        .option("enforceSchema", not check_header)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it provably holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    a lookup unexpectedly grows; beyond the bound the join is left to the planner,
    which shuffles both sides (and splits skewed partitions under adaptive
    execution) instead of shipping a large table to every executor.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


class Sources:
    """The transit tables of one folder, each read with its declared schema.

    ``root`` holds one ``<name>.parquet`` file or folder per table. Fact tables
    are plain lazy scans, so Catalyst pushes filters and column pruning into
    them. Lookup tables come back broadcast when their size check passes (their
    stored bytes, or else their row count); the check runs once per table and
    ``Sources`` object.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lookups: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS[name])

    def lookup(self, name: str) -> DataFrame:
        if name not in LOOKUP_TABLES:
            raise ValueError(f"{name} is not a lookup table")
        if name not in self._lookups:
            df = self.table(name)
            if stored_bytes(self.spark, self.path(name)) <= BROADCAST_STORED_BYTES:
                df = F.broadcast(df)
            else:
                df = broadcast_if_small(df, BROADCAST_ROW_LIMIT)
            self._lookups[name] = df
        return self._lookups[name]

    def transfers(self, kind: str) -> DataFrame:
        """One transfer table by kind: 'b2r', 'r2b' or 'b2b'."""
        return self.table(TRANSFER_TABLES[kind])

    # Short names for the tables used everywhere.
    @property
    def bus(self) -> DataFrame:
        return self.table("bus_movement")

    @property
    def rail(self) -> DataFrame:
        return self.table("rail_ridership")

    @property
    def station_dim(self) -> DataFrame:
        return self.lookup("station_dim")

    @property
    def hour_period(self) -> DataFrame:
        return self.lookup("hour_period")

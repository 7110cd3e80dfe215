"""An idempotent, compacted change log for streaming aggregates.

A streaming aggregation in update mode emits, each micro-batch, the groups
whose totals changed, with their new full values. ``ChangeLog`` writes each
batch to its own ``changes/batch_id=<n>`` folder with overwrite, so a batch
that Spark replays after a failure rewrites the same folder instead of adding
a copy. The current table is, per key, the row of the highest batch id.

Every ``compact_every`` batches the log also commits a snapshot of the current
table, ``snapshots/through_batch=<n>``: the previous snapshot merged with the
batches after it. A read takes the newest committed snapshot and only the
batches after it, so its cost is bounded by the number of keys plus at most
``compact_every`` batches, however long the stream has run. Snapshots are
committed through a staging folder and a rename, so a stop part way leaves
no half-written snapshot; a replayed batch finds its snapshot committed and
leaves it as it is (a replay writes the same values).

The running totals themselves live in the query's state store (checkpointed
with the query), so late rows for an old day update that day's group and the
change log records the new value.

Totals that only add up need no running totals. With ``additive`` each batch
holds what its own rows add to their keys, and the current value of a key is the
sum over the batches. The query then keeps no state, and late rows for an old day
are one more amount to add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.sources.writers import commit_table, list_folders, path_exists

BATCH_COLUMN = "batch_id"
SNAPSHOT_COLUMN = "through_batch"
DEFAULT_COMPACT_EVERY = 10


class ChangeLog:
    def __init__(self, path: str, keys: list[str], schema: T.StructType,
                 compact_every: int = DEFAULT_COMPACT_EVERY, additive: bool = False):
        if compact_every < 1:
            raise ValueError("compact_every must be at least 1")
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every
        self.additive = additive
        self.changes = f"{self.path}/changes"
        self.snapshots = f"{self.path}/snapshots"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.changes}/{BATCH_COLUMN}={batch_id}"
        )
        if (batch_id + 1) % self.compact_every == 0:
            self._compact(batch.sparkSession, batch_id)

    def _ids(self, spark: SparkSession, root: str, column: str) -> list[int]:
        prefix = f"{column}="
        return sorted(int(name[len(prefix):]) for name in list_folders(spark, root)
                      if name.startswith(prefix))

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        target = f"{self.snapshots}/{SNAPSHOT_COLUMN}={batch_id}"
        if path_exists(spark, target):
            return
        commit_table(self._current(spark, through=batch_id), target)

    def _current(self, spark: SparkSession, through: int | None = None) -> DataFrame:
        """The current value of every key, counting batches up to ``through``."""
        snaps = [s for s in self._ids(spark, self.snapshots, SNAPSHOT_COLUMN)
                 if through is None or s <= through]
        base = snaps[-1] if snaps else -1
        later = [b for b in self._ids(spark, self.changes, BATCH_COLUMN)
                 if b > base and (through is None or b <= through)]
        full = T.StructType(self.schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        parts = []
        if snaps:
            snapshot = spark.read.schema(self.schema).parquet(
                f"{self.snapshots}/{SNAPSHOT_COLUMN}={base}")
            if not later:
                return snapshot
            parts.append(snapshot.withColumn(BATCH_COLUMN, F.lit(base).cast("long")))
        if later:
            parts.append(
                spark.read.schema(full).option("basePath", self.changes).parquet(
                    *[f"{self.changes}/{BATCH_COLUMN}={b}" for b in later])
            )
        if not parts:
            return spark.createDataFrame([], self.schema)
        log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        if self.additive:
            return log.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values]).select(
                *self.schema.fieldNames())
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(
            *self.schema.fieldNames()
        )

    def last_batch(self, spark: SparkSession) -> int:
        """The highest batch id written so far; -1 before the first batch."""
        ids = self._ids(spark, self.changes, BATCH_COLUMN)
        return ids[-1] if ids else -1

    def current(self, spark: SparkSession) -> DataFrame:
        """The current value of every key."""
        return self._current(spark)

"""Writing results: Parquet tables, CSV deliveries and whole-table commits.

Outputs go under a shared folder. When a caller gives none, jobs use the
cluster's shared ``spark.checkpoint.dir``, never a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach, "
            "or pass an explicit output folder"
        )
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's outputs under the shared folder."""
    return f"{shared_folder(spark)}/transitlens/{name}-{uuid.uuid4().hex[:12]}"


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
    sort_by: list[str] | None = None,
) -> None:
    """Write ``df`` as Parquet; a rerun overwrites instead of appending.

    Spark sorts the rows of each task by ``partition_by`` before it writes them. Rows
    are therefore rebalanced first: a task sorts one bounded piece, however much of
    the source it would have read, and a partition gets few files. ``sort_by`` orders
    the rows within each file. Rows are dealt by these columns too, as a source in
    order of time brings a whole month from one task, which only a finer key divides.
    """
    order = [*(partition_by or []), *(sort_by or [])]
    if partition_by:
        df = df.hint("rebalance", *order)
    if sort_by:
        df = df.sortWithinPartitions(*order)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, *, upper_header: bool = False) -> None:
    """Deliver ``df`` as a CSV folder, each file starting with a header line.

    Text is quoted where it holds a comma, a quote (doubled) or a line break. Nulls
    are empty fields and empty strings ``""``. The header holds the column names,
    upper-cased on request. One file per partition, written in parallel. ``path``
    must not exist yet.
    """
    named = df.toDF(*[c.upper() for c in df.columns]) if upper_header else df
    (
        named.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path`` (a file or a folder), from the
    file system's metadata alone."""
    fs, jpath = _hadoop_fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (none when it does not exist); names
    starting with ``_`` or ``.`` (staging and hidden folders) are left out."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    return [n for n in names if not n.startswith(("_", "."))]


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table that finished writing (its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def commit_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> None:
    """Write ``df`` to ``path`` so readers see the whole table or none of it.

    The rows go to a unique staging folder beside the target first; only after
    Spark's job commit succeeds is the folder renamed into place. A stop part
    way leaves the target absent, or, where a rename copies file by file, without
    its marker; such a leftover is moved to the staging folder, which is never
    read. A finished table is left as it is.
    """
    spark = df.sparkSession
    target = path.rstrip("/")
    parent, name = target.rsplit("/", 1)
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex[:12]}"
    fs, jtarget = _hadoop_fs(spark, target)
    jvm = spark.sparkContext._jvm
    if committed(spark, target):
        raise RuntimeError(f"{target} already exists; it is committed and left as is")
    write_parquet(df, staging, partition_by, sort_by=sort_by)
    if fs.exists(jtarget) and not fs.rename(
            jtarget, jvm.org.apache.hadoop.fs.Path(f"{staging}-unfinished")):
        raise RuntimeError(f"could not move the unfinished {target} aside")
    fs.mkdirs(jtarget.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), jtarget):
        raise RuntimeError(f"could not move {staging} to {target}")


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None,
            sort_by: list[str] | None = None) -> DataFrame:
    """Commit ``df`` whole as a Parquet table at ``path`` and return the table as
    written, read back with the same schema."""
    commit_table(df, path, partition_by, sort_by)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)

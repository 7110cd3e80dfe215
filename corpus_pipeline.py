"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept. Its result is
written to a shared folder and read again. A run that is given the folder of one
that stopped goes on after the last stage finished there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import credentials, language, lines, packing, simhash
from transitlens.llm.wordpieces import default_tokenizer
from transitlens.sources.writers import committed, new_output_folder, write_parquet

# Texts in which less than this share of the words fits any known language go.
MIN_FITTING_SHARE = 0.1
# Whole texts are long: so many at most go to a Python worker in one batch.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
MAX_BATCH_ROWS = 1000


def hold_small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size, unless it is lower already. Zero and negative
    sizes mean no limit. It holds when a stage's result is computed, so stages leave it
    lowered; ``run`` puts it back."""
    rows = int(spark.conf.get(BATCH_ROWS))
    if not 0 < rows <= MAX_BATCH_ROWS:
        spark.conf.set(BATCH_ROWS, str(MAX_BATCH_ROWS))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in languages that the labelled ones teach, also in several at once.
    Null texts, and those without letters or whose words fit no known language, go.
    A missing language is filled in with the likeliest. Where no document is
    labelled, all texts with letters stay."""
    hold_small_batches(spark)
    tagger = language.learn_languages(docs)
    if not tagger.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, tagger)
    known = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("fitting") >= MIN_FITTING_SHARE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those of which
    nothing is left go."""
    hold_small_batches(spark)
    out = lines.remove_repeated_lines(docs)
    left = (F.col("lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return out.where(left).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    hold_small_batches(spark)
    return simhash.keep_one_of_each_group(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential."""
    return credentials.redact_credentials(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' word pieces, packed into training sequences."""
    hold_small_batches(spark)
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("repeated_passages", remove_repeated_passages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("credentials", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written below ``folder``. Stages
    that are finished there are read instead, so a folder belongs to one input."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = folder or new_output_folder(spark, "corpus")
    batch_rows = spark.conf.get(BATCH_ROWS)
    try:
        for name, stage in STAGES:
            if not committed(spark, f"{folder}/{name}"):
                write_parquet(stage(spark, docs, sf_dir), f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
    finally:
        spark.conf.set(BATCH_ROWS, batch_rows)
    return docs

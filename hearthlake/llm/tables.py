"""Helpers for corpus tables, training labels and intermediate operator results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, xxhash64

from hearthlake.session import materialize, tuning
from hearthlake.sources.inputs import input_path

LABEL_FOLDS = 5
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels` or `pages` from a data directory."""
    return spark.read.parquet(input_path(data_dir, table_name))


def text_or_empty(column: str = "text") -> Column:
    """Normalize a text column, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set. False for a null id."""
    return (crc32(doc_id.cast("string")) % LABEL_FOLDS).eqNullSafe(0)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and the 0/1 `label_col` as `label`, one row per non-holdout document.

    Null ids, null labels and documents with conflicting labels are dropped.
    """
    typed_labels = labels.select(
        col("doc_id").cast("bigint"), col(label_col).cast("int").alias("label")
    )
    return (
        typed_labels.dropna()
        .filter(~is_held_out(col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a uniform, deterministic sample of at most `max_rows` rows by hashing `doc_id`."""
    return df.orderBy(xxhash64("doc_id")).limit(max_rows)


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its upstream shuffle files."""
    with tuning(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

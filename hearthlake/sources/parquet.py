"""Helpers for reading and writing partitioned Parquet, shared by both table types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthlake.functions.text import sql_name
from hearthlake.session import WIDE_ROW_TUNING, tuning

MAX_ROWS_PER_FILE = 5_000_000
_WRITE_TUNING = {
    **WIDE_ROW_TUNING,
    # Each file has a fixed overhead, so even a small write to many partitions needs many tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def write_partitions(df: DataFrame, location: str, partition_column: str) -> None:
    """Write Snappy Parquet, overwriting only the partitions present in `df`."""
    with tuning(df.sparkSession, _WRITE_TUNING):
        (
            df.write.mode("overwrite")
            .options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=MAX_ROWS_PER_FILE
            )
            .parquet(location, partitionBy=partition_column, compression="snappy")
        )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read the folders with columns in schema order. Return an empty DataFrame if none are given."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    # By default, Spark runs one file listing task per folder, regardless of the number of cores.
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with tuning(spark, {parallelism_key: spark.sparkContext.defaultParallelism}):
        df = spark.read.schema(schema).options(**options).parquet(*folders)
    return df.selectExpr(*map(sql_name, schema.names))

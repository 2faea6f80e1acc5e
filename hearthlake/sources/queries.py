"""Standalone source queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.operators.shaping import union_captures
from hearthlake.sources.inputs import read_input
from hearthlake.sources.lake import Lake
from hearthlake.sources.pages import PAGE_KEYS, get_latest_valid_records


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened records from each page's latest valid fetch, with their page keys."""
    return get_latest_valid_records(
        read_input(spark, data_dir, "search_pages"), keep=[*PAGE_KEYS, "record_number"]
    )


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw table with the records from the landed pages."""
    landed_df = get_latest_valid_records(
        read_input(spark, data_dir, "search_pages"), keep=PAGE_KEYS
    )
    return union_captures(read_input(spark, data_dir, "raw_listings"), landed_df)


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw partitions and files from folder listings. Unpartitioned input is partitioned first."""
    table = Lake(spark, data_dir).raw
    if not table.days():
        table = Lake.scratch(spark).raw
        table.add_days(read_input(spark, data_dir, "raw_listings"))
    return table.partitions()

"""Entry points that run sketch-based queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.sketches import rollups, turnover
from hearthlake.sources.inputs import read_input
from hearthlake.sources.lake import Lake


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listings per city and month from stored daily sketches."""
    panel = read_input(spark, data_dir, "staged_listings")
    table = rollups.store_listing_sketches(Lake.scratch(spark), panel)
    return rollups.distinct_listings(table.read())


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per city and month from stored daily sketches."""
    panel = read_input(spark, data_dir, "staged_listings")
    table = rollups.store_price_sketches(Lake.scratch(spark), panel)
    return rollups.price_percentiles(table.read())


def approx_capture_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of listings shared by each pair of captures."""
    return turnover.estimate_capture_overlap(
        read_input(spark, data_dir, "raw_listings")
    )

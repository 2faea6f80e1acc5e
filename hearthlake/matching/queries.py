"""Entry points that run listing matching on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.matching import identity, likeness
from hearthlake.sources.inputs import read_input


def near_duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listing ids whose addresses fuzzy-match."""
    return identity.near_duplicate_addresses(
        read_input(spark, data_dir, "raw_listings")
    )


def property_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing id to a physical property."""
    return identity.property_clusters(read_input(spark, data_dir, "raw_listings"))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest comparables and their implied prices."""
    return likeness.find_comparables(read_input(spark, data_dir, "raw_listings"))


def similar_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five most similar homes in its state by price, size and room counts."""
    return likeness.find_similar_homes(read_input(spark, data_dir, "raw_listings"))

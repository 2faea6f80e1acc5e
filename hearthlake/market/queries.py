"""Entry points that run the market analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.market import geography, indexes, pace, valuation
from hearthlake.sources.inputs import read_input


def time_on_market_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of listings still on the market by days listed and home type."""
    return pace.survival_curves(read_input(spark, data_dir, "raw_listings"))


def market_stress_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's shares of price-reduced, distressed and stale listings."""
    return pace.stress_shares(read_input(spark, data_dir, "raw_listings"))


def valuation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare asking prices with estimated value, assessed value and rent per ZIP code."""
    return valuation.valuation_ratios(read_input(spark, data_dir, "raw_listings"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price-per-square-foot outliers within each ZIP code and home type."""
    return valuation.price_outliers(read_input(spark, data_dir, "raw_listings"))


def size_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of asking price to living area, per city and home type."""
    return valuation.size_elasticity(read_input(spark, data_dir, "raw_listings"))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained asking-price index per state from listings in consecutive captures."""
    return indexes.matched_index(read_input(spark, data_dir, "raw_listings"))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price-per-square-foot index adjusted for location and home type mix."""
    return indexes.mix_adjusted_index(read_input(spark, data_dir, "raw_listings"))


def price_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expensive neighbourhoods as connected regions of grid cells."""
    return geography.price_hotspots(read_input(spark, data_dir, "raw_listings"))


def smooth_zip_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth price per square foot for every ZIP code, including those with few or no listings."""
    raw = read_input(spark, data_dir, "raw_listings")
    return geography.smooth_zip_prices(raw, read_input(spark, data_dir, "zip_areas"))

"""Entry points that train and test the models on the captures in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.models import estimates, forecast, outcomes, outlook, segments
from hearthlake.sources.inputs import has_input, read_input
from hearthlake.sources.lake import Lake


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair price for each held-out listing from its location, type and size."""
    return estimates.fair_prices(read_input(spark, data_dir, "raw_listings"))


def impute_living_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate living area for homes where it is missing, and for held-out homes."""
    return estimates.living_areas(read_input(spark, data_dir, "raw_listings"))


def price_cut_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out listing's price cut probability within eight weeks of `first_seen`."""
    return outcomes.predict_price_cuts(read_input(spark, data_dir, "raw_listings"))


def market_exit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent listing's probability of being absent from the next capture."""
    return outcomes.exit_chances(read_input(spark, data_dir, "raw_listings"))


def home_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into eight market segments by price, size and room counts."""
    return segments.home_segments(read_input(spark, data_dir, "raw_listings"))


def inventory_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ZIP code's listing count for the last four captures."""
    return forecast.inventory_forecast(read_input(spark, data_dir, "raw_listings"))


def publish_market_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four-week exit and supply outlook, and join actuals from any later pages."""
    lake = Lake.scratch(spark)
    raw = read_input(spark, data_dir, "raw_listings")
    outlook.fit_outlook(lake, raw)
    published = outlook.outlook_table(lake).read(outlook.publish_outlook(lake, raw))
    if not has_input(spark, data_dir, "search_pages"):
        return outlook.track_outlook(published)
    return outlook.track_outlook(published, read_input(spark, data_dir, "search_pages"))

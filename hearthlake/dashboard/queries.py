"""Named dashboard queries that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.dashboard import (
    filters,
    open_houses,
    overviews,
    shortlist,
    supply,
    trends,
)
from hearthlake.operators.metrics import market_metrics
from hearthlake.sources.inputs import read_input
from hearthlake.sources.lake import Lake


def metrics_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market metrics that match each saved filter."""
    curated = market_metrics(read_input(spark, data_dir, "staged_listings"))
    return filters.metrics_slice(
        curated, read_input(spark, data_dir, "dashboard_filters")
    )


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five overview metrics for each saved filter."""
    panel = read_input(spark, data_dir, "staged_listings")
    return filters.overview(panel, read_input(spark, data_dir, "dashboard_filters"))


def overview_any_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five overview metrics for every day, city and ZIP code filter, saved or not."""
    panel = read_input(spark, data_dir, "staged_listings")
    return overviews.store_overviews(Lake.scratch(spark), panel).read()


def available_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings on the market that match each saved filter."""
    panel = read_input(spark, data_dir, "staged_listings")
    return filters.available_listings(
        panel, read_input(spark, data_dir, "dashboard_filters")
    )


def market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time series of the five market metrics, per city and overall."""
    return trends.market_trend(read_input(spark, data_dir, "staged_listings"))


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly supply and median price by region, by state and overall."""
    panel = read_input(spark, data_dir, "staged_listings")
    return trends.regional_rollup(panel, read_input(spark, data_dir, "zip_areas"))


def market_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ZIP code's supply and median price week over week, ranked by price."""
    return trends.week_over_week(read_input(spark, data_dir, "staged_listings"))


def inventory_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-week moving average of each city's daily inventory."""
    return trends.inventory_moving_average(
        read_input(spark, data_dir, "staged_listings")
    )


def listing_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's distribution of listings across price bands."""
    return supply.price_distribution(read_input(spark, data_dir, "staged_listings"))


def home_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's daily listings by home type."""
    return supply.home_type_mix(read_input(spark, data_dir, "staged_listings"))


def best_value_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five family homes with the lowest price per square foot, per day and city."""
    return supply.best_value_listings(read_input(spark, data_dir, "staged_listings"))


def buyer_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pareto-optimal homes by price, size, schools and safety, per capture and region."""
    table_names = ("raw_listings", "zip_areas", "school_ratings", "crime_reports")
    inputs = (read_input(spark, data_dir, name) for name in table_names)
    return shortlist.store_shortlist(Lake.scratch(spark), *inputs).read()


def listing_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing counts and median prices per map cell at three zoom levels."""
    return supply.map_grid(read_input(spark, data_dir, "raw_listings"))


def lot_size_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median lot size per market, both using and ignoring the reported unit."""
    return supply.lot_size_by_unit(read_input(spark, data_dir, "raw_listings"))


def open_house_showings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated schedule of all announced open houses."""
    return open_houses.build_schedule(read_input(spark, data_dir, "raw_listings"))


def open_house_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open houses per city and day, and find the time of peak concurrency."""
    return open_houses.compute_daily_peaks(read_input(spark, data_dir, "raw_listings"))

"""Entry points that run data quality audits and repairs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.operators.metrics import market_metrics
from hearthlake.operators.panel import daily_panel
from hearthlake.quality import (
    captures,
    cleaning,
    fetching,
    landing,
    panel_days,
    partitions,
    places,
    search_areas,
)
from hearthlake.sources.inputs import read_input
from hearthlake.sources.lake import Lake
from hearthlake.sources.pages import PAGE_KEYS


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pages received and the pages to refetch for each capture."""
    return landing.page_coverage(read_input(spark, data_dir, "search_pages"))


def page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture's missing page ranges, however large its reported page total."""
    return landing.page_gaps(read_input(spark, data_dir, "search_pages"))


def quarantine_bad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and report the failure reason and whether a retry succeeded."""
    pages = read_input(spark, data_dir, "search_pages")
    table = landing.quarantine_bad_pages(Lake.scratch(spark), pages)
    return table.read().select("fetch_id", *PAGE_KEYS, "reason", "recovered")


def page_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the source data."""
    return landing.profile_json_fields(read_input(spark, data_dir, "search_pages"))


def fetch_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per hour and how many exceeded the service's rate limit."""
    return fetching.request_rates(read_input(spark, data_dir, "search_pages"))


def page_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings in each capture that pagination drift repeated on multiple pages."""
    return fetching.page_drift(read_input(spark, data_dir, "search_pages"))


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings of each search that no other search returned."""
    return fetching.search_overlap(read_input(spark, data_dir, "search_pages"))


def search_area_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw listings to the default search area's bounding box and regions."""
    raw = read_input(spark, data_dir, "raw_listings")
    return search_areas.filter_to_search_area(
        raw, read_input(spark, data_dir, "zip_areas")
    )


def search_area_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each search returned from within its bounding box and regions."""
    return search_areas.audit_searches(
        read_input(spark, data_dir, "search_pages"),
        read_input(spark, data_dir, "search_areas"),
        read_input(spark, data_dir, "zip_areas"),
    )


def pending_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitions that each layer has yet to process, according to the catalog."""
    return partitions.pending_partitions(
        read_input(spark, data_dir, "catalog_partitions")
    )


def reconcile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and staged tables' partitions with their catalog entries."""
    layers = {
        "raw": read_input(spark, data_dir, "raw_listings"),
        "staged": read_input(spark, data_dir, "staged_listings"),
    }
    return partitions.reconcile_catalog(
        layers, read_input(spark, data_dir, "catalog_partitions")
    )


def staged_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the panel with a full calendar to find missing or duplicated days."""
    return panel_days.find_calendar_gaps(read_input(spark, data_dir, "staged_listings"))


def panel_day_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel day's source capture, lag, and number of missed listings."""
    return panel_days.day_lineage(read_input(spark, data_dir, "raw_listings"))


def validate_raw_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each validation rule, per capture."""
    raw = read_input(spark, data_dir, "raw_listings")
    return captures.validate_captures(Lake.scratch(spark), raw)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls and distinct values of every raw column, per capture."""
    return captures.profile_columns(read_input(spark, data_dir, "raw_listings"))


def capture_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per state and capture, and flag sudden drops or spikes."""
    return captures.volume_alerts(read_input(spark, data_dir, "raw_listings"))


def conflicting_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with conflicting rows within a single capture."""
    return captures.find_conflicting_rows(read_input(spark, data_dir, "raw_listings"))


def canonical_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a city to its canonical name."""
    return places.canonical_cities(read_input(spark, data_dir, "raw_listings"))


def repair_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a known ZIP code for listings whose code is missing or malformed."""
    raw = read_input(spark, data_dir, "raw_listings")
    return places.repair_zip_codes(raw, read_input(spark, data_dir, "zip_areas"))


def clean_market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market metrics after cleaning cities, ZIP codes, lot units, prices and duplicates."""
    return (
        read_input(spark, data_dir, "raw_listings")
        .transform(cleaning.clean_captures, read_input(spark, data_dir, "zip_areas"))
        .transform(daily_panel)
        .transform(market_metrics)
    )

"""Listing history queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.functions.dates import on_days
from hearthlake.history import changes, current, prices, versions
from hearthlake.operators.days import distinct_days
from hearthlake.session import new_scratch_dir
from hearthlake.sources.inputs import read_input


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one current row per listing by loading earlier captures, then upserting the latest."""
    raw = read_input(spark, data_dir, "raw_listings")
    table = current.current_listings(spark, new_scratch_dir(spark, "current-listings"))
    capture_days = distinct_days(raw)
    for batch_days in (capture_days[:-1], capture_days[-1:]):
        current.merge_captures(table, raw.filter(on_days(batch_days)))
    return table.read()


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each listing's price and status."""
    raw = read_input(spark, data_dir, "raw_listings")
    return versions.build_version_history(
        raw, new_scratch_dir(spark, "listing-versions")
    ).read()


def collapse_panel_to_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the panel into date ranges with unchanged price and status."""
    return versions.panel_spans(read_input(spark, data_dir, "staged_listings"))


def relisted_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that were withdrawn and relisted with their age reset."""
    return versions.relistings(read_input(spark, data_dir, "raw_listings"))


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or changed between consecutive captures."""
    return changes.change_feed(read_input(spark, data_dir, "raw_listings"))


def market_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflow, outflow and weeks of supply per capture and ZIP code."""
    return changes.market_flows(read_input(spark, data_dir, "raw_listings"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often listings transition between statuses or go off the market."""
    return changes.status_transitions(read_input(spark, data_dir, "raw_listings"))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deduplicated price change events from the captures."""
    return prices.price_change_events(read_input(spark, data_dir, "raw_listings"))


def price_corrected_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily median prices, as stored and corrected for the backfill's look-ahead bias."""
    return prices.corrected_history(read_input(spark, data_dir, "staged_listings"))

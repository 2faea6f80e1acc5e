"""Listing history represented as date ranges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    inline,
    lag,
    lead,
    sort_array,
    struct,
)

from hearthlake.functions.dates import split_day_runs, days_between
from hearthlake.functions.measures import has_id, has_usable_age, listing_date
from hearthlake.operators.ranking import max_row_per_key
from hearthlake.schemas import DAY
from hearthlake.sources.versioned_table import VersionedTable


def listing_versions(raw: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of listing price and status, each valid until the next starts.

    Absence from a capture does not close a version. The latest version has a null `valid_to`.
    """
    window = Window.partitionBy("zpid").orderBy(DAY)
    tracked_values = struct("price", "homestatus")
    next_start = lead("valid_from").over(
        Window.partitionBy("zpid").orderBy("version_number")
    )
    return (
        max_row_per_key(raw.filter(has_id()), ["zpid", DAY], ["price", "homestatus"])
        .withColumn(
            "is_change", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .withColumn("version_number", count_if("is_change").over(window))
        .groupBy("zpid", "version_number", "price", "homestatus")
        .agg(F.min(DAY).alias("valid_from"), count("*").alias("sightings"))
        .select(
            "zpid",
            "version_number",
            "price",
            "homestatus",
            "valid_from",
            next_start.alias("valid_to"),
            "sightings",
        )
    )


def build_version_history(raw: DataFrame, location: str) -> VersionedTable:
    """Write listing versions to a history table, atomically replacing its contents."""
    versions = listing_versions(raw)
    table = VersionedTable(
        raw.sparkSession, location, versions.schema.toDDL(), "valid_from"
    )
    table.replace(versions)
    return table


def panel_spans(panel: DataFrame) -> DataFrame:
    """Collapse daily rows into ranges of consecutive days with the same price and status."""
    keys = ["zpid", "price", "home_status"]
    return (
        panel.filter(has_id())
        .groupBy(*keys)
        .agg(sort_array(collect_set(DAY)).alias("days"))
        .select(*keys, inline(split_day_runs(col("days"), max_gap=1)))
    )


def relistings(raw: DataFrame) -> DataFrame:
    """Find relistings, where a reset age puts the listing date after the previous observation."""
    valid_listings = raw.filter(has_id() & has_usable_age())
    previous = lag(struct(DAY, "daysonzillow", "price"))
    return (
        max_row_per_key(valid_listings, ["zpid", DAY], ["daysonzillow", "price"])
        .withColumn("previous", previous.over(Window.partitionBy("zpid").orderBy(DAY)))
        .select(
            "zpid",
            DAY,
            listing_date().alias("relisted_on"),
            col(f"previous.{DAY}").alias("previous_seen"),
            col("previous.daysonzillow").alias("previous_age"),
            days_between(f"previous.{DAY}", listing_date()).alias("days_off_market"),
            col("previous.price").alias("old_price"),
            col("price").alias("new_price"),
        )
        .filter("days_off_market > 0")
    )

"""A current-state table with one row per listing, maintained by upserting captures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hearthlake.functions.measures import has_id
from hearthlake.operators.days import distinct_days
from hearthlake.schemas import DAY
from hearthlake.sources.versioned_table import VersionedTable

_VALUE_COLUMNS = ["price", "homestatus", "city", "zipcode"]
_COLUMNS = """zpid bigint, price double, homestatus string, city string, zipcode string,
    first_seen date, last_seen date, is_active boolean"""


def current_listings(spark: SparkSession, location: str) -> VersionedTable:
    """Open the table, partitioned by `last_seen` so that loads need not rewrite inactive rows."""
    return VersionedTable(spark, location, _COLUMNS, "last_seen")


def merge_captures(table: VersionedTable, raw: DataFrame) -> None:
    """Upsert the listings from the given captures.

    Values come from a listing's latest capture regardless of load order, so late-arriving and
    replayed captures are safe. A listing is active if it appears in the latest capture overall.
    """
    days = distinct_days(raw)
    if not days:
        return
    updates = raw.filter(has_id()).select(
        "zpid",
        *_VALUE_COLUMNS,
        col(DAY).alias("first_seen"),
        col(DAY).alias("last_seen")
    )
    with table.lock():
        # Also rewrite the previously active listings, since they may now be inactive.
        affected_days = [*days, table.latest_capture() or days[-1]]

        def deduplicate_listings(df: DataFrame) -> DataFrame:
            latest_record = F.max(struct("last_seen", *_VALUE_COLUMNS))
            return (
                df.groupBy("zpid")
                .agg(
                    latest_record.alias("newest"),
                    F.min("first_seen").alias("first_seen"),
                )
                .select("zpid", "first_seen", "newest.*")
                .withColumn("is_active", col("last_seen") == max(affected_days))
            )

        table.merge(
            updates,
            ["zpid"],
            deduplicate_listings,
            affected_days,
            latest_capture=max(affected_days),
        )

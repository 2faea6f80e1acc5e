"""Change detection between consecutive captures, regardless of the interval between them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from hearthlake.functions.dates import days_between
from hearthlake.functions.measures import has_id
from hearthlake.operators.days import compare_captures, distinct_days
from hearthlake.schemas import DAY


def change_feed(raw: DataFrame) -> DataFrame:
    """Return the listings added, removed, or changed in price or status in each capture."""
    tracked_values = struct("price", "homestatus")
    change_kind = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .otherwise("changed")
    )
    return (
        compare_captures(
            raw.filter(has_id()), distinct_days(raw), ["zpid"], tracked_values
        )
        .filter("previous_capture IS NOT NULL AND before IS DISTINCT FROM after")
        .select(
            DAY,
            "zpid",
            "previous_capture",
            change_kind.alias("change_kind"),
            col("before.price").alias("old_price"),
            col("after.price").alias("new_price"),
            col("before.homestatus").alias("old_status"),
            col("after.homestatus").alias("new_status"),
        )
    )


def market_flows(raw: DataFrame) -> DataFrame:
    """Compute inflow, outflow and weeks of supply at that outflow rate per capture and ZIP code."""
    elapsed_days = days_between("previous_capture", DAY)
    weeks_of_supply = try_divide(
        col("closing_stock") * elapsed_days, 7 * col("removed")
    )
    return (
        compare_captures(
            raw.filter(has_id()), distinct_days(raw), ["zipcode", "zpid"], lit(True)
        )
        .filter("previous_capture IS NOT NULL")
        .groupBy(DAY, "previous_capture", "zipcode")
        .agg(
            count("before").alias("opening_stock"),
            count_if(isnull("before")).alias("added"),
            count_if(isnull("after")).alias("removed"),
            count("after").alias("closing_stock"),
        )
        .withColumn("weeks_of_supply", weeks_of_supply)
        .drop("previous_capture")
    )


def status_transitions(raw: DataFrame) -> DataFrame:
    """Compute status transition counts and probabilities between consecutive captures.

    A listing that is missing from the next capture transitions to OFF_MARKET.
    """

    def get_status(struct_col: str) -> Column:
        reported_status = coalesce(f"{struct_col}.homestatus", lit("UNKNOWN"))
        return when(isnull(struct_col), "OFF_MARKET").otherwise(reported_status)

    total_transitions = F.sum("moves").over(Window.partitionBy("from_status"))
    return (
        compare_captures(
            raw.filter(has_id()), distinct_days(raw), ["zpid"], struct("homestatus")
        )
        .filter("before IS NOT NULL")
        .groupBy(
            get_status("before").alias("from_status"),
            get_status("after").alias("to_status"),
        )
        .agg(count("*").alias("moves"), count_distinct("zpid").alias("listings"))
        .withColumn("probability", col("moves") / total_transitions)
    )

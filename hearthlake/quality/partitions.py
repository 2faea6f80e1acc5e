"""Audits that compare catalog partition entries across layers and against the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from hearthlake.functions.dates import partition_day, partition_key
from hearthlake.schemas import DAY
from hearthlake.sources.lake import LISTINGS

NEXT_LAYER = {"raw": "staged", "staged": "curated"}


def parse_listing_partitions(catalog_partitions: DataFrame) -> DataFrame:
    """Parse the listings tables' partition values as dates, dropping entries that do not parse."""
    return (
        catalog_partitions.filter(col("dataset") == LISTINGS)
        .withColumn(DAY, partition_day("partition_value"))
        .filter(col(DAY).isNotNull())
    )


def pending_partitions(catalog_partitions: DataFrame) -> DataFrame:
    """Return each layer's unprocessed upstream partitions and when they were first registered."""
    registered = (
        parse_listing_partitions(catalog_partitions)
        .groupBy(col("layer").alias("target_layer"), DAY)
        .agg(F.min("registered_at").alias("waiting_since"))
    )
    upstream = registered.filter(col("target_layer").isin(list(NEXT_LAYER)))
    return (
        upstream.replace(NEXT_LAYER, subset="target_layer")
        .join(registered, ["target_layer", DAY], "left_anti")
        .select(
            "target_layer",
            DAY,
            partition_key(DAY).alias("partition_key"),
            "waiting_since",
        )
    )


def reconcile_catalog(
    layers: Mapping[str, DataFrame], catalog_partitions: DataFrame
) -> DataFrame:
    """Return the row count, catalog entry count, and reconciliation status per layer and day."""
    combined = (
        parse_listing_partitions(catalog_partitions)
        .filter(col("layer").isin(list(layers)))
        .select("layer", DAY, lit(True).alias("is_entry"))
    )
    for layer, df in layers.items():
        combined = combined.union(df.select(lit(layer), DAY, lit(False)))
    status = (
        when(col("catalog_entries") == 0, "unregistered")
        .when(col("data_rows") == 0, "dangling")
        .when(col("catalog_entries") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        combined.groupBy("layer", DAY)
        .agg(
            count_if(~col("is_entry")).alias("data_rows"),
            count_if("is_entry").alias("catalog_entries"),
        )
        .withColumn("status", status)
    )

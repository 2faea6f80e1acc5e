"""Fetch audits: request rates, pagination drift, and redundant searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    pmod,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)

from hearthlake.functions.measures import has_id
from hearthlake.schemas import DAY, record_fields
from hearthlake.session import materialize
from hearthlake.sources.pages import CAPTURE_KEYS, PAGE_KEYS, get_latest_valid_records

# Rate limit of the search service.
REQUESTS_PER_SECOND = 1


def request_rates(
    pages: DataFrame, max_per_second: int = REQUESTS_PER_SECOND
) -> DataFrame:
    """Return the request count, peak rate, and requests over the rate limit for each UTC hour.

    Response bodies are not read.
    """
    second, requests = col("second"), col("count")
    return (
        pages.select("fetch_id", unix_seconds("fetched_at").alias("second"))
        .distinct()
        .groupBy("second")
        .count()
        .groupBy(timestamp_seconds(second - pmod(second, 3600)).alias("hour_start"))
        .agg(
            F.sum(requests).alias("requests"),
            F.max(requests).alias("peak_per_second"),
            F.sum(greatest(requests - max_per_second, lit(0))).alias("over_limit"),
        )
    )


def page_drift(pages: DataFrame) -> DataFrame:
    """Count each capture's records, distinct listings, and listings that appear on multiple pages.

    When results shift between two requests, one listing is repeated on a second page and another
    is likely skipped. A capture can therefore have all its pages and still be missing listings.
    """
    return (
        get_latest_valid_records(pages, record_fields("zpid"), PAGE_KEYS)
        .groupBy(*CAPTURE_KEYS, "zpid")
        .agg(
            count("*").alias("records"),
            (F.min("page_num") < F.max("page_num")).alias("has_drifted"),
        )
        .groupBy(*CAPTURE_KEYS)
        .agg(
            F.sum("records").alias("records"),
            count("zpid").alias("listings"),
            count_if(has_id() & col("has_drifted")).alias("drifted_listings"),
        )
        .withColumn("drift_share", try_divide("drifted_listings", "listings"))
    )


def search_overlap(pages: DataFrame) -> DataFrame:
    """Count each capture's listings, and those that no other search returned that day.

    A search with few exclusive listings wastes requests. Searches are counted per listing, which
    avoids a pairwise comparison.
    """
    records = get_latest_valid_records(pages, record_fields("zpid"), CAPTURE_KEYS)
    search_listings = materialize(records.filter(has_id()).distinct())
    exclusive_listings = (
        search_listings.groupBy(DAY, "zpid")
        .agg(F.min("search_id").alias("search_id"), count("*").alias("searches"))
        .filter("searches = 1")
    )
    return (
        search_listings.unionByName(exclusive_listings, allowMissingColumns=True)
        .groupBy(*CAPTURE_KEYS)
        .agg(
            count_if(isnull("searches")).alias("listings"),
            count("searches").alias("own_listings"),
        )
        .withColumn("own_share", col("own_listings") / col("listings"))
    )

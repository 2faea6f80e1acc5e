"""Streaming jobs that extract records from landed pages and track capture completion."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from hearthlake.schemas import DAY, record_fields
from hearthlake.sources.files import Folder, writer_lock
from hearthlake.sources.pages import (
    CAPTURE_KEYS,
    PAGE_KEYS,
    parse_pages,
    unpack_records,
)
from hearthlake.sources.parquet import read_folders
from hearthlake.sources.versioned_table import VersionedTable
from hearthlake.streaming.feeds import process_available_batches

_RECORD_FIELDS = ("zpid", "city", "zipcode", "price", "daysonzillow")
_FETCHES_SCHEMA = """fetch_id bigint, search_id bigint, as_of_date date, page_num bigint,
    fetched_at timestamp, total_pages bigint"""
_STATUS_SCHEMA = """search_id bigint, as_of_date date, started_at timestamp, completed_at timestamp,
    valid_pages bigint, failed_fetches bigint"""
PAGES_PER_BLOCK = 65_536


def append_records(
    pages: DataFrame, location: str, files_per_day: int = 8
) -> DataFrame:
    """Append the records of each new fetch to a table, exactly once, and return the table.

    Spark's state store holds only fetch IDs, and duplicates are dropped however late they arrive.
    The file sink's commit log makes batch replays idempotent. A batch writes each date partition
    with at most `files_per_day` tasks; increase it for very large batches.
    """
    fields = record_fields(*_RECORD_FIELDS)
    metadata_columns = ["fetch_id", "record_number", *PAGE_KEYS]
    fetches_df = (
        parse_pages(pages, fields)
        .filter("reason IS NULL")
        .select("fetch_id", *PAGE_KEYS, "listings")
        .dropDuplicates(["fetch_id"])
        .repartition(DAY, pmod(xxhash64("fetch_id"), lit(files_per_day)))
    )
    records_df = unpack_records(fetches_df, fields, metadata_columns).select(
        *metadata_columns, *_RECORD_FIELDS
    )
    table_path = f"{location}/records"
    with writer_lock(Folder(pages.sparkSession, location)):
        writer = (
            records_df.writeStream.format("parquet")
            .partitionBy(DAY)
            .trigger(availableNow=True)
        )
        writer.start(
            table_path, checkpointLocation=f"{location}/_progress"
        ).awaitTermination()
    return read_folders(pages.sparkSession, [table_path], records_df.schema)


def track_captures(pages: DataFrame, location: str) -> DataFrame:
    """Update a table of `completion_times` as pages arrive, and return it."""
    fetches = VersionedTable(
        pages.sparkSession, f"{location}/fetches", _FETCHES_SCHEMA, DAY
    )
    status = VersionedTable(
        pages.sparkSession, f"{location}/status", _STATUS_SCHEMA, DAY
    )

    def process_batch(batch_df: DataFrame, days: list[date]) -> None:
        fetches.add_distinct(parse_pages(batch_df), days)
        status.replace(completion_times(fetches.read(days)), days)

    process_available_batches(pages, location, process_batch)
    return status.read()


def completion_times(
    fetches_df: DataFrame, pages_per_block: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Compute when each capture started and when it first had all expected pages.

    Expects one row per fetch, with a null `total_pages` for invalid responses. The total can change
    during a capture, so each reported total gives a candidate completion time: when it has been
    reported and pages 1 through it have arrived, unless a higher total was reported by then.
    """
    page_num = col("number")
    capture_window = Window.partitionBy(*CAPTURE_KEYS)
    cumulative_window = capture_window.orderBy(page_num)
    higher_pages_window = capture_window.orderBy(page_num.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_all_pages = F.sum("needed_pages").over(cumulative_window) >= page_num
    ready_at = greatest("announced_at", F.max("last_arrival").over(cumulative_window))
    not_superseded = coalesce(
        ready_at < F.min("announced_at").over(higher_pages_window), lit(True)
    )
    is_complete = isnotnull("announced_at") & has_all_pages & not_superseded
    return (
        _merge_page_ranges(_page_arrival_times(fetches_df), pages_per_block)
        .withColumn("completed_at", when(is_complete, ready_at))
        .groupBy(*CAPTURE_KEYS)
        .agg(
            F.min("started_at").alias("started_at"),
            F.min("completed_at").alias("completed_at"),
            F.sum("valid_pages").alias("valid_pages"),
            F.sum("failed_fetches").alias("failed_fetches"),
        )
    )


def _page_arrival_times(fetches_df: DataFrame) -> DataFrame:
    """Find when each page number in a capture first arrived and was first reported as the total."""
    is_valid_page = col("is_page") & isnotnull("total_pages")
    return (
        fetches_df.selectExpr(
            "*", "stack(2, page_num, true, total_pages, false) AS (number, is_page)"
        )
        .filter("number IS NOT NULL")
        .groupBy(*CAPTURE_KEYS, "number")
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.min(when(is_valid_page, col("fetched_at"))).alias("arrived_at"),
            F.min(when(~col("is_page"), col("fetched_at"))).alias("announced_at"),
            count_if(isnull("total_pages")).alias("failed_fetches"),
        )
    )


def _merge_page_ranges(arrivals_df: DataFrame, pages_per_block: int) -> DataFrame:
    """Aggregate the page range ending at each reported total into one row, keyed by its last `number`.

    Ranges are aggregated per block, so a capture of any size leaves only a few rows to sort.
    """
    page_num = col("number")
    descending_window = Window.partitionBy(*CAPTURE_KEYS, "block").orderBy(
        page_num.desc()
    )
    required_page_arrival = when(page_num >= 1, col("arrived_at"))
    return (
        arrivals_df.withColumn("block", expr(f"number DIV {pages_per_block}"))
        .withColumn("stretch", count("announced_at").over(descending_window))
        .groupBy(*CAPTURE_KEYS, "block", "stretch")
        .agg(
            F.max(page_num).alias("number"),
            F.min("started_at").alias("started_at"),
            F.min("announced_at").alias("announced_at"),
            F.max(required_page_arrival).alias("last_arrival"),
            count(required_page_arrival).alias("needed_pages"),
            count("arrived_at").alias("valid_pages"),
            F.sum("failed_fetches").alias("failed_fetches"),
        )
    )

"""Audits of landed pages: missing pages, invalid responses, and JSON field profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from hearthlake.functions.json_values import json_kind, object_to_map
from hearthlake.operators.days import distinct_days
from hearthlake.schemas import DAY, RECORD_FIELDS
from hearthlake.session import intermediate, materialize
from hearthlake.sources.day_table import DayTable
from hearthlake.sources.json_text import with_parsed_json
from hearthlake.sources.lake import Lake
from hearthlake.sources.pages import (
    CAPTURE_KEYS,
    get_invalid_fetches,
    build_fetch_log,
    parse_pages,
    explode_variant_records,
    extract_valid_props,
)

# Joining more page numbers than this into one string could exhaust the task's memory.
MAX_LISTED_PAGES = 10_000_000


def page_coverage(pages: DataFrame) -> DataFrame:
    """Report the pages received and the pages to refetch for each search and capture day.

    If a capture has no valid page, its total is unknown and page 1 is reported as missing. The
    list is never truncated: if a corrupt total makes it too long, an error identifying the
    capture is raised. `page_gaps` handles totals of any size.
    """
    n_missing = expr(
        "aggregate(gaps, 0L, (n, gap) -> n + (gap.last_page - gap.first_page + 1))"
    )
    missing_pages = flatten(
        transform("gaps", lambda gap: sequence(gap.first_page, gap.last_page))
    )
    message = "search %d on %s announces %d pages, too many to list; page_gaps gives the ranges"
    limit_error = raise_error(
        format_string(message, "search_id", col(DAY).cast("string"), "total_pages")
    )
    missing_csv = array_join(missing_pages.cast("array<string>"), ",")
    return _captures_with_gaps(pages).select(
        *CAPTURE_KEYS,
        "fetches",
        "total_pages",
        "pages_present",
        when(n_missing > MAX_LISTED_PAGES, limit_error)
        .otherwise(missing_csv)
        .alias("missing_pages"),
        "records",
        (size("gaps") == 0).alias("complete"),
    )


def page_gaps(pages: DataFrame) -> DataFrame:
    """Return one row per missing page range in a capture: `first_page`, `last_page` and count."""
    gaps = _captures_with_gaps(pages).select(
        *CAPTURE_KEYS, "total_pages", inline("gaps")
    )
    return gaps.withColumn("pages_missing", col("last_page") - col("first_page") + 1)


def _captures_with_gaps(pages: DataFrame) -> DataFrame:
    """Return each capture's counts and its missing page ranges (`gaps`).

    Only gap boundaries are collected per capture, rather than every page. Page n is a boundary
    if exactly one of pages n and n - 1 is present.
    """
    is_valid = isnull("reason")
    is_fetched_page = col("is_own")
    fetch_info = struct("fetched_at", "fetch_id", "total_pages", "records")
    page_and_next = (
        "stack(2, page_num, true, try_add(page_num, 1), false) AS (number, is_own)"
    )
    page_stats = (
        build_fetch_log(parse_pages(pages))
        .selectExpr("*", page_and_next)
        .groupBy(*CAPTURE_KEYS, "number")
        .agg(
            count_if(is_fetched_page).alias("fetches"),
            F.max(when(is_fetched_page & is_valid, fetch_info)).alias("kept"),
            bool_or(~is_fetched_page & is_valid).alias("follows_a_page"),
        )
    )
    boundary = when(isnotnull("kept") != col("follows_a_page"), col("number"))
    captures = page_stats.groupBy(*CAPTURE_KEYS).agg(
        F.sum("fetches").alias("fetches"),
        F.max("kept.total_pages").alias("total_pages"),
        count("kept").alias("pages_present"),
        sort_array(collect_list(boundary)).alias("edges"),
        coalesce(F.sum("kept.records"), lit(0)).alias("records"),
    )
    return captures.withColumn(
        "gaps", _missing_page_ranges(col("edges"), coalesce("total_pages", lit(1)))
    )


def _missing_page_ranges(boundaries: Column, last_page: Column) -> Column:
    """Return the missing page ranges from 1 through `last_page`.

    `boundaries` alternates between the start of a present range and the start of a missing one.
    """

    def build_gap(index: Column) -> Column:
        low = greatest(get(boundaries, 2 * index - 1), lit(1))
        high = least(get(boundaries, 2 * index) - 1, last_page)
        return when(
            low <= high, struct(low.alias("first_page"), high.alias("last_page"))
        )

    indexes = sequence(lit(0), (size(boundaries) / 2).cast("int"))
    return array_compact(transform(indexes, build_gap))


def quarantine_bad_pages(lake: Lake, pages: DataFrame) -> DayTable:
    """Write invalid responses to `quarantine.bad_pages`, with the failure reason."""
    with intermediate(build_fetch_log(parse_pages(pages))) as fetch_log:
        invalid_fetches = get_invalid_fetches(fetch_log)
        table = lake.table("quarantine", "bad_pages", invalid_fetches.schema)
        table.replace_days(invalid_fetches, distinct_days(fetch_log))
    return table


def profile_json_fields(pages: DataFrame) -> DataFrame:
    """Profile each source field and JSON type: count, first and last seen, and whether declared.

    Each pass flattens one level of nesting and keeps only counts and the remaining nested objects,
    so pages are parsed once regardless of depth. Counts are divided by the number of copies of
    each fetch, which avoids shuffling response bodies to deduplicate them.
    """
    records = explode_variant_records(
        extract_valid_props(pages), ["fetch_id", DAY]
    ).select(
        "fetch_id",
        "record",
        lit(None).cast("string").alias("path"),
        lit(1).alias("occurrences"),
        col(DAY).alias("first_seen"),
        col(DAY).alias("last_seen"),
    )
    copy_counts = pages.groupBy("fetch_id").agg(count("*").alias("copies"))
    field_stats = level_stats = materialize(
        _explode_json_level(records, "fetch_id")
        .join(copy_counts, "fetch_id")
        .withColumn("occurrences", expr("occurrences div copies"))
        .groupBy("path", "json_kind", "object_text")
        .agg(*_field_aggregates())
    )
    while not (nested := level_stats.filter("json_kind = 'object'")).isEmpty():
        objects = with_parsed_json(nested, "record", col("object_text"))
        level_stats = materialize(_explode_json_level(objects))
        field_stats = field_stats.unionByName(level_stats)
    return (
        field_stats.filter("json_kind <> 'object'")
        .groupBy(lower("path").alias("field_name"), "json_kind")
        .agg(*_field_aggregates())
        .withColumn(
            "declared", col("field_name").isin([field.name for field in RECORD_FIELDS])
        )
    )


def _explode_json_level(objects: DataFrame, *group_keys: str) -> DataFrame:
    return (
        objects.select("*", explode(expr(object_to_map("record"))))
        .withColumn("path", concat_ws("_", "path", "key"))
        .withColumn("json_kind", expr(json_kind("value")))
        .withColumn("object_text", when(col("json_kind") == "object", to_json("value")))
        .groupBy(*group_keys, "path", "json_kind", "object_text")
        .agg(*_field_aggregates())
    )


def _field_aggregates() -> list[Column]:
    return [
        F.sum("occurrences").alias("occurrences"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]

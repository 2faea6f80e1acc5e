"""Read and parse landed responses from the paginated search service into listing records.

A *fetch* is one response. A *page* may be fetched several times, in which case its latest valid
fetch is used. A *capture* is all pages of one search on one day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from hearthlake.functions import json_values
from hearthlake.functions.dates import parse_day
from hearthlake.functions.text import sql_name
from hearthlake.operators.joins import null_safe_join
from hearthlake.operators.ranking import top_n_per_group
from hearthlake.schemas import (
    BIGINT,
    DAY,
    PAGES_SCHEMA,
    RECORD_FIELDS,
    Field,
    OverflowField,
)
from hearthlake.sources.json_text import with_parsed_json

CAPTURE_KEYS = ["search_id", DAY]
PAGE_KEYS = [*CAPTURE_KEYS, "page_num"]
FETCH_COLUMNS = ["fetch_id", *PAGE_KEYS, "fetched_at"]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_PAGE_FILE_PATTERN = (
    r"/as_of_date=([^/]+)/(?:search_id=([0-9]+)/)?page-([0-9]+)[^/]*\.json$"
)


def read_pages(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed responses, one row per fetch.

    `parquet` files already use this layout. `json` files contain one response each, saved as
    `as_of_date=YYYY-MM-DD/[search_id=N/]page-N*.json`; the modification time becomes `fetched_at`.
    """
    return load_landed_pages(spark.read, location, file_format)


def load_landed_pages(
    reader: DataFrameReader | DataStreamReader, location: str, file_format: str
) -> DataFrame:
    """Load landed responses with a batch or streaming reader. See `read_pages` for the formats."""
    if file_format == "parquet":
        return reader.schema(PAGES_SCHEMA).parquet(location)
    if file_format != "json":
        raise ValueError(f"pages are landed as parquet or json, not {file_format!r}")
    files_df = reader.load(
        location,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter="page-*.json",
        recursiveFileLookup=True,
    )
    day, search_id, page_num = (
        regexp_extract("path", _PAGE_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    invalid_path_error = raise_error(
        concat(lit("no capture day and page number in "), "path")
    )
    return files_df.select(
        xxhash64("path", "modificationTime", "length").alias("fetch_id"),
        coalesce(search_id.try_cast("bigint"), lit(0)).alias("search_id"),
        coalesce(parse_day(day), invalid_path_error).alias(DAY),
        page_num.try_cast("bigint").alias("page_num"),
        col("modificationTime").alias("fetched_at"),
        col("content").cast("string").alias("response_body"),
    )


def parse_response_bodies(pages_df: DataFrame) -> DataFrame:
    """Parse each response body once, adding `props`, `total_pages` and `reason`.

    `reason` is null for a valid listing page. Otherwise it is the validation failure: `empty`,
    `not_json`, `no_props` or `no_total_pages`. Malformed bodies never raise an error. If an object
    has duplicate keys, the last value is used.
    """
    # Spark's parser ignores trailing content after the first value. Detect it by parsing
    # `[body, hash of body]`: the hash is the second element only if the body is a single JSON value.
    body_hash = "xxhash64(response_body)"
    wrapped_body = expr(f"concat('[', response_body, ',', {body_hash}, ']')")
    total_pages = json_values.typed(
        "try_variant_get(sealed, '$[0].totalPages')", BIGINT
    )
    reason = rf"""CASE
        WHEN response_body IS NULL OR response_body NOT RLIKE '[^ \t\r\n]' THEN 'empty'
        WHEN try_variant_get(sealed, '$[1]', 'bigint') IS DISTINCT FROM {body_hash} THEN 'not_json'
        WHEN props IS NULL THEN 'no_props'
        WHEN total_pages IS NULL THEN 'no_total_pages' END"""
    return (
        with_parsed_json(pages_df, "sealed", wrapped_body)
        .withColumn(
            "props", expr("try_variant_get(sealed, '$[0].props', 'array<variant>')")
        )
        .withColumn("total_pages", expr(total_pages))
        .withColumn("reason", expr(reason))
        .drop("sealed")
    )


def parse_pages(pages_df: DataFrame, fields: Sequence[Field] | None = ()) -> DataFrame:
    """Parse each response body into `reason`, `total_pages` and a `records` count.

    Records are projected to `fields` and nested in `listings`; flatten them by calling
    `unpack_records` with the same fields. If `fields` is None, full records are stored as VARIANT
    values. Only invalid fetches retain their response body.
    """
    variant_records = expr(
        f"filter(props, record -> {json_values.is_object('record')})"
    )
    listings = variant_records if fields is None else _packed_records(fields)
    is_valid = isnull("reason")
    return (
        parse_response_bodies(pages_df)
        .select(
            *FETCH_COLUMNS,
            "reason",
            when(is_valid, col("total_pages")).alias("total_pages"),
            when(~is_valid, col("response_body")).alias("response_body"),
            when(is_valid, listings).alias("listings"),
        )
        .withColumn("records", array_size("listings").cast("bigint"))
    )


def _packed_records(fields: Sequence[Field]) -> Column:
    """Convert the objects in `props` to structs of `number`, `field_0`, `field_1` and so on.

    A single cast extracts all keys of an object, which is several times faster than per-key lookups.
    """
    keys = list(dict.fromkeys(field.path[0] for field in fields))
    named_ddl = ", ".join(f"{sql_name(key)}: variant" for key in keys)
    # Use positional names because keys may differ only in case, which Spark's name resolution ignores.
    positional_ddl = ", ".join(f"key_{index}: variant" for index in range(len(keys)))
    objects = f"CAST(try_cast(props AS array<struct<{named_ddl}>>) AS array<struct<{positional_ddl}>>)"

    field_exprs = ["CAST(position + 1 AS bigint) AS number"]
    for index, field in enumerate(fields):
        value = json_values.get_path(
            f"record.key_{keys.index(field.path[0])}", field.path[1:]
        )
        is_overflow = isinstance(field, OverflowField)
        if is_overflow or field.data_type == json_values.VARIANT:
            # Skip nested objects, since their members are flattened into separate columns.
            value = f"IF({json_values.is_object(value)}, NULL, {value})"
        convert = json_values.overflow if is_overflow else json_values.typed
        field_exprs.append(f"{convert(value, field.data_type)} AS field_{index}")
    struct_expr = f"IF(record IS NULL, NULL, struct({', '.join(field_exprs)}))"
    return F.filter(
        expr(f"transform({objects}, (record, position) -> {struct_expr})"), isnotnull
    )


def unpack_records(
    fetches_df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = (DAY,)
) -> DataFrame:
    """Explode parsed pages to one row per record, with the flattened fields followed by `keep`.

    `keep` may list fetch columns and `record_number`, the record's 1-based position on its page.
    """
    columns = [
        f"field_{index} AS {sql_name(field.name)}" for index, field in enumerate(fields)
    ]
    records_df = fetches_df.select("*", inline("listings")).withColumnRenamed(
        "number", "record_number"
    )
    return records_df.selectExpr(*columns, *keep)


def build_fetch_log(fetches_df: DataFrame) -> DataFrame:
    """Return one row per parsed fetch, dropping `listings` so page validation never shuffles them."""
    return fetches_df.drop("listings").distinct()


def get_invalid_fetches(log_df: DataFrame) -> DataFrame:
    """Return a log's invalid fetches, flagged as `recovered` if the page also has a valid fetch."""
    valid_df = (
        log_df.filter("reason IS NULL")
        .select(*PAGE_KEYS, lit(True).alias("recovered"))
        .distinct()
    )
    invalid_df = log_df.filter("reason IS NOT NULL").select(
        *FETCH_COLUMNS, "reason", "response_body"
    )
    return null_safe_join(invalid_df, valid_df, PAGE_KEYS, "left").fillna(
        {"recovered": False}
    )


def get_latest_valid_fetches(fetches_df: DataFrame) -> DataFrame:
    """Return the latest valid fetch of each page. The input must have a `reason` column."""
    newest_first = [desc("fetched_at"), desc("fetch_id")]
    return top_n_per_group(
        fetches_df.filter("reason IS NULL"), PAGE_KEYS, newest_first, 1
    ).drop("rank")


def get_latest_valid_records(
    pages_df: DataFrame,
    fields: Sequence[Field] = RECORD_FIELDS,
    keep: Sequence[str] = (DAY,),
) -> DataFrame:
    """Return flattened records from each page's latest valid fetch, including incomplete captures."""
    return unpack_records(
        get_latest_valid_fetches(parse_pages(pages_df, fields)), fields, keep
    )


def capture_status(log_df: DataFrame) -> DataFrame:
    """Aggregate a fetch log to `total_pages`, `pages_missing`, `records` and `complete` per capture.

    A capture requires pages 1 through the highest total reported by its latest valid fetches. Pages
    are counted rather than enumerated, so a huge search or a corrupt total uses no extra memory.
    """
    latest_df = get_latest_valid_fetches(log_df)
    totals_df = latest_df.groupBy(*CAPTURE_KEYS).agg(
        F.max("total_pages").alias("total_pages")
    )
    counts_df = (
        null_safe_join(latest_df.drop("total_pages"), totals_df, CAPTURE_KEYS)
        .select(*PAGE_KEYS, "total_pages", "records")
        .unionByName(
            log_df.filter("reason IS NOT NULL").select(*CAPTURE_KEYS),
            allowMissingColumns=True,
        )
        .groupBy(*CAPTURE_KEYS)
        .agg(
            F.max("total_pages").alias("total_pages"),
            count_if(col("page_num").between(1, col("total_pages"))).alias("present"),
            coalesce(F.sum("records"), lit(0)).alias("records"),
        )
    )
    expected_pages = greatest(coalesce("total_pages", lit(1)), lit(0))
    missing_pages = expected_pages - col("present")
    return counts_df.select(
        *CAPTURE_KEYS,
        "total_pages",
        missing_pages.alias("pages_missing"),
        "records",
        (missing_pages == 0).alias("complete"),
    )


def extract_valid_props(pages_df: DataFrame) -> DataFrame:
    """Return each valid fetch with its records as VARIANT values in `props`."""
    return (
        parse_response_bodies(pages_df)
        .filter("reason IS NULL")
        .select(*FETCH_COLUMNS, "reason", "props")
    )


def explode_variant_records(
    parsed_df: DataFrame, keep: Sequence[str] = (DAY,)
) -> DataFrame:
    """Explode `props` to one row per object, with the `keep` columns and a VARIANT `record`."""
    records_df = parsed_df.select(*keep, explode("props").alias("record"))
    return records_df.filter(json_values.is_object("record"))


def extract_typed_records(parsed_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Explode `props` to one row per object, with `fields` as typed columns and the capture date."""
    return unpack_records(
        parsed_df.select(DAY, _packed_records(fields).alias("listings")), fields
    )

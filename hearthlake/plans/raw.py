"""Raw layer job: flatten landed search pages into listing records partitioned by capture date."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    isnull,
    lit,
    when,
    xxhash64,
)

from hearthlake.functions.dates import on_days
from hearthlake.operators import shaping
from hearthlake.operators.joins import broadcast_if_small
from hearthlake.operators.layout import is_clustered
from hearthlake.schemas import DAY, RECORD_FIELDS
from hearthlake.session import intermediate, use_small_splits
from hearthlake.sources.day_table import DayTable
from hearthlake.sources.inference import infer_fields, with_field_metadata
from hearthlake.sources.lake import Lake
from hearthlake.sources.pages import (
    CAPTURE_KEYS,
    FETCH_COLUMNS,
    get_invalid_fetches,
    capture_status,
    build_fetch_log,
    get_latest_valid_fetches,
    parse_pages,
    read_pages,
    extract_typed_records,
    unpack_records,
    explode_variant_records,
)


def build_raw(
    lake: Lake,
    pages_folder: str,
    *,
    file_format: str = "parquet",
    infer_schema: bool = False,
) -> list[date]:
    """Load a folder of landed pages into the lake's raw table and return the days written."""
    pages = read_pages(lake.spark, pages_folder, file_format)
    return load_pages(pages, lake.raw, quarantine=lake, infer_schema=infer_schema)


def load_pages(
    pages: DataFrame,
    target: DayTable,
    *,
    quarantine: Lake | None = None,
    infer_schema: bool = False,
) -> list[date]:
    """Load complete captures, overwriting their partitions, and return the days written.

    Captures with missing pages are skipped, since partial data would look like homes leaving the
    market. They are written to the `quarantine` lake, if given, along with invalid responses. Days
    whose fetches are unchanged since the last load are skipped without parsing response bodies.

    With `infer_schema`, columns are inferred from the records instead of using the declared schema.
    Existing columns keep their types, and incompatible values go to `<column>_as_text`.
    """
    with target.lock():
        changed_days = _find_changed_days(
            pages, target, "inferred" if infer_schema else "declared"
        )
        if not changed_days:
            target.register()
            return []
        pages = pages.filter(on_days(changed_days))
        extract_records = (
            partial(_extract_inferred_records, target)
            if infer_schema
            else _extract_declared_records
        )
        with intermediate(
            parse_pages(pages, None if infer_schema else RECORD_FIELDS)
        ) as fetches:
            return _write_complete_captures(
                fetches, extract_records, changed_days, target, quarantine
            )


def reconcile_raw_days(fetches: DataFrame, lake: Lake) -> list[date]:
    """Reconcile raw partitions with all parsed pages stored for them and return the days written.

    Unlike `load_pages`, this drops a partition it wrote earlier if none of that day's captures is
    still complete.
    """
    with lake.raw.lock():
        streamed_days = {
            day
            for day, source in lake.raw.sources().items()
            if source.startswith("streamed")
        }
        changed_days = _find_changed_days(fetches, lake.raw, "streamed")
        fetches = fetches.filter(on_days(changed_days))
        written_days = _write_complete_captures(
            fetches, _extract_declared_records, changed_days, lake.raw, lake
        )
        lake.raw.withdraw_days(
            streamed_days.intersection(changed_days).difference(written_days)
        )
        return written_days


def load_records(
    records: DataFrame, target: DayTable, day: date | None = None
) -> list[date]:
    """Load unpaginated records, such as a table exported by another tool.

    Nested fields are flattened and declared fields are cast to their declared types. The capture
    date is `day`, falling back to `as_of_date` and then today. Matching partitions are overwritten.
    """
    flat_df = shaping.flatten_structs(records)
    if day or DAY not in flat_df.columns:
        flat_df = shaping.with_capture_date(flat_df, day)
    return target.replace_days(shaping.with_declared_types(flat_df))


def load_captures(raw: DataFrame, target: DayTable) -> list[date]:
    """Append missing days from an external raw dataset and return the days written.

    Rows are shuffled only if the source files are not clustered by day.
    """
    with use_small_splits(target.spark):
        return target.add_days(raw, clustered=is_clustered(raw, DAY))


def _find_changed_days(
    pages: DataFrame, target: DayTable, mode: str
) -> dict[date, str]:
    """Map each day whose fetches changed since its last load to a fingerprint of those fetches.

    Only the day and `fetch_id` columns are scanned.
    """
    fingerprint_expr = concat_ws(
        ":", lit(mode), count("*"), bit_xor(xxhash64("fetch_id"))
    )
    fingerprints = (
        pages.select(DAY, "fetch_id")
        .distinct()
        .groupBy(DAY)
        .agg(fingerprint_expr)
        .collect()
    )
    stored_fingerprints = target.sources()
    return {
        day: fingerprint
        for day, fingerprint in fingerprints
        if stored_fingerprints.get(day) != fingerprint
    }


def _write_complete_captures(
    fetches: DataFrame,
    extract_records: Callable[[DataFrame], DataFrame],
    sources: Mapping[date, str],
    target: DayTable,
    quarantine: Lake | None,
) -> list[date]:
    """Write complete captures from stored, parsed pages.

    Fetches are selected using only their metadata columns before any record payloads are read.
    """
    fetch_log = build_fetch_log(fetches)
    # The file path and row index distinguish duplicate rows of the same fetch.
    keyed_fetches = fetches.withColumn(
        "copy", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    with intermediate(capture_status(fetch_log)) as status:
        if quarantine:
            _write_quarantine(quarantine, fetch_log, status, sources.keys())
        loadable = status.filter("complete AND records > 0")
        latest_fetches = get_latest_valid_fetches(
            keyed_fetches.select(*FETCH_COLUMNS, "reason", "copy")
        ).join(loadable, CAPTURE_KEYS, "semi")
        with intermediate(latest_fetches.select(DAY, "fetch_id", "copy")) as fetch_keys:
            fetches_per_day = dict(fetch_keys.groupBy(DAY).count().collect())
            lookup_df = broadcast_if_small(fetch_keys, sum(fetches_per_day.values()))
            records = extract_records(
                keyed_fetches.join(lookup_df, ["fetch_id", "copy"], "semi")
            )
            return target.replace_days(records, fetches_per_day, sources=sources)


def _extract_declared_records(fetches: DataFrame) -> DataFrame:
    return unpack_records(fetches, RECORD_FIELDS)


def _extract_inferred_records(target: DayTable, fetches: DataFrame) -> DataFrame:
    props_df = fetches.select(DAY, col("listings").alias("props"))
    fields = infer_fields(explode_variant_records(props_df), target.schema())
    return with_field_metadata(extract_typed_records(props_df, fields), fields)


def _write_quarantine(
    lake: Lake, fetch_log: DataFrame, status: DataFrame, days: Collection[date]
) -> None:
    """Overwrite the quarantine partitions for `days` with invalid pages and incomplete captures."""
    reason = when(isnull("total_pages"), "no_valid_page").otherwise("pages_missing")
    incomplete = (
        status.filter("NOT complete").drop("complete").withColumn("reason", reason)
    )
    lake.table("quarantine", "bad_pages").replace_days(
        get_invalid_fetches(fetch_log), days
    )
    lake.table("quarantine", "incomplete_captures").replace_days(incomplete, days)


def summarize_load_outcomes(
    before_df: DataFrame, after_df: DataFrame, written_days: Sequence[date]
) -> DataFrame:
    """Report whether a load kept, replaced or added each raw day, with row and listing counts."""
    counts = after_df.groupBy(DAY).agg(
        count("*").alias("rows_after"), count_distinct("zpid").alias("listings_after")
    )
    outcome = (
        when(~on_days(written_days), "kept")
        .when(isnull("count"), "added")
        .otherwise("replaced")
    )
    return counts.join(before_df.groupBy(DAY).count(), DAY, "left").select(
        DAY,
        outcome.alias("outcome"),
        coalesce("count", lit(0)).alias("rows_before"),
        "rows_after",
        "listings_after",
    )

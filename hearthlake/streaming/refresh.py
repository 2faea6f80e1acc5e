"""Incrementally load landed pages into the raw, staged and curated tables."""

from datetime import date

from pyspark.sql import DataFrame

from hearthlake.operators.panel import (
    get_earliest_listing_dates,
    assign_days_to_captures,
)
from hearthlake.plans.migration import LEGACY_SOURCE_PREFIX
from hearthlake.plans.raw import reconcile_raw_days
from hearthlake.plans.refresh import rebuild_days
from hearthlake.schemas import DAY, RECORD_FIELDS
from hearthlake.session import use_small_splits
from hearthlake.sources.files import Folder, Journal
from hearthlake.sources.lake import Lake
from hearthlake.sources.pages import parse_pages
from hearthlake.sources.parquet import read_folders
from hearthlake.streaming.feeds import process_available_batches


def refresh_from_stream(lake: Lake, pages_df: DataFrame) -> None:
    """Process newly landed pages through all three layers, then stop.

    A batch may contain a partial capture, so each page is parsed once and archived by day, and each
    affected day is validated against all its archived pages. Unlike the weekly refresh, this job
    rebuilds the panel days it wrote when a late page changes their capture, so the result does not
    depend on arrival order. Panel days written by other jobs are never modified.
    """
    location = lake.location("streaming_refresh")
    archive_path = f"{location}/pages"

    def process_batch(batch_df: DataFrame, days: list[date]) -> None:
        fetches_df = parse_pages(batch_df, RECORD_FIELDS)
        # A replayed batch is archived twice, which is safe because fetches are deduplicated downstream.
        fetches_df.write.parquet(archive_path, mode="append", partitionBy=DAY)
        folders = [f"{archive_path}/{DAY}={day}" for day in days]
        archived_df = read_folders(
            lake.spark, folders, fetches_df.schema, basePath=archive_path
        )
        with lake.raw.lock(), lake.staged.lock(), lake.curated.lock():
            reconcile_raw_days(archived_df, lake)
            _rebuild_stale_days(
                lake, Journal(Folder(lake.spark, f"{location}/_captures"))
            )

    # Use small splits because a task buffers its entire split to sort by day and again to shuffle.
    with use_small_splits(pages_df.sparkSession), use_small_splits(lake.spark):
        process_available_batches(pages_df, location, process_batch)


def _rebuild_stale_days(lake: Lake, journal: Journal) -> None:
    """Rebuild panel days whose source capture, or that capture's pages, have changed.

    Each day's source label records both at write time, so staleness is detected from the tables alone.
    """
    capture_labels = {
        day: f"{day}/{raw_label}" for day, raw_label in lake.raw.sources().items()
    }
    capture_by_day = assign_days_to_captures(
        _get_cached_earliest_dates(lake, capture_labels, journal)
    )
    staged_labels = {
        day: label
        for day, label in lake.staged.sources().items()
        if not label.startswith(LEGACY_SOURCE_PREFIX)
    }
    unmanaged_days = set(lake.staged.days()) - staged_labels.keys()
    curated_labels = lake.curated.sources()
    stale_days = {
        day: capture
        for day, capture in capture_by_day.items()
        if day not in unmanaged_days
        and {staged_labels.get(day), curated_labels.get(day)}
        != {capture_labels[capture]}
    }
    for table in (lake.curated, lake.staged):
        table.withdraw_days(staged_labels.keys() - capture_by_day.keys())
    sources = {day: capture_labels[capture] for day, capture in stale_days.items()}
    rebuild_days(lake, lake.raw.read(stale_days.values()), stale_days, sources=sources)


def _get_cached_earliest_dates(
    lake: Lake, capture_labels: dict[date, str], journal: Journal
) -> dict[date, date]:
    """Return each capture's earliest listing date, cached in a journal to skip unchanged captures."""
    cache = journal.latest()
    if uncached_days := [
        day for day, label in capture_labels.items() if label not in cache
    ]:
        computed_dates = get_earliest_listing_dates(lake.raw.read(uncached_days))
        journal.append(
            {
                label: cache.get(label, computed_dates.get(day))
                for day, label in capture_labels.items()
            }
        )
        cache = journal.latest()
    earliest_dates = {day: cache[label] for day, label in capture_labels.items()}
    return {
        day: date.fromisoformat(earliest)
        for day, earliest in earliest_dates.items()
        if earliest
    }

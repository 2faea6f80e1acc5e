"""Cross-layer jobs: the weekly refresh and the full backfill."""

import hashlib
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from hearthlake.operators.days import split_into_commit_batches
from hearthlake.operators.metrics import compute_span_metrics
from hearthlake.operators.panel import (
    SPAN_DAYS,
    get_earliest_listing_dates,
    assign_days_to_captures,
    build_capture_spans,
)
from hearthlake.plans.curated import build_curated
from hearthlake.plans.raw import build_raw
from hearthlake.plans.staged import DAYS_PER_COMMIT, build_staged, write_panel
from hearthlake.sources.files import Folder, Journal
from hearthlake.sources.lake import Lake


def refresh(
    lake: Lake, pages_folder: str, file_format: str = "parquet"
) -> dict[str, list[date]]:
    """Refresh raw, staged and curated in that order and return the days written per layer.

    A failure raises before downstream layers start. Each layer derives its pending work from table
    state, so a restart processes only what remains. Concurrent refreshes block on the table locks.
    """
    with lake.raw.lock(), lake.staged.lock(), lake.curated.lock():
        return {
            "raw": build_raw(lake, pages_folder, file_format=file_format),
            "staged": build_staged(lake),
            "curated": build_curated(lake),
        }


def rebuild_history(
    lake: Lake, raw: DataFrame | None = None, days_per_commit: int = DAYS_PER_COMMIT
) -> list[date]:
    """Backfill the panel and metrics for every day the captures cover and return the days written.

    This is the only batch job that rewrites history. Days not covered by a capture are unchanged.
    `raw` defaults to the lake's raw table.

    Both tables stay readable throughout. After a failure, a rerun on the same input files resumes
    after the last completed batch.
    """
    raw = lake.raw.read() if raw is None else raw
    capture_by_day = assign_days_to_captures(get_earliest_listing_dates(raw))
    input_hash = hashlib.sha256(
        repr([*sorted(raw.inputFiles()), *sorted(capture_by_day.items())]).encode()
    )
    checkpoint_log = Journal(Folder(lake.spark, lake.location("_rebuild")))

    def save_checkpoint(days: list[date]) -> None:
        checkpoint_log.append({input_hash.hexdigest(): days[-1]})

    with lake.staged.lock(), lake.curated.lock():
        last_completed_day = checkpoint_log.latest().get(input_hash.hexdigest(), "")
        pending_days = {
            day: capture_day
            for day, capture_day in capture_by_day.items()
            if str(day) > last_completed_day
        }
        written_days = rebuild_days(
            lake,
            raw,
            pending_days,
            days_per_commit=days_per_commit,
            after_run=save_checkpoint,
        )
        checkpoint_log.append({})
        return written_days


def rebuild_days(
    lake: Lake,
    raw: DataFrame,
    capture_by_day: Mapping[date, date],
    *,
    sources: Mapping[date, str] | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
    after_run: Callable[[list[date]], None] = lambda days: None,
) -> list[date]:
    """Overwrite the staged, then curated, days in `capture_by_day` in chronological batches.

    Existing rows and metrics remain readable until their replacements are committed.
    """
    written_days = []
    with lake.staged.lock(), lake.curated.lock():
        for batch in split_into_commit_batches(capture_by_day, days_per_commit):
            batch_captures = {day: capture_by_day[day] for day in batch}
            write_panel(raw, batch_captures, lake.staged, sources)
            spans = [
                (first, last)
                for _, first, last in build_capture_spans(batch_captures, SPAN_DAYS)
            ]
            metrics = compute_span_metrics(
                lake.staged.read(last for _, last in spans), spans
            )
            written_days += lake.curated.replace_days(metrics, batch, sources=sources)
            after_run(batch)
        if not capture_by_day:
            lake.staged.register()
            lake.curated.register()
    return written_days

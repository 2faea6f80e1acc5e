"""Test that streams and merges match batch results despite batching, late data and duplicates."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthlake.duckdb_sql import duckdb_sql
from hearthlake.history.current import current_listings, merge_captures
from hearthlake.operators.panel import daily_panel
from hearthlake.plans.raw import load_pages
from hearthlake.schemas import PAGES_SCHEMA, RAW_SCHEMA
from hearthlake.sources.inputs import INPUT_SCHEMAS, input_path, read_input
from hearthlake.sources.pages import build_fetch_log, parse_pages
from hearthlake.sources.versioned_table import VersionedTable
from hearthlake.streaming import alerts, market, pages
from hearthlake.streaming.feeds import read_folder_stream, read_pages_stream
from hearthlake.streaming.refresh import refresh_from_stream
from tests.builders import (
    make_response_body,
    day,
    fetch,
    make_input_df,
    instant,
    write_landing_file,
    listing,
    make_pages_df,
    make_raw_df,
    get_file_mtimes,
)
from tests.comparing import assert_matches_sql, assert_same_rows


def split_into_batches(data_dir, table):
    """Split a table into three out-of-order batches with late-arriving and duplicate rows."""
    rows = pq.read_table(input_path(data_dir, table)).to_pylist()
    random.Random(0).shuffle(rows)
    late_rows = rows[: len(rows) // 4]
    sorted_rows = sorted(rows[len(rows) // 8 :], key=lambda row: row["as_of_date"])
    batch_size = len(sorted_rows) // 3
    return [
        sorted_rows[batch_size:-batch_size],
        sorted_rows[-batch_size:],
        sorted_rows[:batch_size] + late_rows,
    ]


@pytest.mark.parametrize(
    ("name", "table", "job"),
    [
        ("stream_page_records", "search_pages", pages.append_records),
        ("stream_capture_completion", "search_pages", pages.track_captures),
        ("stream_rolling_market", "raw_listings", market.track_rolling_market),
        ("stream_market_stays", "raw_listings", market.track_stays),
        ("stream_price_drop_alerts", "raw_listings", alerts.track_price_drops),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, odd_dir, tmp_path, name, table, job
):
    for rows in split_into_batches(odd_dir, table):
        landing_dir = write_landing_file(tmp_path / "landing", table, rows)
        result = job(
            read_folder_stream(spark, landing_dir, INPUT_SCHEMAS[table]),
            str(tmp_path / "state"),
        )
    assert_matches_sql(result, duckdb_sql("streaming", name), odd_dir)


def test_new_listing_alerts_match_sql_across_micro_batches(spark, odd_dir, tmp_path):
    for rows in split_into_batches(odd_dir, "raw_listings"):
        landing_dir = write_landing_file(tmp_path / "landing", "raw_listings", rows)
    result = alerts.track_new_listings(
        read_folder_stream(spark, landing_dir, RAW_SCHEMA, files_per_batch=1),
        read_input(spark, odd_dir, "dashboard_filters"),
        str(tmp_path / "state"),
    )
    assert_matches_sql(
        result, duckdb_sql("streaming", "stream_new_listing_alerts"), odd_dir
    )


def test_in_order_capture_does_not_read_price_history(spark, tmp_path):
    def process_capture(capture_day, *prices):
        rows = [
            listing(zpid, capture_day, price=price) for zpid, price in enumerate(prices)
        ]
        stream = read_folder_stream(
            spark,
            write_landing_file(tmp_path / "landing", "raw_listings", rows),
            RAW_SCHEMA,
        )
        result = alerts.track_price_drops(stream, str(tmp_path / "state"))
        for price_file in (tmp_path / "state" / "prices").rglob("*.parquet"):
            price_file.write_text("made unreadable for the test")
        return result

    process_capture(0, 2000.0, 5000.0)
    process_capture(7, 3000.0, 4900.0)
    assert_same_rows(
        process_capture(14, 1500.0, 4800.0),
        [(0, day(14), 1500.0, 2000.0, day(0), 0.25)],
    )


def test_still_active_listing_does_not_rewrite_alert_files(spark, tmp_path):
    filters = make_input_df(
        spark, "dashboard_filters", [{"filter_id": 1, "city": "Alder"}]
    )

    def process_capture(capture_day, *zpids):
        rows = [
            listing(zpid, capture_day, city="Alder", homestatus="FOR_SALE")
            for zpid in zpids
        ]
        stream = read_folder_stream(
            spark,
            write_landing_file(tmp_path / "landing", "raw_listings", rows),
            RAW_SCHEMA,
        )
        return alerts.track_new_listings(stream, filters, str(tmp_path / "state"))

    initial_files = set(process_capture(0, 1).inputFiles())
    assert set(process_capture(7, 1).inputFiles()) == initial_files
    result = process_capture(14, 1, 2)
    assert initial_files < set(result.inputFiles())
    assert_same_rows(result, [(1, 1, day(0), None), (1, 2, day(14), None)])


def test_batch_is_replayed_after_failure_between_writes(spark, tmp_path, monkeypatch):
    original_replace = VersionedTable.replace

    def fail_on_metrics_write(table, *args):
        if table.partition_by == "period_start":
            raise OSError("storage is down")
        original_replace(table, *args)

    landing_dir = write_landing_file(
        tmp_path / "landing", "raw_listings", [listing(1, 0, price=5.0)]
    )
    stream = read_folder_stream(spark, landing_dir, RAW_SCHEMA)
    state_dir = str(tmp_path / "state")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "replace", fail_on_metrics_write)
        market.track_rolling_market(stream, state_dir)
    metrics = market.track_rolling_market(stream, state_dir).select(
        "period_start", "observations"
    )
    assert_same_rows(metrics, [(day(-7 * weeks), 1) for weeks in range(4)])


def test_streaming_refresh_is_independent_of_arrival_order(
    spark, lake, odd_dir, tmp_path
):
    for rows in split_into_batches(odd_dir, "search_pages"):
        stream = read_folder_stream(
            spark, write_landing_file(tmp_path, "search_pages", rows), PAGES_SCHEMA
        )
        refresh_from_stream(lake, stream)
    assert_matches_sql(lake.raw.read(), duckdb_sql("plans", "build_raw_layer"), odd_dir)
    assert_matches_sql(
        lake.curated.read(), duckdb_sql("streaming", "streaming_refresh"), odd_dir
    )

    mtimes_before = get_file_mtimes(lake.root)
    refresh_from_stream(lake, stream)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_capture_is_retracted_when_page_count_increases(spark, lake, tmp_path):
    def process_page(response, minute):
        landing_dir = write_landing_file(
            tmp_path, "search_pages", [fetch(response, minute=minute)]
        )
        refresh_from_stream(lake, read_folder_stream(spark, landing_dir, PAGES_SCHEMA))

    lake.staged.add_days(daily_panel(make_raw_df(spark, listing(9, -1))))
    process_page(make_response_body({"zpid": 1, "daysOnZillow": 2}), minute=0)
    panel_sql = "SELECT zpid, as_of_date FROM listings"
    assert_same_rows(
        lake.sql("staged", panel_sql), [(1, day(-2)), (9, day(-1)), (1, day(0))]
    )

    process_page(
        make_response_body({"zpid": 1, "daysOnZillow": 2}, total_pages=2), minute=5
    )
    assert lake.raw.days() == lake.curated.days() == []
    assert_same_rows(lake.sql("staged", panel_sql), [(9, day(-1))])


def test_stream_does_not_retract_partition_loaded_by_batch_job(spark, lake, tmp_path):
    load_pages(make_pages_df(spark, fetch(make_response_body({"zpid": 1}))), lake.raw)
    landing_dir = write_landing_file(
        tmp_path,
        "search_pages",
        [fetch(make_response_body({"zpid": 2}, total_pages=2))],
    )
    refresh_from_stream(lake, read_pages_stream(spark, landing_dir))
    assert_same_rows(lake.raw.read().select("zpid"), [(1,)])


def test_stream_reads_json_pages_with_old_modification_times(spark, lake, tmp_path):
    partition_dir = tmp_path / f"as_of_date={day(0)}"
    partition_dir.mkdir()
    for page, modified_at in [(1, instant(60)), (2, instant(0))]:
        assert lake.raw.days() == []
        page_file = partition_dir / f"page-{page}.json"
        page_file.write_text(
            make_response_body({"zpid": page, "daysOnZillow": 0}, total_pages=2)
        )
        os.utime(page_file, (0, modified_at.timestamp()))
        refresh_from_stream(lake, read_pages_stream(spark, tmp_path, "json"))
    assert_same_rows(
        lake.curated.read().select("as_of_date", "total_listings"), [(day(0), 2)]
    )


@pytest.mark.parametrize("pages_per_block", [1, 2])
def test_completion_times_are_independent_of_block_size(
    spark, odd_dir, pages_per_block
):
    fetch_log = build_fetch_log(parse_pages(read_input(spark, odd_dir, "search_pages")))
    result = pages.completion_times(fetch_log, pages_per_block)
    assert_matches_sql(
        result, duckdb_sql("streaming", "stream_capture_completion"), odd_dir
    )


def test_current_listings_are_independent_of_load_order(spark, odd_dir, tmp_path):
    table = current_listings(spark, str(tmp_path))
    first, second, third = split_into_batches(odd_dir, "raw_listings")
    for rows in (first, second, third, first):
        merge_captures(table, make_raw_df(spark, *rows))
    assert_matches_sql(
        table.read(), duckdb_sql("history", "upsert_current_listings"), odd_dir
    )


def test_merge_does_not_rewrite_already_inactive_listings(spark, tmp_path):
    table = current_listings(spark, str(tmp_path))
    merge_captures(table, make_raw_df(spark, listing(1, 0), listing(2, 7)))
    inactive_listing_files = table.read([day(0)]).inputFiles()
    merge_captures(table, make_raw_df(spark, listing(None, 14)))
    assert table.read([day(0)]).inputFiles() == inactive_listing_files
    assert_same_rows(table.read().select("zpid", "is_active"), [(1, False), (2, False)])

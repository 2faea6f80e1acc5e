"""Tests for building the daily panel and its metrics from raw captures."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthlake.operators.days import day_range
from hearthlake.operators.metrics import market_metrics
from hearthlake.operators.panel import (
    filter_active_listings,
    daily_panel,
    assign_days_to_captures,
    build_listing_panel,
    build_capture_spans,
)
from hearthlake.operators.shaping import conform, lots_in_square_feet
from hearthlake.plans.curated import build_curated
from hearthlake.plans.refresh import rebuild_history, refresh
from tests.builders import (
    make_response_body,
    day,
    fetch,
    write_landing_file,
    listing,
    make_raw_df,
    get_file_mtimes,
)
from tests.comparing import assert_same_rows

ALDER = {"city": "Alder", "zipcode": "04401"}
BIRCH = {"city": "Birch", "zipcode": "04403"}
TWO_ACRES = {"lotareavalue": 2, "lotareaunit": "acres"}
FIRST_CAPTURE = [
    listing(1, 0, age=2, **ALDER, price=100000, livingarea=1000, lotareavalue=43560),
    listing(1, 0, age=2, **ALDER, price=100000, livingarea=1000, lotareavalue=43560),
    listing(2, 0, age=1, **ALDER, price=300000, livingarea=2000, lotareavalue=21780),
    listing(3, 0, age=0, **ALDER, price=200000, livingarea=0),
    listing(4, 0, zipcode="04402", price=90500, livingarea=1000, **TWO_ACRES),
    listing(5, 0, age=-1, **BIRCH, price=50000),
    listing(6, 0, age=None, **BIRCH, price=60000),
]
SECOND_CAPTURE = [
    listing(1, 2, age=4, **ALDER, price=90000, livingarea=1000, lotareavalue=43560),
    listing(7, 2, age=5, **BIRCH, price=70000, lotareavalue=10890),
]
# Listing 7 has the earliest listing date, but is absent from days assigned to the first capture.
EXPECTED_METRICS = [
    (day(-3), "Birch", "04403", 1, 70000.0, 0, None, 0.25),
    (day(-2), "Alder", "04401", 1, 100000.0, 0, 100.0, 1.0),
    (day(-1), "Alder", "04401", 2, 100000.0, 0, 100.0, 0.5),
    (day(0), "Alder", "04401", 3, 200000.0, 1, 100.0, 0.5),
    (day(0), None, "04402", 1, 90500.0, 0, 90.5, 2 / 43560),
    (day(1), "Alder", "04401", 1, 90000.0, 3, 90.0, 1.0),
    (day(1), "Birch", "04403", 1, 70000.0, 4, None, 0.25),
    (day(2), "Alder", "04401", 1, 90000.0, 4, 90.0, 1.0),
    (day(2), "Birch", "04403", 1, 70000.0, 5, None, 0.25),
]


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def captures(spark):
    return make_raw_df(spark, *FIRST_CAPTURE, *SECOND_CAPTURE)


def test_market_metrics_match_expected_values(captures):
    assert conform(captures).count() == 8
    assert_same_rows(market_metrics(daily_panel(captures)), EXPECTED_METRICS)


def test_failed_rebuild_leaves_lake_readable_and_resumes(captures, lake, monkeypatch):
    all_days = day_range(day(-3), day(2))
    rebuild_history(lake, captures.withColumn("price", captures.price + 1))
    write_files, calls = lake.staged.write_files, []

    def fail_on_second_write(df):
        calls.append((lake.staged.days(), lake.curated.days()))
        if len(calls) == 2:
            raise SimulatedFailure
        write_files(df)

    monkeypatch.setattr(lake.staged, "write_files", fail_on_second_write)
    with pytest.raises(SimulatedFailure):
        rebuild_history(lake, captures, days_per_commit=3)
    rebuild_status_df = lake.sql(
        "curated", "SELECT as_of_date, median_listing_price % 2 = 0 FROM listings"
    )
    assert_same_rows(
        rebuild_status_df.distinct(), [(date, date < day(0)) for date in all_days]
    )

    assert rebuild_history(lake, captures, days_per_commit=3) == all_days[3:]
    assert calls == [(all_days, all_days)] * 3
    assert_same_rows(lake.curated.read(), EXPECTED_METRICS)
    assert rebuild_history(lake, captures) == all_days


def test_filters_listings_active_on_given_day(spark):
    active_df = filter_active_listings(
        conform(make_raw_df(spark, *FIRST_CAPTURE)), day(-1)
    )
    assert_same_rows(
        active_df.select("zpid", "as_of_date"), [(1, day(-1)), (2, day(-1))]
    )


def test_listing_panel_backfills_late_arriving_listings(captures):
    panel_df = (
        build_listing_panel(captures)
        .filter("zpid IN (1, 7)")
        .select("zpid", "as_of_date", "price")
    )
    listing_1_rows = [
        (1, day(offset), 100000.0 if offset <= 0 else 90000.0)
        for offset in range(-2, 3)
    ]
    assert_same_rows(
        panel_df,
        listing_1_rows + [(7, day(offset), 70000.0) for offset in range(-3, 3)],
    )


def test_lot_units_and_integer_division(spark):
    raw_df = make_raw_df(spark, FIRST_CAPTURE[4])
    ratio_columns = ["median_price_per_square_ft", "avg_lot_size"]
    truncated_df = market_metrics(daily_panel(raw_df), integer_division=True)
    assert_same_rows(truncated_df.select(ratio_columns), [(90.0, 0.0)])
    converted_df = market_metrics(daily_panel(lots_in_square_feet(raw_df)))
    assert_same_rows(converted_df.select(ratio_columns), [(90.5, 2.0)])


def test_refresh_stops_on_failure_and_resumes_from_failed_layer(
    lake, tmp_path, monkeypatch
):
    def fail_write(_df):
        raise SimulatedFailure

    pages_dir = write_landing_file(
        tmp_path,
        "search_pages",
        [fetch(make_response_body({"zpid": 1, "daysOnZillow": 1}))],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(lake.staged, "write_files", fail_write)
        refresh(lake, pages_dir)
    assert (lake.raw.days(), lake.staged.days(), lake.curated.days()) == (
        [day(0)],
        [],
        [],
    )

    panel_days = [day(-1), day(0)]
    assert refresh(lake, pages_dir) == {
        "raw": [],
        "staged": panel_days,
        "curated": panel_days,
    }
    mtimes_before = get_file_mtimes(lake.root)
    assert refresh(lake, pages_dir) == {"raw": [], "staged": [], "curated": []}
    assert get_file_mtimes(lake.root) == mtimes_before


def test_only_one_concurrent_refresh_writes(lake, tmp_path):
    pages_dir = write_landing_file(
        tmp_path,
        "search_pages",
        [fetch(make_response_body({"zpid": 1, "daysOnZillow": 0}))],
    )
    with ThreadPoolExecutor(2) as pool:
        written_days = [
            list(result.values())
            for result in pool.map(refresh, [lake] * 2, [pages_dir] * 2)
        ]
    assert sorted(written_days) == [[[]] * 3, [[day(0)]] * 3]
    assert_same_rows(lake.curated.read().select("total_listings"), [(1,)])


earliest_dates_strategy = st.dictionaries(st.integers(0, 60), st.integers(0, 40)).map(
    lambda ages: {day(capture): day(capture - age) for capture, age in ages.items()}
)


@given(earliest_dates_strategy)
def test_day_is_assigned_to_earliest_covering_capture(earliest_dates):
    capture_by_day = assign_days_to_captures(earliest_dates)
    for panel_day in day_range(day(-41), day(61)):
        covering_captures = [
            capture
            for capture, start in earliest_dates.items()
            if start <= panel_day <= capture
        ]
        assert capture_by_day.get(panel_day) == min(covering_captures, default=None)


@given(earliest_dates_strategy, st.integers(1, 10))
def test_spans_cover_each_assigned_day_exactly_once(earliest_dates, max_days):
    capture_by_day = assign_days_to_captures(earliest_dates)
    spans = build_capture_spans(capture_by_day, max_days)
    expanded = [
        (date, capture)
        for capture, start, end in spans
        for date in day_range(start, end)
    ]
    assert expanded == sorted(capture_by_day.items())
    assert all((end - start).days < max_days for _, start, end in spans)

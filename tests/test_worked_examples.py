"""Tests for named queries using small synthetic inputs and hand-computed expected results."""

import pyarrow.parquet as pq
import pytest

from hearthlake.catalogue import get_all_queries
from hearthlake.operators.queries import active_on_day
from hearthlake.sources.inputs import INPUT_SCHEMAS, input_path
from tests.builders import (
    make_arrow_table,
    make_response_body,
    day,
    fetch,
    instant,
    listing,
)
from tests.comparing import assert_same_rows

ALDER = {"city": "Alder", "zipcode": "04401"}


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query against the given input tables, leaving all other inputs empty."""

    def run_query(query, **tables):
        for name in INPUT_SCHEMAS:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])), input_path(tmp_path, name)
            )
        return get_all_queries().get(query, query)(spark, str(tmp_path))

    return run_query


def test_duplicate_listing_with_missing_lot_unit_is_counted_once(run):
    raw_rows = [
        listing(1, 0, **ALDER, price=100.0, lotareavalue=2.0, lotareaunit=" Acres"),
        listing(1, 0, **ALDER, price=100.0, lotareavalue=2.0),
        listing(
            2, 0, **ALDER, price=200.0, lotareavalue=3 * 43560.0, lotareaunit="sqft"
        ),
        listing(3, 0, **ALDER, price=300.0, lotareavalue=5.0),
    ]
    result = run("unit_aware_market_metrics", raw_listings=raw_rows)
    assert_same_rows(result, [(day(0), "Alder", "04401", 3, 200.0, 0, None, 2.0)])


def test_lot_unit_conversion_only_affects_avg_lot_size(spark, sample_dir):
    base_query, unit_aware_query = (
        get_all_queries()[name]
        for name in ("market_metrics", "unit_aware_market_metrics")
    )
    assert_same_rows(
        *(
            query(spark, sample_dir).drop("avg_lot_size")
            for query in (unit_aware_query, base_query)
        )
    )


def test_listing_counts_as_new_once_per_listing_period(run):
    raw_rows = [
        listing(1, 0, age=1),
        listing(1, 0, age=0),
        listing(1, 2, age=2),
        listing(1, 4, age=1),
    ]
    raw_rows += [
        listing(2, 2, age=3),
        listing(2, 4, age=6),
        listing(None, 4),
        listing(3, 4, age=-1),
    ]
    new_counts = {-2: 0, -1: 2, 0: 0, 1: 0, 2: 0, 3: 1, 4: 0}
    expected = [
        (day(offset), offset in (0, 2, 4), count)
        for offset, count in new_counts.items()
    ]
    assert_same_rows(run("date_spine", raw_listings=raw_rows), expected)


def test_null_id_listings_count_on_dates_assigned_to_their_capture(run):
    raw_rows = [listing(None, 0, age=1), listing(None, 1, age=2), listing(7, 1, age=1)]
    result = run("per_listing_market_metrics", raw_listings=raw_rows)
    expected = [(day(-1), 1), (day(0), 2), (day(1), 2)]
    assert_same_rows(result.select("as_of_date", "total_listings"), expected)


def test_active_on_day_uses_capture_assigned_to_date(run):
    raw_rows = [listing(1, 0, age=1, price=9.0), listing(2, 0, age=0, price=5.0)]
    raw_rows += [listing(1, 7, age=8, price=8.0), listing(3, 7, age=2, price=4.0)]
    columns = ["zpid", "price", "as_of_date"]
    assert_same_rows(
        run("active_on_day", raw_listings=raw_rows).select(columns), [(1, 9.0, day(-1))]
    )
    midweek_df = run(
        lambda spark, input_dir: active_on_day(spark, input_dir, day(3)),
        raw_listings=raw_rows,
    )
    assert_same_rows(midweek_df.select(columns), [(1, 8.0, day(3))])


def test_daily_panel_rows_and_derived_measures(run):
    raw_rows = [
        listing(1, 0, age=1, price=250.0, livingarea=100.0, lotareavalue=65340.0)
    ] * 2
    panel_rows = run("expand_daily", raw_listings=raw_rows).toArrow().to_pylist()
    measures_df = run("listing_measures", staged_listings=panel_rows).drop(
        "city", "zip_code"
    )
    assert_same_rows(
        measures_df, [(day(age - 1), 1, 250.0, age, 2.5, 1.5) for age in (0, 1)]
    )
    whole_number_df = run("whole_number_market_metrics", raw_listings=raw_rows).drop(
        "city", "zip_code"
    )
    assert_same_rows(
        whole_number_df, [(day(age - 1), 1, 250.0, age, 2.0, 1.0) for age in (0, 1)]
    )


def test_cleaning_normalizes_locations_and_deduplicates_listings(run):
    raw_rows = [
        listing(1, 0, **ALDER, price=5000.0),
        listing(1, 0, **ALDER, price=6000.0),
        listing(2, 0, city=" ALDER", zipcode="4401", price=1.0),
        listing(3, 0, **ALDER),
    ]
    zip_areas = [{"zip_code": "04401", "city": "Alder", "region_id": 1, "state": "ME"}]
    result = run("clean_market_metrics", raw_listings=raw_rows, zip_areas=zip_areas)
    assert_same_rows(result, [(day(0), "Alder", "04401", 3, 6000.0, 0, None, None)])


def test_search_page_records_drift_and_overlap(run):
    pages = [
        fetch(make_response_body({"zpid": 9}, total_pages=2), page=1),
        fetch(
            make_response_body({"zpid": 1}, {"zpid": 2}, total_pages=2),
            page=1,
            minute=1,
        ),
        fetch(make_response_body({"zpid": 2}, {}, total_pages=2), page=2, minute=1),
        fetch(make_response_body({"zpid": 2}), search=2, minute=61),
    ]
    records_df = run("page_scan", search_pages=pages)
    assert_same_rows(
        records_df.select("search_id", "page_num", "record_number", "zpid"),
        [(1, 1, 1, 1), (1, 1, 2, 2), (1, 2, 1, 2), (1, 2, 2, None), (2, 1, 1, 2)],
    )
    union_df = run("union_pages", search_pages=pages[3:], raw_listings=[listing(5, -7)])
    assert_same_rows(union_df.select("zpid", "search_id"), [(5, None), (2, 2)])
    expected_drift = [(1, day(0), 4, 2, 1, 0.5), (2, day(0), 1, 1, 0, 0.0)]
    assert_same_rows(run("page_drift", search_pages=pages), expected_drift)
    expected_overlap = [(1, day(0), 2, 1, 0.5), (2, day(0), 1, 0, 0.0)]
    assert_same_rows(run("search_overlap", search_pages=pages), expected_overlap)
    expected_rates = [(instant(0), 3, 2, 1), (instant(0, 60), 1, 1, 0)]
    assert_same_rows(run("fetch_rate_audit", search_pages=pages * 2), expected_rates)


def test_capture_volume_alerts_when_deviation_from_baseline_exceeds_25_percent(run):
    capture_sizes = {0: 4, 7: 5, 14: 3, 21: 6}
    raw_rows = [
        listing(zpid, offset, state="ME")
        for offset, n in capture_sizes.items()
        for zpid in range(n)
    ]
    assert_same_rows(
        run("capture_volume_alerts", raw_listings=raw_rows).drop("state", "as_of_date"),
        [(4, None, None), (5, 4.0, None), (3, 4.5, "drop"), (6, 4.0, "surge")],
    )


def test_buyer_shortlist_returns_pareto_optimal_listings(run):
    def make_for_sale_listing(zpid, zipcode, price, area):
        fields = {"price": price, "livingarea": area, "homestatus": "FOR_SALE"}
        return listing(zpid, 0, zipcode=zipcode, **fields)

    region_by_zip = {"good": 1, "safe": 1, "unknown": 1, "far": 2}
    tables = {
        "raw_listings": [
            *(make_for_sale_listing(zpid, "good", 2000.0, 100.0) for zpid in (1, 2)),
            make_for_sale_listing(3, "good", 2001.0, 100.0),
            make_for_sale_listing(4, "safe", 3000.0, 50.0),
            make_for_sale_listing(5, "unknown", 2000.0, 100.0),
            make_for_sale_listing(6, "unknown", 9000.0, 101.0),
            make_for_sale_listing(7, "far", 9000.0, 1.0),
        ],
        "zip_areas": [
            {
                "zip_code": zip_code,
                "region_id": region_id,
                "population": 0 if zip_code == "unknown" else 500,
            }
            for zip_code, region_id in region_by_zip.items()
        ],
        "school_ratings": [
            {"school_id": 1, "zip_code": "good", "rating": 9, "published_on": day(0)},
            {"school_id": 2, "zip_code": "safe", "rating": 10, "published_on": day(1)},
        ],
        "crime_reports": [
            {"report_id": 1, "zip_code": "good", "occurred_at": instant(0)}
        ],
    }
    assert_same_rows(
        run("buyer_shortlist", **tables).select(
            "zpid", "mean_rating", "incidents_per_1000"
        ),
        [(1, 9.0, 2.0), (2, 9.0, 2.0), (4, None, 0.0), (6, None, None), (7, None, 0.0)],
    )

"""Tests for ingesting landing-zone pages into the raw table."""

import pytest

from hearthlake.duckdb_sql import duckdb_sql
from hearthlake.functions.dates import on_days
from hearthlake.operators.days import distinct_days
from hearthlake.operators.shaping import (
    flatten_structs,
    with_capture_date,
    union_captures,
)
from hearthlake.plans import queries
from hearthlake.plans.evolution import load_with_new_fields
from hearthlake.plans.raw import build_raw, load_pages
from hearthlake.quality.landing import profile_json_fields, page_coverage, page_gaps
from hearthlake.schemas import RAW_SCHEMA, NameCollision
from hearthlake.sources.day_table import DayTable, SchemaConflict
from hearthlake.sources.inference import infer_fields
from hearthlake.sources.pages import (
    get_latest_valid_records,
    parse_response_bodies,
    explode_variant_records,
    extract_valid_props,
)
from hearthlake.sources.queries import list_partitions
from tests.builders import (
    make_response_body,
    day,
    fetch,
    write_landing_file,
    make_pages_df,
    get_file_mtimes,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_duckdb

# Synthetic response bodies mapped to the expected rejection reason (None if valid).
REASON_BY_BODY = {
    None: "empty",
    " \t\r\n": "empty",
    "<html>": "not_json",
    '{"props": [], "totalPages": 1': "not_json",
    '{"props": [], "totalPages": 1} x': "not_json",
    '{"props": [], "totalPages": 1}]': "not_json",
    '{"props": [], "totalPages": 1}, 5': "not_json",
    "{'props': [], 'totalPages': 1}": "not_json",
    '{"props": [{"price": NaN}], "totalPages": 1}': "not_json",
    "null": "no_props",
    '{"message": "quota"}': "no_props",
    '{"props": {}, "totalPages": 1}': "no_props",
    '{"props": [], "totalpages": 1}': "no_total_pages",
    '{"props": [], "totalPages": true}': "no_total_pages",
    '{"props": [{"zpid": 1, "zpid": 2}], "totalPages": 1}': None,
    '\n{"props": [],\n "totalPages": 0}\n': None,
}


def test_response_body_gets_first_matching_rejection_reason(spark):
    parsed_df = parse_response_bodies(make_pages_df(spark, *map(fetch, REASON_BY_BODY)))
    assert dict(parsed_df.select("response_body", "reason").collect()) == REASON_BY_BODY


def test_type_mismatch_nulls_only_the_affected_field(spark):
    response = make_response_body(
        {"zpid": 1, "price": "on request", "zipcode": 4401, "livingArea": 1000},
        "not a record",
        {"zpid": "2", "price": 1.2e3, "zipcode": "04401", "livingArea": 1200.5},
        {"zpid": 3.5, "price": {"amount": 1}, "ZIPCODE": "04401", "livingArea": True},
    )
    records_df = get_latest_valid_records(make_pages_df(spark, fetch(response)))
    assert records_df.dtypes == spark.createDataFrame([], RAW_SCHEMA).dtypes
    assert_same_rows(
        records_df.select("zpid", "price", "zipcode", "livingarea"),
        [
            (1, None, None, 1000.0),
            (None, 1200.0, "04401", 1200.5),
            (None, None, None, None),
        ],
    )


def test_capture_is_quarantined_until_all_pages_arrive(lake, tmp_path):
    def write_pages(*fetches):
        return write_landing_file(tmp_path, "search_pages", list(fetches))

    bad_pages_table = lake.table("quarantine", "bad_pages")
    incomplete_table = lake.table("quarantine", "incomplete_captures")
    pages_dir = write_pages(
        fetch(make_response_body({"zpid": 1}, total_pages=3), page=1),
        fetch(make_response_body(total_pages=3), page=2),
        fetch('{"message": "quota"}', page=3),
        fetch(make_response_body({"zpid": 8}, total_pages=10**15), captured=7),
    )
    assert build_raw(lake, pages_dir) == []
    assert_same_rows(
        incomplete_table.read().select("as_of_date", "reason", "pages_missing"),
        [(day(0), "pages_missing", 1), (day(7), "pages_missing", 10**15 - 1)],
    )

    write_pages(fetch(make_response_body({"zpid": 3}, total_pages=3), page=3, minute=9))
    assert build_raw(lake, pages_dir) == [day(0)]
    assert_same_rows(lake.sql("raw", "SELECT zpid FROM listings"), [(1,), (3,)])
    assert incomplete_table.days() == [day(7)]
    assert_same_rows(
        bad_pages_table.read().select("response_body", "reason", "recovered"),
        [('{"message": "quota"}', "no_props", True)],
    )

    mtimes_before = get_file_mtimes(lake.raw.location)
    assert build_raw(lake, pages_dir) == []
    assert get_file_mtimes(lake.raw.location) == mtimes_before


def test_page_coverage_ignores_out_of_range_page_numbers(spark):
    received_pages = [
        [],
        [1, 2, 3, 4, 5, 6],
        [2, 3, 5],
        [-3, 0, 1, 6, 7],
        [9],
        [4, 2**63 - 1],
    ]
    fetches = [
        fetch(None, search=search_id) for search_id in range(len(received_pages))
    ]
    for search_id, page_numbers in enumerate(received_pages):
        fetches += [
            fetch(make_response_body(total_pages=6), page, search=search_id)
            for page in page_numbers
        ]
    coverage_df = page_coverage(make_pages_df(spark, *fetches)).select(
        "search_id", "missing_pages"
    )
    expected = ["1", "", "1,4,6", "2,3,4,5", "1,2,3,4,5,6", "1,2,3,5,6"]
    assert_same_rows(coverage_df, enumerate(expected))


def test_corrupt_page_total_fails_coverage_but_gaps_are_reported_as_ranges(spark):
    pages_df = make_pages_df(
        spark,
        fetch(make_response_body(total_pages=10**10), page=3, search=7),
        fetch(make_response_body(total_pages=2), page=1, search=8),
        fetch(make_response_body(), search=9),
    )
    with pytest.raises(
        Exception, match=f"search 7 on {day(0)} announces 10000000000 pages"
    ):
        page_coverage(pages_df).collect()
    assert_same_rows(
        page_gaps(pages_df).drop("as_of_date", "total_pages"),
        [(7, 1, 2, 2), (7, 4, 10**10, 10**10 - 3), (8, 2, 2, 1)],
    )


def test_loads_valid_pages_exceeding_spark_parser_limits(lake):
    long_address = "x" * 21_000_000
    long_key = "k" * 60_000
    pages_df = make_pages_df(
        lake.spark,
        fetch(
            make_response_body(
                {"zpid": 1, "streetAddress": long_address}, total_pages=2
            ),
            page=1,
        ),
        fetch(
            make_response_body(
                {"zpid": 2, "price": 1.5, "extra": {long_key: 1}}, total_pages=2
            ),
            page=2,
        ),
        fetch(make_response_body({"zpid": 3, long_key: 1})[:-1], search=2),
    )
    load_pages(pages_df, lake.raw, quarantine=lake)
    loaded_df = lake.raw.read().selectExpr("zpid", "length(streetaddress)", "price")
    assert_same_rows(loaded_df, [(1, 21_000_000, None), (2, None, 1.5)])
    assert_same_rows(lake.sql("quarantine", "SELECT search_id FROM bad_pages"), [(2,)])
    assert f"extra_{long_key}" in {
        row.field_name for row in profile_json_fields(pages_df).collect()
    }


@pytest.mark.parametrize("spark_allows_it", ["true", "false"])
def test_duplicate_json_key_keeps_last_value(spark, configure, spark_allows_it):
    configure({"spark.sql.variant.allowDuplicateKeys": spark_allows_it})
    pages_df = make_pages_df(
        spark, fetch('{"props": [{"zpid": 1, "zpid": 2}], "totalPages": 1}')
    )
    assert_same_rows(get_latest_valid_records(pages_df).select("zpid"), [(2,)])
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == spark_allows_it


def test_keys_differing_only_by_case_keep_separate_nested_fields(spark):
    pages_df = make_pages_df(
        spark,
        fetch(make_response_body({"Fee": {"a": 1}, "fee": {"b": 2}, "reason": "x"})),
    )
    records_df = get_latest_valid_records(
        pages_df, infer_fields(explode_variant_records(extract_valid_props(pages_df)))
    )
    assert records_df.columns == ["fee_a", "fee_b", "reason", "as_of_date"]
    assert_same_rows(records_df, [(1, 2, "x", day(0))])


def test_list_partitions_reports_one_file_per_capture_date(spark, odd_dir):
    reference_sql = """SELECT as_of_date, as_of_date::VARCHAR AS partition_key, 1 AS files
        FROM raw_listings GROUP BY as_of_date"""
    assert_matches_sql(list_partitions(spark, odd_dir), reference_sql, odd_dir)


def test_loads_pages_from_json_files(lake, tmp_path):
    response_by_path = {
        f"as_of_date={day(0)}/page-1.json": make_response_body(
            {"zpid": 1}, total_pages=2
        ),
        f"as_of_date={day(0)}/page-2.json": make_response_body(
            {"zpid": 2}, total_pages=2
        ).replace(" ", "\n"),
        f"as_of_date={day(7)}/search_id=4/page-1.json": make_response_body({"zpid": 3}),
        f"as_of_date={day(7)}/search_id=5/page-2.json": make_response_body(
            {"zpid": 4}, total_pages=2
        ),
    }
    for path, response in response_by_path.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(response)
    build_raw(lake, str(tmp_path), file_format="json")
    loaded_df = lake.raw.read().select("zpid", "as_of_date")
    assert_same_rows(loaded_df, [(1, day(0)), (2, day(0)), (3, day(7))])


def test_schema_inference_preserves_all_values(spark, tmp_path):
    response = make_response_body(
        {
            "id": 2**60,
            "Fee": 1,
            "a": {"B": {"c d": True}},
            "tags": [{"n": 1}],
            "mixed": 5,
        },
        {
            "id": 2,
            "Fee": 2.5,
            "a": {},
            "tags": [],
            "mixed": {"x.y": "it's"},
            "unset": None,
        },
    )
    table = DayTable(spark, tmp_path)
    load_pages(make_pages_df(spark, fetch(response)), table, infer_schema=True)
    load_pages(
        make_pages_df(spark, fetch(make_response_body({"Fee": 3}), captured=7)),
        table,
        infer_schema=True,
    )

    assert table.read().dtypes == [
        ("a_b_c d", "boolean"),
        ("fee", "double"),
        ("id", "bigint"),
        ("mixed", "bigint"),
        ("mixed_x.y", "string"),
        ("tags", "array<struct<n:bigint>>"),
        ("unset", "string"),
        ("as_of_date", "date"),
    ]
    assert_same_rows(
        table.read(),
        [
            (True, 1.0, 2**60, 5, None, [(1,)], None, day(0)),
            (None, 2.5, 2, None, "it's", [], None, day(0)),
            (None, 3.0, None, None, None, None, None, day(7)),
        ],
    )


def test_inferred_and_declared_schemas_load_same_records(spark, sample_dir):
    inferred_df = queries.ingest_inferred_pages(spark, sample_dir)
    expected = run_duckdb(duckdb_sql("plans", "build_raw_layer"), sample_dir)
    assert set(inferred_df.columns) > set(RAW_SCHEMA.names)
    scalar_columns = [
        field.name for field in RAW_SCHEMA if field.dataType.typeName() != "array"
    ]
    casts = [
        inferred_df[name].try_cast(RAW_SCHEMA[name].dataType) for name in scalar_columns
    ]
    assert_same_rows(inferred_df.select(*casts), expected.select(scalar_columns))


@pytest.mark.parametrize(
    "records",
    [[{"a_b": 1, "a": {"b": 2}}], [{"fee": 1}, {"Fee": 2}], [{"as_of": {"date": 1}}]],
)
def test_schema_inference_rejects_column_name_collisions(spark, records):
    with pytest.raises(NameCollision):
        infer_fields(
            explode_variant_records(
                extract_valid_props(
                    make_pages_df(spark, fetch(make_response_body(*records)))
                )
            )
        )


def test_schema_evolution_adds_columns_but_rejects_type_changes(spark, lake):
    def load_record(day_offset, **record):
        return load_with_new_fields(
            make_pages_df(spark, fetch(make_response_body(record), 1, day_offset)),
            lake.raw,
        )

    load_record(0, zpid=1, fee=None)
    assert spark.table(lake.raw.name).columns == RAW_SCHEMA.names
    first_day_mtimes = get_file_mtimes(f"{lake.raw.location}/as_of_date={day(0)}")
    load_record(7, zpid=2, fee=100)
    assert load_record(0, zpid=9) == []

    assert_same_rows(
        lake.sql("raw", "SELECT zpid, fee FROM listings"), [(1, None), (2, 100.0)]
    )
    assert (
        get_file_mtimes(f"{lake.raw.location}/as_of_date={day(0)}") == first_day_mtimes
    )
    with pytest.raises(SchemaConflict):
        load_record(14, fee="high")
    with pytest.raises(NameCollision):
        load_record(14, ZPID=3)
    assert lake.raw.days() == [day(0), day(7)]


def make_weekly_pages(spark, *records):
    return make_pages_df(
        spark,
        *(
            fetch(make_response_body(record), 1, 7 * week)
            for week, record in enumerate(records)
        ),
    )


@pytest.mark.parametrize(
    ("first", "second", "refusal"),
    [
        ({"fee": 100}, {"fee": "high"}, SchemaConflict),
        ({"fee": "high"}, {"fee": 100}, SchemaConflict),
        ({"parcel": 7}, {"parcel": 2**60 + 1}, SchemaConflict),
        ({"fee": 1}, {"Fee": 1}, NameCollision),
    ],
)
def test_rejects_incompatible_schema_change_within_one_load(
    spark, lake, first, second, refusal
):
    with pytest.raises(refusal):
        load_with_new_fields(make_weekly_pages(spark, first, second), lake.raw)
    assert lake.raw.days() == [day(0)]


def test_new_columns_ignore_superseded_fetches_and_preserve_precision(spark, lake):
    large_int = 2**60 + 1
    pages_df = make_pages_df(
        spark,
        fetch(make_response_body({"Fee": "old"})),
        fetch(
            make_response_body(
                {"fee": 1, "id": large_int, "ids": [large_int], "odd": large_int},
                {"odd": 0.5},
            ),
            minute=1,
        ),
        fetch(
            make_response_body({"fee": 1.5, "id": 2, "ids": [], "odd": True}),
            captured=7,
        ),
    )
    load_with_new_fields(pages_df, lake.raw)
    assert_same_rows(
        lake.raw.read().select("fee", "id", "ids", "odd"),
        [
            (1.0, large_int, [large_int], str(large_int)),
            (None, None, None, "0.5"),
            (1.5, 2, [], "true"),
        ],
    )


def test_schema_inference_handles_type_drift_without_data_loss(spark, tmp_path):
    weekly_records = [
        {"price": "on request", "rooms": 3, "tags": [{"b": 1, "a": 2}]},
        {"price": 100, "rooms": 2.5, "tags": [{"a": 3}]},
        {"price": None, "rooms": "many", "tags": [{"a": 4, "c": 5}]},
    ]
    table = DayTable(spark, tmp_path)
    pages_df = make_weekly_pages(spark, *weekly_records)
    for capture_date in distinct_days(pages_df):
        load_pages(pages_df.filter(on_days([capture_date])), table, infer_schema=True)
    assert_same_rows(
        table.read().select("price", "rooms", "rooms_as_text", "tags", "tags_as_text"),
        [
            ("on request", 3, None, [(2, 1)], None),
            ("100", None, "2.5", [(3, None)], None),
            (None, None, "many", [(4, None)], '[{"a":4,"c":5}]'),
        ],
    )


def test_parsed_records_are_flattened_dated_and_unioned(spark):
    nested_df = spark.sql(
        "SELECT 1 AS zpid, named_struct('is_FSBA', true) AS listing_sub_type"
    )
    drifted_df = spark.sql(
        "SELECT '2' AS zpid, 'on request' AS price, array(1, 2) AS Extra"
    )
    unioned_df = union_captures(
        with_capture_date(flatten_structs(nested_df), day(0)),
        with_capture_date(flatten_structs(drifted_df), day(7)),
    )
    assert unioned_df.columns == [*RAW_SCHEMA.names, "extra"]
    assert_same_rows(
        unioned_df.select(
            "zpid", "listing_sub_type_is_fsba", "price", "extra", "as_of_date"
        ),
        [(1, True, None, None, day(0)), (2, None, None, [1, 2], day(7))],
    )
    with pytest.raises(NameCollision):
        flatten_structs(spark.sql("SELECT 1 AS a_b, named_struct('b', 2) AS a"))

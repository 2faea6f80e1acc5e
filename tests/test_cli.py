"""Test the command-line interface."""

import json
from pathlib import Path

import pytest

from hearthlake.catalogue import get_all_queries
from hearthlake.cli import main
from hearthlake.duckdb_sql import duckdb_sql
from hearthlake.sources.inputs import input_path, read_input
from tests.builders import (
    make_response_body,
    day,
    fetch,
    write_landing_file,
    listing,
    make_raw_df,
)
from tests.comparing import assert_matches_sql, assert_same_rows


def run_cli(lake, *command):
    main(
        [
            *map(str, command),
            "--root",
            lake.root,
            "--database-prefix",
            lake.database_prefix,
        ]
    )


def test_builds_each_layer_and_runs_sql_from_new_catalog(spark, tmp_path, capsys):
    record = {"zpid": 1, "daysOnZillow": 1, "price": 100}
    pages_args = [
        "--pages",
        write_landing_file(
            tmp_path / "pages", "search_pages", [fetch(make_response_body(record))]
        ),
    ]
    root_args = ["--root", str(tmp_path / "lake")]
    for command in (
        ["raw", *pages_args],
        ["staged"],
        ["repair"],
        ["curated"],
        ["refresh", *pages_args],
    ):
        main([*command, *root_args, "--database-prefix", "first_"])
    assert capsys.readouterr().out.splitlines() == [
        f"raw: 1 day(s) written, {day(0)} to {day(0)}",
        f"staged: 2 day(s) written, {day(-1)} to {day(0)}",
        "staged: 0 day(s) written",
        f"curated: 2 day(s) written, {day(-1)} to {day(0)}",
        *(f"{layer}: 0 day(s) written" for layer in ("raw", "staged", "curated")),
    ]

    statement = "SELECT as_of_date, median_listing_price FROM listings"
    output = tmp_path / "out"
    options = ["--database-prefix", "next_", "--output", str(output)]
    main(["sql", "curated", statement, *root_args, *options])
    assert_same_rows(
        spark.read.parquet(str(output)), [(day(-1), 100.0), (day(0), 100.0)]
    )


def test_lists_and_runs_named_queries(spark, odd_dir, capsys):
    main(["queries"])
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in output_lines] == list(get_all_queries())
    main(["query", "pending_partitions", "--data", odd_dir])
    assert "waiting_since" in capsys.readouterr().out


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [
        name for name in get_all_queries() if f"| `{name}` |" not in query_docs
    ] == []


def test_imported_records_propagate_through_layers_and_are_verified(
    spark, lake, tmp_path
):
    record = {
        "zpid": 1,
        "daysOnZillow": 1,
        "price": 100,
        "listing_sub_type": {"is_FSBA": True},
    }
    json_path = tmp_path / "nested.json"
    csv_path = tmp_path / "flat.csv"
    json_path.write_text(json.dumps(record))
    csv_path.write_text(
        f"zpid,zipcode,daysonzillow,as_of_date\n2,04401,0,{day(1)} 00:00:00\n"
    )
    run_cli(
        lake,
        "import",
        "--records",
        json_path,
        "--records-format",
        "json",
        "--day",
        day(0),
    )
    run_cli(lake, "import", "--records", csv_path, "--records-format", "csv")
    assert_same_rows(
        lake.raw.read().select(
            "price", "zipcode", "listing_sub_type_is_fsba", "as_of_date"
        ),
        [(100.0, None, True, day(0)), (None, "04401", None, day(1))],
    )

    run_cli(lake, "staged")
    with pytest.raises(SystemExit, match=f"^{day(1)}: not_curated$"):
        run_cli(lake, "verify", "--since", day(1))
    run_cli(lake, "curated")
    run_cli(lake, "verify")

    duplicated_df = lake.staged.read([day(0)]).union(lake.staged.read([day(0)]))
    lake.staged.replace_days(duplicated_df, [day(-1), day(0)])
    with pytest.raises(SystemExit, match=f"^{day(-1)}: not_staged\n{day(0)}: stale$"):
        run_cli(lake, "verify")
    run_cli(
        lake,
        "partitions",
        "staged",
        "--count-rows",
        "--output",
        tmp_path / "partitions",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "partitions")),
        [(day(0), str(day(0)), 2, 1), (day(1), str(day(1)), 1, 1)],
    )


def test_dashboard_views_apply_filters(spark, lake, tmp_path):
    def run_and_read_output(*command):
        output = tmp_path / str(len(list(tmp_path.iterdir())))
        run_cli(lake, *command, "--output", output)
        return spark.read.parquet(str(output))

    raw_df = make_raw_df(
        spark,
        listing(1, 0, age=1, city="Alder", zipcode="04401", price=90.0),
        listing(2, 0, city="Alder", zipcode="04402", price=250.0),
        listing(3, 0, zipcode="04402", price=280.0),
    )
    lake.raw.add_days(raw_df)
    run_cli(lake, "rebuild")

    metrics = run_and_read_output(
        "metrics", "--on", day(0), "--city", "Alder", "--zip-code", " "
    )
    assert_same_rows(metrics.select("zip_code"), [("04401",), ("04402",)])
    trend = run_and_read_output("trend", "--city", "Alder").filter("grain = 'all'")
    assert_same_rows(
        trend.select("as_of_date", "total_listings"), [(day(-1), 1), (day(0), 2)]
    )
    assert_same_rows(
        run_and_read_output("listings", "--on", day(-1)).select("zpid"), [(1,)]
    )
    bands = run_and_read_output("listings", "--zip-code", "04401", "--band-width", 50)
    assert_same_rows(bands.select("as_of_date", "band_start"), [(day(0), 50.0)])


def test_jobs_and_named_queries_read_raw_table(spark, lake, odd_dir, tmp_path):
    def assert_output_matches_sql(package, name):
        output = spark.read.parquet(str(tmp_path / name))
        assert_matches_sql(output, duckdb_sql(package, name), odd_dir)

    lake.raw.add_days(read_input(spark, odd_dir, "raw_listings"))
    run_cli(lake, "validate", "--output", tmp_path / "validate_raw_captures")
    assert_output_matches_sql("quality", "validate_raw_captures")
    for command, name in [
        ("current", "upsert_current_listings"),
        ("versions", "listing_versions"),
    ]:
        run_cli(
            lake, command, "--state", tmp_path / command, "--output", tmp_path / name
        )
        assert_output_matches_sql("history", name)
    main(
        [
            "query",
            "market_flows",
            "--data",
            lake.root,
            "--output",
            f"{tmp_path}/market_flows",
        ]
    )
    assert_output_matches_sql("history", "market_flows")


def test_builds_marts_from_staged_table(spark, lake, odd_dir, tmp_path):
    lake.staged.add_days(read_input(spark, odd_dir, "staged_listings"))
    run_cli(lake, "schools", "--data", odd_dir)
    schools = lake.sql("staged", "SELECT * FROM listing_schools")
    reordered_df = schools.select("as_of_date", *schools.columns[:-1])
    assert_matches_sql(
        reordered_df, duckdb_sql("plans", "stage_school_ratings"), odd_dir
    )

    run_cli(lake, "crime", "--data", odd_dir, "--since", day(-1))
    assert lake.table("curated", "market_crime").days() == [day(-1), day(0)]
    with pytest.raises(SystemExit, match="no sketches"):
        run_cli(lake, "rollup", "prices")
    run_cli(lake, "summarize")
    run_cli(lake, "rollup", "prices", "--output", tmp_path / "prices")
    grand_total = (
        spark.read.parquet(str(tmp_path / "prices")).filter("grain = 'all'").first()
    )
    assert (
        grand_total.priced_rows
        == lake.staged.read().filter("price IS NOT NULL").count()
    )
    listing_days_df = lake.sql(
        "curated", "SELECT sum(listing_days) FROM listing_sketches"
    )
    assert listing_days_df.first()[0] == lake.staged.read().count()


@pytest.mark.parametrize(
    ("command", "table", "name"),
    [
        ("watch-pages completion --pages", "search_pages", "stream_capture_completion"),
        ("watch-captures stays --captures", "raw_listings", "stream_market_stays"),
        (
            "watch-filters --data {data} --captures",
            "raw_listings",
            "stream_new_listing_alerts",
        ),
    ],
)
def test_watch_command_output_matches_sql(
    spark, odd_dir, tmp_path, command, table, name
):
    landing_dir, state_dir, output_dir = (
        f"{tmp_path}/{subdir}" for subdir in ("landing", "state", "output")
    )
    spark.read.parquet(input_path(odd_dir, table)).write.parquet(landing_dir)
    args = [arg.format(data=odd_dir) for arg in command.split()]
    main([*args, landing_dir, "--state", state_dir, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), duckdb_sql("streaming", name), odd_dir
    )

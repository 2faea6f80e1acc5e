"""Tests for lake migration, repair, overviews and the market outlook. All rows are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthlake.dashboard.overviews import look_up_overview
from hearthlake.models import outlook
from hearthlake.models.queries import publish_market_outlook
from hearthlake.operators.metrics import market_metrics
from hearthlake.plans.curated import repair_curated
from hearthlake.plans.migration import (
    RowCountMismatch,
    migrate_staged,
    read_migrated_rows,
)
from hearthlake.schemas import STAGED_SCHEMA
from hearthlake.sources.inputs import input_path
from tests.builders import (
    make_response_body,
    day,
    fetch,
    make_input_df,
    instant,
    write_landing_file,
    listing,
    make_raw_df,
    get_file_mtimes,
)
from tests.comparing import assert_same_rows
from tests.test_cli import run_cli


def make_panel_df(spark, *rows):
    columns = ("as_of_date", "city", "zip_code", "price")
    records = [
        dict(zip(columns, (day(row[0]), *row[1:])), listing_date=day(0)) for row in rows
    ]
    return make_input_df(spark, "staged_listings", records)


@pytest.fixture
def legacy(tmp_path):
    """Write a legacy table with schema drift and two partition values for the first day."""
    partitions = {
        f"{day(0)} 00%3A00%3A00": {"zpid": [1, 1], "price": [100, 100]},
        f"{day(0)} ": {"zpid": [9]},
        f"{day(1)}": {"zpid": [2], "price": [99.5], "city": ["Alder"]},
        "unknown": {"zpid": [8]},
    }
    for value, columns in partitions.items():
        partition_dir = tmp_path / "legacy" / f"as_of_date={value}"
        partition_dir.mkdir(parents=True)
        pq.write_table(pa.table(columns), partition_dir / "old.parquet")
    registered = [
        (f"{day(0)} ", 1),
        (f"{day(0)} 00:00:00", 2),
        (f"{day(0)}", 3),
        (f"{day(5)}", 4),
    ]
    table = {"layer": "staged", "dataset": "listings"}
    entries = [
        dict(table, partition_value=value, registered_at=instant(ts))
        for value, ts in registered
    ]
    return str(tmp_path / "legacy"), write_landing_file(
        tmp_path / "entries", "catalog_partitions", entries
    )


def test_migration_casts_latest_partition_per_day_to_staged_schema(spark, lake, legacy):
    mtimes_before = get_file_mtimes(legacy[0])
    run_cli(lake, "migrate", "--legacy", legacy[0], "--entries", legacy[1])
    assert lake.staged.read().dtypes == spark.createDataFrame([], STAGED_SCHEMA).dtypes
    assert_same_rows(
        read_migrated_rows(lake).select(
            "zpid", "price", "city", "as_of_date", "source_value"
        ),
        [
            *[(1, 100.0, None, day(0), f"{day(0)} 00:00:00")] * 2,
            (2, 99.5, "Alder", day(1), str(day(1))),
        ],
    )
    assert lake.sql("staged", "SELECT count(*) FROM listings").first()[0] == 3
    assert get_file_mtimes(legacy[0]) == mtimes_before


def test_migration_rerun_retries_day_with_row_count_mismatch(
    spark, lake, legacy, monkeypatch
):
    legacy_dir = legacy[0]
    entries_df = spark.read.parquet(legacy[1])
    write_files = lake.staged.write_files
    with monkeypatch.context() as patch, pytest.raises(
        RowCountMismatch, match=str(day(1))
    ):
        patch.setattr(
            lake.staged,
            "write_files",
            lambda df: write_files(df.union(df.where("zpid = 2"))),
        )
        migrate_staged(lake, legacy_dir, entries_df, days_per_commit=1)
    assert lake.staged.days() == [day(0)]
    assert migrate_staged(lake, legacy_dir, entries_df) == [day(1)]
    assert migrate_staged(lake, legacy_dir, entries_df) == []


def test_repair_rewrites_only_stale_curated_partitions(spark, lake):
    stale_df = make_panel_df(
        spark, (0, "Alder"), (1, "Alder"), (1, "Birch"), (3, "Alder")
    )
    lake.curated.add_days(market_metrics(stale_df))
    lake.staged.add_days(
        make_panel_df(spark, (0, "Alder"), (1, "Alder"), (1, None), (2, "Alder"))
    )
    first_day_mtimes = get_file_mtimes(f"{lake.curated.location}/as_of_date={day(0)}")
    assert_same_rows(
        repair_curated(lake).select(
            "outcome", "city", "listings_before", "total_listings"
        ),
        [
            ("kept", "Alder", 1, 1),
            ("replaced", "Alder", 1, 1),
            ("replaced", "Birch", 1, 0),
            ("replaced", None, 0, 1),
            ("added", "Alder", 0, 1),
            ("removed", "Alder", 1, 0),
        ],
    )
    assert_same_rows(lake.curated.read(), market_metrics(lake.staged.read()))
    assert (
        get_file_mtimes(f"{lake.curated.location}/as_of_date={day(0)}")
        == first_day_mtimes
    )
    mtimes_after_repair = get_file_mtimes(lake.root)
    run_cli(lake, "repair-curated")
    assert get_file_mtimes(lake.root) == mtimes_after_repair


def test_overview_lookup_serves_filters_from_one_precomputed_partition(
    spark, lake, capsys
):
    rows = [(0, "Alder", "1", 9.0), (1, "Alder", "1", 1.0), (1, "Alder", "2", 2.0)]
    lake.staged.add_days(make_panel_df(spark, *rows, (1, None, "2", 3.0)))
    run_cli(lake, "store-overviews")
    expected_by_filters = {
        (None, None, None): (3, 2.0),
        (" ", "Alder", ""): (2, 1.0),
        (None, " ", "2"): (2, 2.0),
        (str(day(0)), "Alder", "1"): (1, 9.0),
        (day(1), "alder", None): (0, None),
        ("yesterday", None, None): (0, None),
    }
    for filters, expected in expected_by_filters.items():
        assert look_up_overview(lake, *filters).first()[:2] == expected
    assert all(str(day(1)) in path for path in look_up_overview(lake).inputFiles())
    run_cli(lake, "overview", "--on", day(0))
    assert "|9.0 " in capsys.readouterr().out


def test_outlook_is_published_from_saved_models_and_tracked(
    spark, lake, tmp_path, monkeypatch
):
    listings = [
        listing(zpid, 7 * week, zipcode="04401") for zpid in (1, 2) for week in range(3)
    ]
    lake.raw.add_days(make_raw_df(spark, *listings, listing(None, 14, zipcode="04402")))
    with pytest.raises(LookupError):
        run_cli(lake, "publish-outlook")
    run_cli(lake, "fit-outlook")
    monkeypatch.delattr(outlook, "fit_chance")
    run_cli(lake, "publish-outlook")

    record = {"zpid": 1, "zipcode": "04401"}
    pages_dir = write_landing_file(
        tmp_path / "pages",
        "search_pages",
        [fetch(make_response_body(record, record), captured=21)],
    )
    run_cli(
        lake, "track-outlook", "--pages", pages_dir, "--output", tmp_path / "tracked"
    )
    tracked_df = spark.read.parquet(str(tmp_path / "tracked"))
    assert_same_rows(
        tracked_df.where(tracked_df.outlook_date == day(21)).drop("outlook_date"),
        [
            ("listing", 1, None, 0.0, False, None, None),
            ("listing", 2, None, 0.0, True, None, None),
            ("zip", None, "04401", None, None, 2.0, 1),
            ("zip", None, "04402", None, None, 0.0, 0),
        ],
    )
    no_actuals_df = outlook.track_outlook(outlook.outlook_table(lake).read())
    assert (
        no_actuals_df.where("is_gone IS NULL AND actual_listings IS NULL").count() == 16
    )
    assert_same_rows(
        *(df.drop("is_gone", "actual_listings") for df in (no_actuals_df, tracked_df))
    )


def test_outlook_meets_accuracy_thresholds_on_sample_data(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    result_pdf = publish_market_outlook(spark, data_dir).toPandas()
    weeks = result_pdf.dropna(subset="is_gone").groupby("outlook_date")
    assert len(weeks)
    for _, week_pdf in weeks:
        is_gone = week_pdf.is_gone.astype(bool)
        mean_negatives_outranked = (
            week_pdf.exit_probability.rank()[is_gone].mean() - (is_gone.sum() + 1) / 2
        )
        assert mean_negatives_outranked / (~is_gone).sum() >= 0.66
        assert abs(week_pdf.exit_probability.mean() - is_gone.mean()) <= 0.1
    zip_pdf = result_pdf[result_pdf.grain == "zip"].dropna(subset="actual_listings")
    error = (zip_pdf.forecast_listings - zip_pdf.actual_listings).abs().sum()
    raw_pdf = pq.read_table(input_path(data_dir, "raw_listings")).to_pandas()
    last_counts = (
        raw_pdf[raw_pdf.as_of_date == raw_pdf.as_of_date.max()]
        .groupby("zipcode")
        .zpid.nunique()
    )
    assert (
        error
        <= 1.15
        * (zip_pdf.zipcode.map(last_counts) - zip_pdf.actual_listings).abs().sum()
    )

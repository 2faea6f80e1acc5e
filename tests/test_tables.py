"""Tests for date-partitioned tables, versioned tables, locking and the catalog."""

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, raise_error

from hearthlake import Lake
from hearthlake.operators.days import distinct_days, latest_day
from hearthlake.session import create_local_dataframe
from hearthlake.sources import files
from hearthlake.sources.catalog import TableNameConflict
from hearthlake.sources.day_table import DayTable, SchemaConflict
from hearthlake.sources.inputs import read_input
from hearthlake.sources.queries import list_partitions
from hearthlake.sources.versioned_table import VersionedTable
from tests.builders import day, listing, make_raw_df, get_file_mtimes
from tests.comparing import assert_same_rows

TABLE_SCHEMA = "value bigint, as_of_date date"


def make_dated_df(spark, *rows):
    return create_local_dataframe(
        spark, [(value, day(offset)) for value, offset in rows], TABLE_SCHEMA
    )


def with_injected_failure(df):
    return df.repartition(2).withColumn(
        "value", raise_error("disk gone").cast("bigint")
    )


def test_missing_table_has_no_partitions_and_reads_as_empty(lake):
    assert lake.staged.days() == []
    assert lake.staged.read().isEmpty()
    assert len(lake.staged.read().columns) == 45


def test_replace_days_leaves_other_partitions_untouched(spark, tmp_path):
    table = DayTable(spark, tmp_path / "with space")
    table.replace_days(make_dated_df(spark, (1, 0), (2, 1)))
    mtimes_before = get_file_mtimes(f"{table.location}/as_of_date={day(0)}")

    assert table.replace_days(make_dated_df(spark, (3, 1), (4, 2))) == [day(1), day(2)]
    assert_same_rows(table.read(), [(1, day(0)), (3, day(1)), (4, day(2))])
    assert get_file_mtimes(f"{table.location}/as_of_date={day(0)}") == mtimes_before
    assert any(name.endswith(".snappy.parquet") for name in mtimes_before)


def test_replace_days_supports_spark_managed_table(spark):
    make_dated_df(spark, (1, 0), (2, 1)).write.partitionBy("as_of_date").saveAsTable(
        "made_by_spark"
    )
    DayTable.registered(spark, "made_by_spark").replace_days(
        make_dated_df(spark, (3, 1), (4, 2))
    )
    assert_same_rows(
        spark.table("made_by_spark"), [(1, day(0)), (3, day(1)), (4, day(2))]
    )


def test_add_days_skips_existing_partitions(spark, tmp_path):
    table = DayTable(spark, tmp_path)
    table.add_days(make_dated_df(spark, (1, 1)))
    assert table.add_days(make_dated_df(spark, (2, 0), (3, 1))) == [day(0)]
    assert_same_rows(table.read(), [(2, day(0)), (1, day(1))])


def test_replace_days_drops_empty_target_partition_from_table_and_catalog(spark, lake):
    table = lake.table("raw", "notes")
    table.replace_days(make_dated_df(spark, (1, 0), (2, 1)))
    assert table.replace_days(
        make_dated_df(spark, (3, 0), (9, 5)), [day(0), day(1)]
    ) == [day(0)]
    assert table.days() == [day(0)]
    assert_same_rows(spark.table(table.name), [(3, day(0))])


def test_new_column_is_null_in_older_partitions(spark, lake):
    table = lake.table("raw", "notes")
    table.add_days(make_dated_df(spark, (1, 0)))
    table.add_days(make_dated_df(spark, (2, 1)).withColumn("note", lit("new")))
    expected = [(1, None), (2, "new")]
    assert_same_rows(table.read().select("value", "note"), expected)
    assert_same_rows(lake.sql("raw", "SELECT value, note FROM notes"), expected)


def test_column_type_change_is_rejected_before_write(spark, tmp_path):
    table = DayTable(spark, tmp_path)
    table.add_days(make_dated_df(spark, (1, 0)))
    mtimes_before = get_file_mtimes(table.location)
    with pytest.raises(SchemaConflict, match="value"):
        table.replace_days(make_dated_df(spark, (2, 0)).withColumn("value", lit(2.5)))
    assert get_file_mtimes(table.location) == mtimes_before


def test_partitions_from_failed_write_are_ignored_until_rewritten(spark, tmp_path):
    table = DayTable(spark, tmp_path)
    table.add_days(make_dated_df(spark, (1, 0)))
    with pytest.raises(Exception, match="disk gone"):
        table.add_days(with_injected_failure(make_dated_df(spark, (2, 1))), [day(1)])
    # Simulate a truncated file left by an interrupted copy.
    (tmp_path / f"as_of_date={day(1)}").mkdir()
    (tmp_path / f"as_of_date={day(1)}" / "part-0.parquet").write_text("PAR1")

    reopened = DayTable(spark, tmp_path)
    assert_same_rows(reopened.read(), [(1, day(0))])
    assert reopened.add_days(make_dated_df(spark, (5, 0), (2, 1))) == [day(1)]
    assert_same_rows(reopened.read(), [(1, day(0)), (2, day(1))])


def test_failed_overwrite_preserves_untouched_partitions(spark, tmp_path):
    table = DayTable(spark, tmp_path)
    table.replace_days(make_dated_df(spark, (1, 0)), sources={day(0): "first load"})
    with pytest.raises(Exception, match="disk gone"):
        table.replace_days(
            with_injected_failure(make_dated_df(spark, (2, 0), (3, 1))),
            [day(0), day(1)],
        )
    assert_same_rows(table.read(), [(1, day(0))])
    assert table.sources() == {day(0): "first load"}


def test_timestamp_partition_value_is_parsed_as_date(spark, tmp_path):
    partition_dir = tmp_path / f"as_of_date={day(0)} 00%3A00%3A00"
    make_dated_df(spark, (1, 0)).drop("as_of_date").write.parquet(str(partition_dir))
    table = DayTable(spark, tmp_path)
    assert table.add_days(make_dated_df(spark, (2, 0), (3, 1))) == [day(1)]
    assert_same_rows(table.read(), [(1, day(0)), (3, day(1))])


def test_null_partition_date_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="no as_of_date"):
        DayTable(spark, tmp_path).replace_days(
            create_local_dataframe(spark, [(1, None)], TABLE_SCHEMA)
        )


def try_to_lock(spark, location):
    with DayTable(spark, location).lock(wait_seconds=0):
        return True


def test_lock_blocks_second_writer_until_released(spark, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        with DayTable(spark, tmp_path).lock(), pytest.raises(files.TableLocked):
            pool.submit(try_to_lock, spark, tmp_path).result()
        assert pool.submit(try_to_lock, spark, tmp_path).result()


def test_heartbeat_renews_lease_for_long_running_writer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "HEARTBEAT_SECONDS", 0.1)
    monkeypatch.setattr(files, "LEASE_SECONDS", 2)
    with ThreadPoolExecutor(1) as pool, DayTable(spark, tmp_path).lock():
        time.sleep(2.5)
        with pytest.raises(files.TableLocked):
            pool.submit(try_to_lock, spark, tmp_path).result()


def test_stale_lock_expires(spark, tmp_path):
    lock_file = tmp_path / "_writers" / "dead-run"
    lock_file.parent.mkdir()
    lock_file.touch()
    with pytest.raises(files.TableLocked):
        try_to_lock(spark, tmp_path)
    os.utime(lock_file, (0, time.time() - files.LEASE_SECONDS - 5))
    assert try_to_lock(spark, tmp_path)


def stall(location):
    """Backdate a table's lock files to simulate a writer that stalled until its lease expired."""
    for lock_file in (location / "_writers").iterdir():
        os.utime(lock_file, (0, time.time() - files.LEASE_SECONDS - 5))


def test_writer_cannot_commit_after_losing_lease(spark, tmp_path):
    table = DayTable(spark, tmp_path)
    with ThreadPoolExecutor(1) as pool, table.lock():
        stall(tmp_path)
        pool.submit(
            DayTable(spark, tmp_path).replace_days, make_dated_df(spark, (2, 0))
        ).result()
        mtimes_before = get_file_mtimes(f"{tmp_path}/_journal")
        for _ in range(2):
            with pytest.raises(files.LeaseLost):
                table.replace_days(make_dated_df(spark, (1, 0), (1, 1)))
    assert get_file_mtimes(f"{tmp_path}/_journal") == mtimes_before
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(2, day(0))])


def test_expired_lease_is_not_renewed_and_aborts_in_flight_write(
    spark, tmp_path, monkeypatch
):
    class StallingTable(DayTable):
        def write_files(self, df):
            threading.Timer(1, stall, [tmp_path]).start()
            sleep_predicate = (
                "reflect('java.lang.Thread', 'sleep', 60000 * value) IS NOT NULL"
            )
            super().write_files(df.filter(sleep_predicate))

    monkeypatch.setattr(files, "HEARTBEAT_SECONDS", 0.7)
    with pytest.raises(files.LeaseLost):
        StallingTable(spark, tmp_path).replace_days(make_dated_df(spark, (1, 0)))
    assert not list(tmp_path.glob("as_of_date=*")) and try_to_lock(spark, tmp_path)


def test_partition_stays_readable_after_interrupted_overwrite_unless_files_changed(
    spark, tmp_path
):
    class InterruptedTable(DayTable):
        def write_files(self, df):
            raise KeyboardInterrupt

    table = DayTable(spark, tmp_path)
    table.add_days(make_dated_df(spark, (1, 0)))
    with pytest.raises(KeyboardInterrupt):
        InterruptedTable(spark, tmp_path).replace_days(
            make_dated_df(spark, (2, 0), (2, 1))
        )
    assert_same_rows(table.read(), [(1, day(0))])
    # Simulate a truncated file left by an interrupted partition swap.
    (tmp_path / f"as_of_date={day(0)}" / "part-1.parquet").write_text("PAR1")
    assert table.days() == []


def test_partition_discovery_does_not_open_data_files(spark, lake):
    lake.raw.add_days(make_raw_df(spark, listing(1, 0), listing(2, 7)))
    for path in lake.raw.read().inputFiles():
        Path(path.removeprefix("file:")).write_text("made unreadable for the test")
    raw_df = read_input(spark, lake.root, "raw_listings")
    assert distinct_days(raw_df) == [day(0), day(7)]
    assert spark.range(1).select(latest_day(raw_df)).first()[0] == day(7)
    expected = [(day(offset), str(day(offset)), 1) for offset in (0, 7)]
    assert_same_rows(list_partitions(spark, lake.root), expected)


def test_struct_fields_are_matched_by_name(spark, tmp_path):
    table = DayTable(spark, tmp_path)
    for offset, fields in enumerate(["1 AS a, 2 AS b", "4 AS b, 3 AS a"]):
        table.add_days(
            make_dated_df(spark, (0, offset)).withColumn(
                "value", expr(f"struct({fields})")
            )
        )
    assert_same_rows(table.read().select("value.*"), [(1, 2), (3, 4)])


def test_sql_is_scoped_to_layer_and_binds_parameters(spark, lake):
    lake.table("raw", "notes").add_days(make_dated_df(spark, (1, 0), (2, 0)))
    lake.table("staged", "notes").add_days(make_dated_df(spark, (30, 0)))
    statement = "SELECT sum(value) FROM notes WHERE value >= :least"
    assert lake.sql("raw", statement, {"least": 2}).first()[0] == 2
    assert lake.sql("staged", statement, {"least": 2}).first()[0] == 30
    assert spark.catalog.currentDatabase() == "default"
    with pytest.raises(ValueError, match="unknown layer"):
        lake.sql("gold", "SELECT 1")


def test_republishing_discovers_new_partitions(spark, lake, tmp_path):
    for offset in (0, 1):
        make_dated_df(spark, (offset, offset)).write.parquet(
            str(tmp_path), "append", "as_of_date"
        )
        lake.publish("raw", str(tmp_path))
    assert_same_rows(
        lake.sql("raw", "FROM listings SELECT *"), [(0, day(0)), (1, day(1))]
    )


def test_table_name_registered_by_another_lake_is_rejected(spark, lake, tmp_path):
    lake.raw.register()
    other_lake = Lake(spark, tmp_path, lake.database_prefix)
    with pytest.raises(TableNameConflict):
        other_lake.raw.add_days(make_dated_df(spark, (1, 0)))
    assert other_lake.raw.days() == []


@pytest.fixture
def versioned(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, TABLE_SCHEMA, "as_of_date")
    table.replace(make_dated_df(spark, (1, 0), (2, 1), (3, 2)))
    return table


def test_versioned_replace_swaps_partitions_with_snapshot_isolation(spark, versioned):
    snapshot_df = versioned.read()
    versioned.replace(make_dated_df(spark, (9, 1)), [day(1), day(2)])
    assert_same_rows(versioned.read(), [(1, day(0)), (9, day(1))])
    assert snapshot_df.count() == 3
    assert [path[-10:] for path in versioned.unused_folders()] == [
        str(day(1)),
        str(day(2)),
    ]


def test_failed_versioned_replace_preserves_previous_version(spark, versioned):
    with pytest.raises(Exception, match="disk gone"):
        versioned.replace(with_injected_failure(make_dated_df(spark, (9, 1))))
    with pytest.raises(ValueError, match="not being replaced"):
        versioned.replace(make_dated_df(spark, (9, 0)), [day(1)])
    assert_same_rows(versioned.read(), [(1, day(0)), (2, day(1)), (3, day(2))])

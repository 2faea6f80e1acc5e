"""Tests for query plan properties that matter at cluster scale but do not show in small results."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    expr,
    input_file_name,
    lit,
    substring_index,
)

from hearthlake.dashboard import filters, supply, trends
from hearthlake.operators import joins, layout
from hearthlake.operators.joins import null_safe_join
from hearthlake.operators.metrics import market_metrics
from hearthlake.operators.neighbours import candidate_pairs
from hearthlake.operators.panel import daily_panel, compute_daily_totals
from hearthlake.plans.migration import migrate_staged
from hearthlake.plans.raw import build_raw, load_captures
from hearthlake.plans.refresh import rebuild_history
from hearthlake.quality.fetching import search_overlap
from hearthlake.quality.landing import profile_json_fields
from hearthlake.schemas import RECORD_FIELDS
from hearthlake.session import intermediate, materialize, setting, get_checkpoint_dir
from hearthlake.sources.inputs import input_path, read_input
from hearthlake.sources.pages import parse_pages, unpack_records
from hearthlake.streaming.feeds import read_pages_stream
from hearthlake.streaming.refresh import refresh_from_stream
from tests.builders import (
    make_response_body,
    day,
    executed_plan,
    fetch,
    make_input_df,
    write_landing_file,
    listing,
    make_raw_df,
)
from tests.comparing import assert_same_rows


def test_daily_panel_explodes_last_without_nested_loop_joins_or_python_udfs(
    spark, odd_dir
):
    panel = daily_panel(read_input(spark, odd_dir, "raw_listings"))
    assert not re.search(
        "Cartesian|NestedLoop|Python", executed_plan(market_metrics(panel))
    )
    plan = executed_plan(panel)
    assert plan.index("Generate") < plan.index("Exchange")


def test_market_metrics_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, odd_dir
):
    metrics = market_metrics(read_input(spark, odd_dir, "staged_listings"))
    plan = executed_plan(metrics)
    assert plan.count("Exchange") == 1 and "partial_percentile_approx" in plan
    assert len(re.search(r"FileScan parquet \[(.*?)\]", plan)[1].split(",")) == 7


def test_response_body_is_parsed_once_without_shuffle(spark, odd_dir):
    fetches = parse_pages(read_input(spark, odd_dir, "search_pages"), RECORD_FIELDS)
    plan = executed_plan(unpack_records(fetches, RECORD_FIELDS))
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


@pytest.fixture
def shuffles_of(spark, configure):
    """Run a job with auto-broadcast disabled and return its plans and each shuffle's columns."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(60)
        return {
            recent.apply(i).executionId(): recent.apply(i) for i in range(recent.size())
        }

    def run_job(job):
        last_id = max(get_executions(), default=-1)
        job()
        plans = [
            execution.physicalPlanDescription()
            for execution_id, execution in get_executions().items()
            if execution_id > last_id
        ]
        final_plans = "".join(
            plan.split("== Initial Plan ==")[0].split("\n\n")[0] for plan in plans
        )
        exchange_pattern = r"\) Exchange\nInput \[\d+\]: (.*)"
        return final_plans, [
            columns
            for plan in plans
            for columns in set(re.findall(exchange_pattern, plan))
        ]

    return run_job


def test_raw_records_are_shuffled_once_before_write(
    lake, odd_dir, shuffles_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    _, shuffles = shuffles_of(
        lambda: build_raw(lake, input_path(odd_dir, "search_pages"))
    )
    assert sum("listings#" in columns for columns in shuffles) == 1
    assert sum("zpid#" in columns for columns in shuffles) == 1


def test_audits_do_not_shuffle_or_reread_response_bodies(spark, odd_dir, shuffles_of):
    pages = read_input(spark, odd_dir, "search_pages")
    _, shuffles = shuffles_of(lambda: profile_json_fields(pages).collect())
    assert shuffles and not [
        columns for columns in shuffles if "response_body" in columns
    ]
    plans, _ = shuffles_of(lambda: search_overlap(pages).collect())
    assert plans.count("ArrowEvalPython") == 1


def test_regional_rollup_scans_panel_once(spark, odd_dir):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    panel = read_input(spark, odd_dir, "staged_listings")
    zip_areas = read_input(spark, odd_dir, "zip_areas")
    trends.regional_rollup(
        panel.mapInArrow(count_rows, panel.schema), zip_areas
    ).collect()
    assert rows_read.value == panel.count()


def test_candidate_pairs_scale_linearly_with_row_count(spark):
    def count_candidates_per_row(num_rows):
        listings_df = spark.range(0, num_rows, 1, 4).selectExpr(
            "id",
            "0 AS state",
            "randn(1) / 2 + IF(id % 200 = 0, 4.6, 0) AS price",
            "randn(2) / 3 AS area",
            "round(randn(3)) / 4 AS bedrooms",
            "round(randn(4)) / 4 AS bathrooms",
        )
        features = [col(name) for name in listings_df.columns[2:]]
        return (
            candidate_pairs(listings_df, "id", ["state"], features, 5).count()
            / num_rows
        )

    assert (
        count_candidates_per_row(100_000) < 1.2 * count_candidates_per_row(10_000) < 250
    )


def test_single_date_filter_prunes_partitions(spark, lake, odd_dir):
    lake.staged.add_days(read_input(spark, odd_dir, "staged_listings"))
    filters_df = make_input_df(
        spark, "dashboard_filters", [{"filter_id": 1, "as_of_date": str(day(-1))}]
    )
    plan = executed_plan(filters.available_listings(lake.staged.read(), filters_df))
    assert (
        re.search(rf"PartitionFilters: \[[^\]]*{day(-1)}", plan)
        and "NestedLoop" not in plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    best_value_df = supply.best_value_listings(
        read_input(spark, odd_dir, "staged_listings")
    )
    assert re.search(r"WindowGroupLimit .* Partial", executed_plan(best_value_df))


def test_skewed_join_key_is_split_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, NULL, id % 5000) AS key", "id"
    )
    means_df = skewed_df.groupBy("key").agg(avg("id").alias("centre"))
    deviations_df = (
        null_safe_join(skewed_df, means_df, ["key"])
        .groupBy("key")
        .agg(expr("max(id - centre)"))
    )
    assert "skew=true" in executed_plan(deviations_df)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, lake, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    offset = expr("CAST(IF(id % 3 = 0, 0, 1 + id % 20) AS int)")
    skewed_df = spark.range(0, 90_000, 1, 8).withColumn(
        "as_of_date", date_add(lit(day(0)), offset)
    )
    table = lake.table("raw", "numbers")
    table.add_days(skewed_df)
    file_counts = dict(table.inventory().select("as_of_date", "files").collect())
    # day(1) happens to hash to the same shuffle partition as the skewed date, so it is split too.
    assert {as_of_date for as_of_date, count in file_counts.items() if count > 1} == {
        day(0),
        day(1),
    }


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_intermediate_table_is_cleaned_up_on_job_failure(spark):
    materialized_df = materialize(spark.range(3))
    with pytest.raises(OSError), intermediate(spark.range(3)) as intermediate_df:
        intermediate_dir = Path(
            intermediate_df.inputFiles()[0].removeprefix("file:")
        ).parent
        assert intermediate_dir.exists()
        raise OSError
    assert not intermediate_dir.exists() and materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


TASK_ROWS = 4_000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", TASK_ROWS, raising=False)


def make_weekly_captures(spark, num_listings, *capture_offsets):
    """Build synthetic listings that are six days old in each capture. Half share one ZIP code."""
    rows = [
        listing(zpid, offset, age=6, zipcode=str(zpid % 2 * (zpid % 40)), price=zpid)
        for offset in capture_offsets
        for zpid in range(num_listings)
    ]
    return make_raw_df(spark, *rows)


def max_rows_per_task(df):
    """Return the maximum number of rows written by a single task.

    Tasks are identified by file name, since a task uses the same name in every date partition.
    """
    task_counts_df = df.groupBy(
        substring_index(input_file_name(), "/", -1).substr(1, 47)
    ).count()
    return task_counts_df.agg(F.max("count")).first()[0]


def count_full_row_shuffles(shuffles):
    return sum("latitude#" in columns or "row#" in columns for columns in shuffles)


@pytest.mark.parametrize("scattered", [False, True])
def test_load_captures_shuffles_only_when_dates_span_partitions(
    spark, lake, shuffles_of, scattered
):
    captures = make_weekly_captures(spark, 50, 0, 7)
    raw_df = materialize(captures.repartition(4, "zpid" if scattered else "as_of_date"))
    with setting(spark, "spark.sql.files.minPartitionNum", 4):
        _, shuffles = shuffles_of(lambda: load_captures(raw_df, lake.raw))
    assert count_full_row_shuffles(shuffles) == scattered
    assert len(lake.raw.read().inputFiles()) == 2
    assert_same_rows(lake.raw.read(), captures)


def test_rebuild_shuffles_once_and_clusters_by_market(
    spark, lake, small_tasks, shuffles_of
):
    _, shuffles = shuffles_of(
        lambda: rebuild_history(lake, make_weekly_captures(spark, 1000, 0))
    )
    assert count_full_row_shuffles(shuffles) == 1
    staged_df = lake.staged.read([day(0)])
    markets_df = lake.curated.read([day(0)])
    assert_same_rows(markets_df.select("total_listings"), [(500,), *[(25,)] * 20])
    zip_file_pairs = staged_df.select("zip_code", input_file_name()).distinct()
    assert zip_file_pairs.count() <= markets_df.count() + len(staged_df.inputFiles())


def test_streaming_refresh_limits_exploded_rows_per_task(
    spark, lake, small_tasks, tmp_path
):
    response = make_response_body(
        *({"zpid": zpid, "daysOnZillow": 6} for zpid in range(1000))
    )
    refresh_from_stream(
        lake,
        read_pages_stream(
            spark, write_landing_file(tmp_path, "search_pages", [fetch(response)])
        ),
    )
    assert max_rows_per_task(lake.staged.read()) < TASK_ROWS
    assert_same_rows(lake.curated.read().select("total_listings"), [(1000,)] * 7)


def test_migration_does_not_shuffle_single_file_partitions(
    spark, lake, shuffles_of, tmp_path
):
    panel = daily_panel(make_weekly_captures(spark, 50, 0))
    panel.coalesce(1).write.parquet(
        legacy_path := f"{tmp_path}/legacy", partitionBy="as_of_date"
    )
    catalog_df = make_input_df(spark, "catalog_partitions", [])
    _, shuffles = shuffles_of(lambda: migrate_staged(lake, legacy_path, catalog_df))
    assert count_full_row_shuffles(shuffles) == 0
    assert_same_rows(lake.staged.read(), panel)


def sum_shuffle_metric(df, metric):
    """Execute a DataFrame and sum the given metric across all its shuffles."""

    def sum_subtree(node):
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        df.collect()
        return sum_subtree(df._jdf.queryExecution().executedPlan())


def test_daily_totals_shuffle_id_sets_instead_of_rows(spark):
    ids = [*range(-500, 500), None, 65_535, 65_536, -(2**63), 2**63 - 1]
    rows = [
        {"zpid": zpid, "as_of_date": day(0), "listing_date": day(-1)}
        for zpid in ids * 2
    ]
    rows.append({"price": 5.0, "as_of_date": day(1), "listing_date": day(1)})
    totals = compute_daily_totals(
        make_input_df(spark, "staged_listings", rows).coalesce(4)
    )
    assert 0 < sum_shuffle_metric(totals, "shuffleRecordsWritten") < 50
    assert_same_rows(
        totals, [(day(0), 2010, 1004, None, day(-1)), (day(1), 1, 0, 5.0, day(1))]
    )


@pytest.mark.parametrize("homes, crowded", [(60, False), (800, True)])
def test_rebuild_shuffles_sketches_only_for_oversized_markets(
    spark, lake, small_tasks, shuffles_of, homes, crowded
):
    markets = [{}, {"city": "Ash"}, {}, {"city": "Ash", "zipcode": "1"}]
    rows = [
        listing(
            zpid, offset, age=zpid % 35, price=zpid * (offset + 1), **markets[zpid % 4]
        )
        for offset in (0, 7)
        for zpid in range(homes)
    ]
    _, shuffles = shuffles_of(lambda: rebuild_history(lake, make_raw_df(spark, *rows)))
    assert (
        any("zip_code#" in columns and "buf#" in columns for columns in shuffles)
        == crowded
    )
    assert_same_rows(lake.curated.read(), market_metrics(lake.staged.read()))


@pytest.fixture
def large_session_splits(configure, monkeypatch):
    """Configure the session to read all files in one task, while a small split fits only one file."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    monkeypatch.setattr("hearthlake.session.SMALL_SPLIT_BYTES", 1 << 20, raising=False)


def test_large_page_batch_is_parsed_in_small_splits(
    spark, lake, large_session_splits, tmp_path
):
    for page in (1, 2, 3):
        response = make_response_body({"zpid": page, "daysOnZillow": 0}, total_pages=3)
        write_landing_file(tmp_path, "search_pages", [fetch(response, page)])
    refresh_from_stream(lake, read_pages_stream(spark, tmp_path))
    assert (
        max_rows_per_task(spark.read.parquet(lake.location("streaming_refresh/pages")))
        == 1
    )
    assert_same_rows(lake.curated.read().select("total_listings"), [(3,)])
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"

"""Curated layer job: aggregate the daily panel into market metrics by day, city and ZIP code."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, when

from hearthlake.operators.days import distinct_days, split_into_commit_batches
from hearthlake.operators.joins import null_safe_join
from hearthlake.operators.metrics import MARKET_KEYS, market_metrics
from hearthlake.plans.staged import DAYS_PER_COMMIT
from hearthlake.quality.partitions import parse_listing_partitions
from hearthlake.schemas import DAY
from hearthlake.session import materialize, create_local_dataframe
from hearthlake.sources.day_table import DayTable
from hearthlake.sources.lake import Lake


def build_curated(
    lake: Lake, catalog_partitions: DataFrame | None = None
) -> list[date]:
    """Curate the lake's pending staged days and return the days written."""
    with lake.curated.lock():
        pending_days = set(lake.staged.days()) - set(lake.curated.days())
        return curate(
            lake.staged.read(pending_days),
            lake.curated,
            pending_days,
            catalog_partitions,
        )


def curate(
    panel: DataFrame,
    target: DayTable,
    days: Iterable[date] | None = None,
    catalog_partitions: DataFrame | None = None,
) -> list[date]:
    """Write metrics for `days` (default: all panel days), skipping those already curated.

    A day is already curated if it exists in the target or is listed for the curated layer in
    `catalog_partitions`, an export of catalog entries. These days are never overwritten.
    """
    pending_days = set(distinct_days(panel) if days is None else days)
    if catalog_partitions is not None:
        registered_partitions = parse_listing_partitions(catalog_partitions).filter(
            "layer = 'curated'"
        )
        pending_days -= set(distinct_days(registered_partitions))
    return target.add_days(market_metrics(panel), pending_days)


def repair_curated(lake: Lake, panel: DataFrame | None = None) -> DataFrame:
    """Reconcile curated partitions with the row counts in `panel` (default: the staged table).

    A day is `added` if only the panel has it, `removed` if only the curated table has it,
    `replaced` if any market's count differs, and otherwise `kept` with its files untouched.

    Returns one row per market present before or after the repair, with its day's `outcome`,
    `listings_before` and the current metrics.
    """
    with lake.staged.lock(), lake.curated.lock():
        panel = lake.staged.read() if panel is None else panel
        staged_count = col("staged_rows")
        curated_count = col("listings_before")
        counts = materialize(
            panel.selectExpr(*MARKET_KEYS, "1L AS staged_rows", "0L AS listings_before")
            .union(
                lake.curated.read().selectExpr(
                    *MARKET_KEYS, "0L", "coalesce(total_listings, 0)"
                )
            )
            .groupBy(*MARKET_KEYS)
            .agg(
                F.sum(staged_count).alias("staged_rows"),
                F.sum(curated_count).alias("listings_before"),
            )
        )
        outcome_expr = (
            when(F.sum(staged_count) == 0, "removed")
            .when(F.sum(curated_count) == 0, "added")
            .when(bool_or(staged_count != curated_count), "replaced")
            .otherwise("kept")
        )
        outcomes = counts.groupBy(DAY).agg(outcome_expr).collect()
        days_to_write = [
            day for day, outcome in outcomes if outcome in ("added", "replaced")
        ]
        for batch in split_into_commit_batches(days_to_write, DAYS_PER_COMMIT):
            lake.curated.replace_days(market_metrics(panel), batch)
        lake.curated.withdraw_days(
            day for day, outcome in outcomes if outcome == "removed"
        )
        repaired_df = lake.curated.read()

    outcomes_df = broadcast(
        create_local_dataframe(lake.spark, outcomes, f"{DAY} date, outcome string")
    )
    markets = counts.join(outcomes_df, DAY).select(
        *MARKET_KEYS, "outcome", curated_count
    )
    return null_safe_join(markets, repaired_df, MARKET_KEYS, "left").fillna(
        {"total_listings": 0}
    )

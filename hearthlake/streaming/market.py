"""Streaming jobs that compute rolling market metrics and listing sessions from incoming captures."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    inline,
    lit,
    sort_array,
)

from hearthlake.functions.dates import split_day_runs
from hearthlake.functions.measures import has_id
from hearthlake.schemas import DAY
from hearthlake.session import create_local_dataframe
from hearthlake.sources.versioned_table import VersionedTable
from hearthlake.streaming.feeds import process_available_batches

PERIOD_WEEKS = 4
MAX_ABSENCE_DAYS = 14

_OBSERVATIONS_SCHEMA = "as_of_date date, zipcode string, zpid bigint, price double"
_PERIOD_METRICS_SCHEMA = """period_start date, zipcode string, observations bigint, listings bigint,
    lowest_price double, highest_price double, mean_price double"""
_SESSIONS_SCHEMA = """zpid bigint, first_seen date, last_seen date, sightings bigint, is_closed boolean,
    days array<date>"""


def track_rolling_market(raw: DataFrame, location: str) -> DataFrame:
    """Update and return metrics per ZIP code over four-week sliding windows starting each Monday.

    Only the four windows containing a capture are recomputed, even if it arrives late.
    """
    spark = raw.sparkSession
    observations = VersionedTable(
        spark, f"{location}/observations", _OBSERVATIONS_SCHEMA, DAY
    )
    metrics = VersionedTable(
        spark, f"{location}/figures", _PERIOD_METRICS_SCHEMA, "period_start"
    )

    def process_batch(batch_df: DataFrame, days: list[date]) -> None:
        observations.add_distinct(batch_df, days)
        affected_periods = {start for day in days for start in _period_starts(day)}
        day_period_pairs = [
            (day, start)
            for day in observations.partitions()
            for start in affected_periods.intersection(_period_starts(day))
        ]
        periods_df = create_local_dataframe(
            spark, day_period_pairs, f"{DAY} date, period_start date"
        )
        metrics_df = (
            observations.read(day for day, _ in day_period_pairs)
            .join(broadcast(periods_df), DAY)
            .groupBy("period_start", "zipcode")
            .agg(
                count("*").alias("observations"),
                count_distinct("zpid").alias("listings"),
                F.min("price").alias("lowest_price"),
                F.max("price").alias("highest_price"),
                avg("price").alias("mean_price"),
            )
        )
        metrics.replace(metrics_df, affected_periods)

    process_available_batches(
        raw.filter(has_id()).select(*observations.schema.names), location, process_batch
    )
    return metrics.read()


def _period_starts(day: date) -> list[date]:
    return [
        day - timedelta(days=day.weekday(), weeks=offset)
        for offset in range(PERIOD_WEEKS)
    ]


def track_stays(raw: DataFrame, location: str) -> DataFrame:
    """Update and return each listing's sessions (continuous periods on the market).

    A gap of more than 14 days closes a session. Sessions store their observation dates, so a late
    capture can extend one or merge two. Sessions that ended well before a batch are not read.
    """
    sessions = VersionedTable(
        raw.sparkSession, f"{location}/stays", _SESSIONS_SCHEMA, "last_seen"
    )

    def process_batch(batch_df: DataFrame, days: list[date]) -> None:
        previous_latest = sessions.latest_capture() or days[0]
        latest_capture = max(previous_latest, days[-1])
        cutoff_date = min(previous_latest, days[0]) - timedelta(MAX_ABSENCE_DAYS)
        affected_days = {
            *days,
            *(day for day in sessions.partitions() if day >= cutoff_date),
        }
        existing_df = sessions.read(affected_days).select(
            "zpid", explode("days").alias(DAY)
        )
        observations_df = existing_df.unionByName(batch_df.filter(has_id()))
        sessions.replace(
            _sessionize_sightings(observations_df, latest_capture),
            affected_days,
            latest_capture,
        )

    process_available_batches(raw.select("zpid", DAY), location, process_batch)
    return sessions.read().drop("days")


def _sessionize_sightings(
    observations_df: DataFrame, latest_capture: date
) -> DataFrame:
    sessions = inline(split_day_runs(col("days"), MAX_ABSENCE_DAYS))
    session_days = F.filter(
        "days", lambda day: day.between(col("first_seen"), col("last_seen"))
    )
    return (
        observations_df.groupBy("zpid")
        .agg(sort_array(collect_set(DAY)).alias("days"))
        .select("zpid", "days", sessions.alias("first_seen", "last_seen", "sightings"))
        .withColumn(
            "is_closed", datediff(lit(latest_capture), "last_seen") > MAX_ABSENCE_DAYS
        )
        .withColumn("days", session_days)
    )

"""Open house schedules and peak concurrency, from showing arrays repeated across captures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, struct, timestamp_millis, when

from hearthlake.functions.dates import plausible_millis, utc_day
from hearthlake.functions.measures import has_id
from hearthlake.schemas import DAY, SHOWINGS


def _explode_showings(raw: DataFrame) -> DataFrame:
    """Explode showings to one row per entry with a plausible start, in epoch milliseconds."""
    return (
        raw.filter(has_id())
        .select("zpid", "city", DAY, inline(SHOWINGS))
        .withColumn("starts", plausible_millis(col("open_house_start")))
        .withColumn("ends", plausible_millis(col("open_house_end")))
        .filter("starts IS NOT NULL")
    )


def build_schedule(raw: DataFrame) -> DataFrame:
    """Deduplicate showings by listing and start time, keeping the latest valid end time, if any."""
    latest_valid_end = F.max(when(col("ends") > col("starts"), col("ends")))
    return (
        _explode_showings(raw)
        .groupBy("zpid", "starts")
        .agg(
            latest_valid_end.alias("ends"),
            F.min(DAY).alias("first_seen"),
            F.max(DAY).alias("last_seen"),
        )
        .select(
            "zpid",
            timestamp_millis("starts").alias("starts_at"),
            timestamp_millis("ends").alias("ends_at"),
            ((col("ends") - col("starts")) / 60_000).alias("duration_minutes"),
            "first_seen",
            "last_seen",
        )
    )


def compute_daily_peaks(raw: DataFrame) -> DataFrame:
    """Count showing starts per city and UTC day, and find the start time with peak concurrency.

    Runs a sweep line over each day's start and end events, then adds the showings carried over
    from earlier days, so no task has to sort a city's full history.
    """
    city_day_keys = ["city", "showing_day"]
    events = (
        _explode_showings(raw)
        .filter("ends > starts")
        .select("city", "zpid", "starts", "ends")
        .distinct()
        .selectExpr("city", "stack(2, starts, 1, ends, -1) AS (instant, step)")
        .groupBy("city", "instant")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("showings"))
        .withColumn("showing_day", utc_day(col("instant")))
        .withColumn(
            "running",
            F.sum("step").over(Window.partitionBy(*city_day_keys).orderBy("instant")),
        )
    )
    peak_sort_key = struct("running", -col("instant"), "instant")
    daily_stats = events.groupBy(*city_day_keys).agg(
        F.sum("showings").alias("showings"),
        F.sum("step").alias("step"),
        F.max(when(col("showings") > 0, peak_sort_key)).alias("peak"),
    )
    active_at_day_end = F.sum("step").over(
        Window.partitionBy("city").orderBy("showing_day")
    )
    return daily_stats.select(
        *city_day_keys,
        "showings",
        (active_at_day_end - col("step") + col("peak.running")).alias("peak_showings"),
        timestamp_millis("peak.instant").alias("peak_at"),
    ).filter("showings > 0")

"""Four-week market outlook: exit probability per listing and inventory per ZIP code.

Fitting, publishing and tracking are separate jobs. Models and predictions are partitioned by
their as-of capture date, so an outlook can later be evaluated against actuals.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    lit,
    posexplode,
    when,
)

from hearthlake.functions.dates import on_days
from hearthlake.functions.measures import has_id
from hearthlake.models import forecast
from hearthlake.models.features import OFFER_COLUMNS, offer_features
from hearthlake.models.fitting import LinearModel, fit_chance
from hearthlake.operators.days import distinct_days
from hearthlake.operators.joins import null_safe_join
from hearthlake.operators.ranking import max_row_per_key
from hearthlake.schemas import (
    BIGINT,
    DATE,
    DAY,
    DOUBLE,
    STRING,
    record_fields,
    build_schema,
)
from hearthlake.session import intermediate, materialize, create_local_dataframe
from hearthlake.sources.day_table import DayTable
from hearthlake.sources.lake import Lake
from hearthlake.sources.pages import parse_pages, unpack_records

WEEKS = (1, 2, 3, 4)
# A capture up to this many days early or late still counts for its target week.
_TOLERANCE_DAYS = 3
_MODEL_SCHEMA = f"{DAY} date, model string, intercept double, weights array<double>"
_OUTLOOK_SCHEMA = build_schema(
    grain=STRING,
    outlook_date=DATE,
    zpid=BIGINT,
    zipcode=STRING,
    exit_probability=DOUBLE,
    forecast_listings=DOUBLE,
    as_of_date=DATE,
)


def outlook_table(lake: Lake) -> DayTable:
    """Return the `curated.market_outlook` table, partitioned by as-of capture date."""
    return lake.table("curated", "market_outlook", _OUTLOOK_SCHEMA)


def fit_outlook(lake: Lake, raw: DataFrame) -> list[date]:
    """Fit the supply and per-week exit models, and write them to the latest capture's partition."""
    if not (captures := distinct_days(raw)):
        return []
    signals = forecast.supply_signals(raw, captures, len(WEEKS))
    with intermediate(forecast.explode_forecast_steps(signals)) as steps:
        models = {"supply": forecast.fit_supply_model(steps, len(WEEKS))}
    with intermediate(_exit_examples(raw, captures), "week") as examples:
        for week in WEEKS:
            train_df = examples.filter(col("week") == week)
            models[f"exit {week}"] = fit_chance(
                train_df, col("is_gone"), offer_features()
            )
    rows = [
        (captures[-1], name, model.intercept, list(model.weights))
        for name, model in models.items()
    ]
    return _model_table(lake).replace_days(
        create_local_dataframe(lake.spark, rows, _MODEL_SCHEMA), captures[-1:]
    )


def publish_outlook(lake: Lake, raw: DataFrame) -> list[date]:
    """Score the latest capture with the latest models as of that date, and write the predictions.

    Each listing in the capture gets the probability of being absent 1 to 4 weeks later (grain
    `listing`), and each ZIP code gets a forecast listing count (grain `zip`).
    """
    if not (captures := distinct_days(raw)):
        return []
    model_table = _model_table(lake)
    if not (model_dates := [day for day in model_table.days() if day <= captures[-1]]):
        raise LookupError(f"no outlook models were fitted by {captures[-1]}")
    model_rows = model_table.read(model_dates[-1:]).collect()
    models = {row.model: LinearModel(row.intercept, row.weights) for row in model_rows}

    def build_key_columns(grain: str) -> tuple[Column, Column, Column]:
        origin = lit(captures[-1])
        outlook_date = date_add(origin, 7 * (col("step") + 1))
        return (
            lit(grain).alias("grain"),
            outlook_date.alias("outlook_date"),
            origin.alias(DAY),
        )

    features = offer_features()
    probabilities = array(*(models[f"exit {week}"].chance(features) for week in WEEKS))
    listing_outlook = (
        _deduplicate_daily_listings(raw.filter(on_days(captures[-1:])))
        .select("zpid", posexplode(probabilities).alias("step", "exit_probability"))
        .select(*build_key_columns("listing"), "zpid", "exit_probability")
    )
    recent_captures = captures[-forecast.BASELINE_CAPTURES :]
    supply = forecast.forecast_supply(models["supply"], len(WEEKS))
    zip_outlook = (
        forecast.supply_signals(
            raw.filter(on_days(recent_captures)), recent_captures, len(WEEKS)
        )
        .filter(col("origin") == captures[-1])
        .join(
            raw.filter(on_days(captures[-1:])).select("zipcode").distinct(), "zipcode"
        )
        .withColumn("step", explode(lit(list(range(len(WEEKS))))))
        .select(*build_key_columns("zip"), "zipcode", supply.alias("forecast_listings"))
    )
    outlook = listing_outlook.unionByName(zip_outlook, allowMissingColumns=True).select(
        *_OUTLOOK_SCHEMA.names
    )
    return outlook_table(lake).replace_days(outlook, captures[-1:])


def track_outlook(outlook: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Join one outlook to the actuals from landed pages: `is_gone` and `actual_listings`.

    All valid fetches are included. Both columns are null for dates without records, or if `pages`
    is None.
    """
    if pages is None:
        actuals = create_local_dataframe(
            outlook.sparkSession, [], f"zpid bigint, zipcode string, {DAY} date"
        )
    else:
        fields = record_fields("zpid", "zipcode")
        outlook_pages = pages.filter(on_days(distinct_days(outlook, "outlook_date")))
        actuals = materialize(
            unpack_records(parse_pages(outlook_pages, fields), fields).distinct()
        )
    was_captured = col("outlook_date").isin(distinct_days(actuals))

    def join_actual_counts(grain: str, key: str) -> DataFrame:
        counts = actuals.groupBy(col(DAY).alias("outlook_date"), key).agg(
            count("zpid").alias("n")
        )
        predictions = outlook.filter(col("grain") == grain)
        joined = null_safe_join(predictions, counts, ["outlook_date", key], "left")
        return joined.withColumn("n", when(was_captured, coalesce("n", lit(0))))

    listing_outlook = join_actual_counts("listing", "zpid").withColumn(
        "is_gone", col("n") == 0
    )
    zip_outlook = join_actual_counts("zip", "zipcode").withColumn(
        "actual_listings", col("n")
    )
    return listing_outlook.unionByName(zip_outlook, allowMissingColumns=True).select(
        *("grain", "outlook_date", "zpid", "zipcode"),
        *("exit_probability", "is_gone", "forecast_listings", "actual_listings"),
    )


def _model_table(lake: Lake) -> DayTable:
    return lake.table("curated", "outlook_models")


def _deduplicate_daily_listings(raw: DataFrame) -> DataFrame:
    return max_row_per_key(raw.filter(has_id()), ["zpid", DAY], OFFER_COLUMNS)


def _exit_examples(raw: DataFrame, captures: Sequence[date]) -> DataFrame:
    """Label each observation with `is_gone`, once per `week` that has a follow-up capture."""
    follow_ups = []
    for day in captures:
        for week in WEEKS:
            gap_days, nearest = min(
                (abs((capture - day).days - 7 * week), capture) for capture in captures
            )
            if gap_days <= _TOLERANCE_DAYS:
                follow_ups.append((day, week, nearest))
    calendar = create_local_dataframe(
        raw.sparkSession, follow_ups, f"{DAY} date, week int, later date"
    )
    return (
        _deduplicate_daily_listings(raw)
        .withColumn("seen_on", collect_list(DAY).over(Window.partitionBy("zpid")))
        .join(broadcast(calendar), DAY)
        .selectExpr(
            "week", *OFFER_COLUMNS, "NOT array_contains(seen_on, later) AS is_gone"
        )
    )

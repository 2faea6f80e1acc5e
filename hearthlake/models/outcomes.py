"""Price cut and market exit probabilities, predicted from point-in-time listing features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from hearthlake.functions.dates import on_days
from hearthlake.functions.measures import has_id, has_real_price
from hearthlake.models.features import OFFER_COLUMNS, offer_features
from hearthlake.models.fitting import estimate_probability, is_held_out
from hearthlake.operators.days import compare_captures, distinct_days, latest_day
from hearthlake.operators.ranking import max_row_per_key
from hearthlake.schemas import DAY
from hearthlake.session import materialize

MIN_CUT_PERCENT = 1


def predict_price_cuts(raw: DataFrame, horizon_days: int = 56) -> DataFrame:
    """Predict each held-out listing's probability of a price cut within `horizon_days`.

    The horizon starts at the first observation and must be fully covered by the data. `was_cut`
    is the actual outcome. The model is trained on the first observations of all other listings.
    """
    priced = raw.filter(has_id() & has_real_price())
    min_price_rows = max_row_per_key(
        priced, ["zpid", DAY], [-col("price"), *OFFER_COLUMNS]
    )
    listing_window = Window.partitionBy("zpid").orderBy(unix_date(DAY))
    min_future_price = F.min("price").over(listing_window.rangeBetween(1, horizon_days))
    was_cut = 100 * min_future_price <= (100 - MIN_CUT_PERCENT) * col("price")
    first_observations = min_price_rows.select(
        "zpid",
        DAY,
        *OFFER_COLUMNS,
        coalesce(was_cut, lit(False)).alias("was_cut"),
        row_number().over(listing_window).alias("sighting"),
    ).filter((col("sighting") == 1) & (datediff(latest_day(raw), DAY) >= horizon_days))
    label = when(~is_held_out(), col("was_cut"))
    return (
        estimate_probability(materialize(first_observations), label, offer_features())
        .filter(is_held_out())
        .selectExpr(
            "zpid",
            f"{DAY} AS first_seen",
            "price AS first_price",
            "was_cut",
            "chance AS cut_probability",
        )
    )


def exit_chances(raw: DataFrame, held_out_captures: int = 4) -> DataFrame:
    """Predict each listing's probability of being absent from the next capture.

    The `held_out_captures` captures before the last are scored by a model trained on all earlier
    captures. `is_gone` is the actual outcome.
    """
    captures = distinct_days(raw)
    examples = (
        compare_captures(
            raw.filter(has_id()), captures, ["zpid"], struct(*OFFER_COLUMNS)
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            "zpid", f"previous_capture AS {DAY}", "before.*", "after IS NULL AS is_gone"
        )
    )
    held_out = on_days(captures[-held_out_captures - 1 : -1])
    label = when(~held_out, col("is_gone"))
    return (
        estimate_probability(materialize(examples), label, offer_features())
        .filter(held_out)
        .selectExpr("zpid", DAY, "is_gone", "chance AS exit_probability")
    )

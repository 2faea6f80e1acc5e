"""Price history reconstructed from each record's last-price-change fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    regexp_extract,
    translate,
    try_divide,
    unix_date,
    when,
)

from hearthlake.functions.dates import plausible_millis, utc_day, utc_day_end
from hearthlake.functions.measures import has_id
from hearthlake.operators.medians import exact_medians
from hearthlake.operators.ranking import max_row_per_key
from hearthlake.schemas import DAY


def price_change_events(raw: DataFrame) -> DataFrame:
    """Return one row per listing and price change date, from the earliest capture reporting it.

    `advertised_cut` is parsed from the display text, e.g. 1500 from `$1,500 (May 27)`.
    """
    changes = (
        raw.filter(has_id() & (col("pricechange") != 0))
        .withColumn("changed_on", utc_day(plausible_millis(col("datepricechanged"))))
        .filter("changed_on IS NOT NULL")
    )
    earliest_capture_first = [
        -unix_date(DAY),
        "price",
        "pricechange",
        "pricereduction",
        DAY,
    ]
    old_price = col("price") - col("pricechange")
    amount = regexp_extract("pricereduction", r"\A\$([0-9][0-9,]*)", 1)
    return max_row_per_key(
        changes, ["zpid", "changed_on"], earliest_capture_first
    ).select(
        "zpid",
        "changed_on",
        col(DAY).alias("first_reported"),
        old_price.alias("old_price"),
        col("price").alias("new_price"),
        col("pricechange").alias("price_change"),
        try_divide("pricechange", old_price).alias("change_ratio"),
        translate(amount, ",", "").try_cast("double").alias("advertised_cut"),
    )


def corrected_history(panel: DataFrame) -> DataFrame:
    """Compute daily median prices per ZIP code, as stored and with later price changes reversed.

    The panel backfills the captured price to earlier dates, including those before it took effect.
    """
    old_price = col("price") - col("price_change")
    corrected_price = when(col("date_price_changed") >= utc_day_end(DAY), old_price)
    return exact_medians(
        panel,
        [DAY, "zip_code"],
        {
            "median_reported_price": col("price"),
            "median_corrected_price": coalesce(corrected_price, "price"),
        },
        count("*").alias("total_listings"),
        count(corrected_price).alias("corrected_rows"),
    )

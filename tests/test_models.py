"""Tests for model holdout accuracy, data leakage and predictions on edge-case rows."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from hearthlake.models import estimates, forecast, outcomes, queries
from hearthlake.models.fitting import is_held_out
from hearthlake.sources.inputs import read_input
from tests.builders import day
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb,
)
from tests.odd_tables import CAPTURE_DAY_OFFSETS

PRICED_LISTINGS = "(FROM raw_listings WHERE zpid IS NOT NULL AND price >= 1000)"
LATEST_PRICES = f"""(
    SELECT zpid, price FROM {PRICED_LISTINGS}
    QUALIFY row_number() OVER (PARTITION BY zpid ORDER BY as_of_date DESC, price DESC) = 1
)"""
LATEST_AREAS = """(
    SELECT zpid, if(livingarea > 0, livingarea, NULL) AS known_area
    FROM raw_listings WHERE zpid IS NOT NULL
    QUALIFY hometype IS DISTINCT FROM 'LOT' AND row_number() OVER (
        PARTITION BY zpid ORDER BY as_of_date DESC, livingarea DESC, hometype DESC
    ) = 1
)"""
CALENDAR = """(
    SELECT as_of_date, lead(as_of_date) OVER (ORDER BY as_of_date) AS next_capture,
        row_number() OVER (ORDER BY as_of_date DESC) AS from_last
    FROM (SELECT DISTINCT as_of_date FROM raw_listings)
)"""
# Query name -> (prediction column, its upper bound, reference SQL for all other columns).
FACTS = {
    "price_model": (
        "predicted_price",
        1e12,
        f"FROM {LATEST_PRICES} WHERE zpid % 5 = 0",
    ),
    "impute_living_area": (
        "predicted_area",
        1e6,
        f"FROM {LATEST_AREAS} WHERE zpid % 5 = 0 OR known_area IS NULL",
    ),
    "price_cut_model": (
        "cut_probability",
        1,
        f"""SELECT zpid, as_of_date AS first_seen, price AS first_price, EXISTS (
            FROM {PRICED_LISTINGS} AS later WHERE later.zpid = r.zpid
                AND later.as_of_date - r.as_of_date BETWEEN 1 AND 56
                AND 100 * later.price <= 99 * r.price
        ) AS was_cut
        FROM {PRICED_LISTINGS} AS r
        QUALIFY row_number() OVER (PARTITION BY zpid ORDER BY as_of_date, price) = 1
            AND zpid % 5 = 0 AND as_of_date + 56 <= (SELECT max(as_of_date) FROM raw_listings)""",
    ),
    "market_exit_model": (
        "exit_probability",
        1,
        f"""SELECT DISTINCT zpid, as_of_date, NOT EXISTS (
            FROM raw_listings AS later WHERE later.zpid = r.zpid AND later.as_of_date = next_capture
        ) AS is_gone
        FROM raw_listings AS r JOIN {CALENDAR} USING (as_of_date)
        WHERE zpid IS NOT NULL AND from_last BETWEEN 2 AND 5""",
    ),
    "home_segments": (
        "segment",
        7,
        f"""SELECT zpid, price, livingarea, bedrooms, bathrooms FROM {PRICED_LISTINGS}
        WHERE livingarea > 0 AND bedrooms + bathrooms IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY zpid ORDER BY (as_of_date, price, livingarea, bedrooms, bathrooms) DESC
        ) = 1""",
    ),
    "inventory_forecast": (
        "forecast_listings",
        1e6,
        f"""WITH seen AS (FROM raw_listings JOIN {CALENDAR} USING (as_of_date))
        SELECT zipcode, c.as_of_date,
            count(DISTINCT zpid) FILTER (seen.from_last = c.from_last) AS actual_listings,
            count(DISTINCT zpid) FILTER (seen.from_last = 5) AS last_known_listings
        FROM seen, {CALENDAR} AS c
        WHERE c.from_last <= 4 AND zipcode IS NOT NULL
        GROUP BY ALL HAVING count(zpid) FILTER (seen.from_last > 4) > 0""",
    ),
}


@pytest.mark.parametrize("name", FACTS)
def test_edge_case_rows_get_predictions_within_bounds(spark, odd_dir, name):
    column, upper_bound, reference_sql = FACTS[name]
    result_df = getattr(queries, name)(spark, odd_dir)
    assert_matches_sql(result_df.drop(column), reference_sql, odd_dir)
    assert all(
        0 <= value <= upper_bound
        for (value,) in collect_sorted_rows(result_df.select(column))
    )


@pytest.mark.parametrize(
    ("query", "known", "share_of_baseline"),
    [
        (queries.price_model, LATEST_PRICES, 0.7),
        (queries.impute_living_area, LATEST_AREAS, 0.6),
    ],
    ids=["price", "area"],
)
def test_estimates_outperform_training_median_baseline(
    spark, sample_dir, query, known, share_of_baseline
):
    _, actual, predicted = query(spark, sample_dir).toPandas().dropna().to_numpy().T
    train_labels = (
        run_duckdb(f"FROM {known} WHERE zpid % 5 <> 0", sample_dir)
        .to_pandas()
        .iloc[:, 1]
    )
    baseline_error = np.median(abs(train_labels.median() / actual - 1))
    assert np.median(abs(predicted / actual - 1)) <= share_of_baseline * baseline_error


@pytest.mark.parametrize(
    ("query", "least_auc", "most_bias"),
    [(queries.price_cut_model, 0.62, 0.1), (queries.market_exit_model, 0.66, 0.05)],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, sample_dir, query, least_auc, most_bias
):
    result_pdf = query(spark, sample_dir).toPandas()
    labels = result_pdf.iloc[:, -2].to_numpy()
    probabilities = result_pdf.iloc[:, -1].to_numpy()
    assert (
        np.greater.outer(probabilities[labels], probabilities[~labels]).mean()
        >= least_auc
    )
    assert abs(probabilities.mean() - labels.mean()) <= most_bias


def test_segments_are_compact_and_ordered_by_price(spark, sample_dir):
    pdf = queries.home_segments(spark, sample_dir).toPandas()
    features = np.c_[
        np.log(pdf.price), np.log(pdf.livingarea), pdf.bedrooms, pdf.bathrooms
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.93
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.3 * (features**2).sum()
    )
    assert (
        centroids[0, 0] == centroids[:, 0].min()
        and centroids[7, 0] == centroids[:, 0].max()
    )


def test_forecast_error_is_within_tolerance_of_naive_baseline(spark, sample_dir):
    pdf = queries.inventory_forecast(spark, sample_dir).toPandas()
    naive_error = abs(pdf.last_known_listings - pdf.actual_listings).sum()
    assert abs(pdf.forecast_listings - pdf.actual_listings).sum() <= 1.15 * naive_error


def triple_where(column, condition):
    return {column: when(condition, 3 * col(column)).otherwise(col(column))}


def test_holdout_labels_do_not_leak_into_estimates(spark, odd_dir):
    raw_df = read_input(spark, odd_dir, "raw_listings").where("price >= 1000")
    for model, column in [
        (estimates.fair_prices, "price"),
        (estimates.living_areas, "livingarea"),
    ]:
        perturbed_df = raw_df.withColumns(triple_where(column, is_held_out()))
        assert_same_rows(
            *(model(df).drop("price", "known_area") for df in (raw_df, perturbed_df))
        )


def test_holdout_outcomes_do_not_leak_into_predictions(spark, odd_dir):
    raw_df = read_input(spark, odd_dir, "raw_listings").where("price >= 1000")
    in_last_capture = col("as_of_date") == day(CAPTURE_DAY_OFFSETS[-1])
    rekeyed_df = raw_df.withColumns(triple_where("zpid", in_last_capture)).where(
        "zpid < 400"
    )
    for model in (outcomes.exit_chances, forecast.inventory_forecast):
        results = (
            model(df).drop("is_gone", "actual_listings") for df in (raw_df, rekeyed_df)
        )
        assert_same_rows(*results)

    repriced_df = raw_df.withColumns(
        triple_where("price", is_held_out() & in_last_capture)
    )
    results = (
        outcomes.predict_price_cuts(df).drop("was_cut") for df in (raw_df, repriced_df)
    )
    assert_same_rows(*results)

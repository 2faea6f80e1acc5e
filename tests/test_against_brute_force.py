"""Test queries that have no reference SQL against brute-force calculations on the same rows."""

import math
from itertools import combinations
from statistics import fmean, median_low

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, floor, lit

from hearthlake.market.indexes import mix_adjusted_index
from hearthlake.market.queries import mix_adjusted_price_index, smooth_zip_prices
from hearthlake.matching.queries import similar_homes
from hearthlake.sketches import queries as sketches
from hearthlake.sketches import rollups, turnover
from tests.builders import day, listing, make_raw_df, get_file_mtimes
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb,
)

VALID_PRICE_AND_AREA_FILTER = "zpid IS NOT NULL AND price >= 1000 AND livingarea > 0"
BY_GRAIN_SQL = """
    SELECT ['city_month', 'month', NULL, 'all'][grouping(month_start, city) + 1] AS grain,
        month_start, city, {figures}
    FROM (SELECT *, date_trunc('month', as_of_date)::DATE AS month_start FROM staged_listings)
    WHERE {condition}
    GROUP BY ROLLUP (month_start, city)
"""


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_mix_adjusted_index_matches_least_squares_fit(spark, data_dir):
    observations = run_duckdb(
        f"""SELECT DISTINCT as_of_date, zpid, zipcode || '|' || hometype AS segment,
            price, livingarea
        FROM raw_listings WHERE {VALID_PRICE_AND_AREA_FILTER} AND segment IS NOT NULL""",
        data_dir,
    ).to_pandas()
    capture_dummies = pd.get_dummies(observations.as_of_date)
    design_matrix = np.hstack(
        [capture_dummies, pd.get_dummies(observations.segment)]
    ).astype(float)
    effects = np.linalg.lstsq(
        design_matrix, np.log(observations.price / observations.livingarea)
    )[0]
    expected = [
        (capture_date, int(count), 100 * math.exp(effect - effects[0]))
        for (capture_date, count), effect in zip(capture_dummies.sum().items(), effects)
    ]
    assert_same_rows(mix_adjusted_price_index(spark, data_dir), expected)


def test_index_is_null_unless_segments_link_capture_to_base_period(spark):
    observations = [
        (0, "A", 1e5),
        (7, "B", 6e5),
        (14, "A", 2e5),
        (14, "B", 4e5),
        (21, "C", 1e5),
    ]
    rows = [
        listing(
            1,
            capture_day,
            zipcode=zipcode,
            hometype="CONDO",
            price=price,
            livingarea=1000,
        )
        for capture_day, zipcode, price in observations
    ]
    assert_same_rows(
        mix_adjusted_index(make_raw_df(spark, *rows)),
        [
            (day(0), 1, 100.0),
            (day(7), 1, 300.0),
            (day(14), 2, 200.0),
            (day(21), 1, None),
        ],
    )


def test_smoothed_prices_match_twenty_jacobi_iterations(spark, data_dir):
    centroids = collect_sorted_rows(
        run_duckdb("SELECT zip_code, latitude, longitude FROM zip_areas", data_dir)
    )
    listings_sql = f"SELECT DISTINCT zpid, zipcode, price, livingarea FROM raw_listings WHERE {VALID_PRICE_AND_AREA_FILTER}"
    unit_prices = {code: [] for code, _, _ in centroids}
    for _, code, price, area in collect_sorted_rows(run_duckdb(listings_sql, data_dir)):
        unit_prices.get(code, []).append(price / area)
    neighbours = {code: [] for code in unit_prices}
    for left, right in combinations(
        [centroid for centroid in centroids if None not in centroid], 2
    ):
        if abs(left[1] - right[1]) <= 0.2 and abs(left[2] - right[2]) <= 0.2:
            neighbours[left[0]].append(right[0])
            neighbours[right[0]].append(left[0])

    zip_medians = {
        code: median_low(prices) if prices else None
        for code, prices in unit_prices.items()
    }
    global_median = median_low(
        unit_price for prices in unit_prices.values() for unit_price in prices
    )
    smoothed = dict.fromkeys(unit_prices, global_median)
    for _ in range(20):
        neighbour_means = {
            code: fmean(
                [smoothed[neighbour] for neighbour in neighbours[code]]
                or [global_median]
            )
            for code in unit_prices
        }
        smoothed = {
            code: (len(prices) * (zip_medians[code] or 0) + 10 * neighbour_means[code])
            / (len(prices) + 10)
            for code, prices in unit_prices.items()
        }
    expected = [
        (code, len(unit_prices[code]), zip_medians[code], smoothed[code])
        for code in unit_prices
    ]
    assert_same_rows(smooth_zip_prices(spark, data_dir), expected)


def test_similar_homes_match_exact_nearest_neighbours(spark, data_dir):
    homes = collect_sorted_rows(
        run_duckdb(
            f"""SELECT zpid, state, [ln(price), ln(livingarea), bedrooms / 4, bathrooms / 4]
            FROM raw_listings
            WHERE {VALID_PRICE_AND_AREA_FILTER} AND state IS NOT NULL AND bedrooms + bathrooms IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY zpid
                ORDER BY (as_of_date, price, livingarea, bedrooms, bathrooms, state) DESC
            ) = 1""",
            data_dir,
        )
    )
    distances = {
        zpid: {
            other_zpid: math.dist(features, other_features)
            for other_zpid, other_state, other_features in homes
            if other_state == state
        }
        for zpid, state, features in homes
    }
    expected = [
        (zpid, rank, distance)
        for zpid, candidate_distances in distances.items()
        for rank, distance in enumerate(sorted(candidate_distances.values())[1:6], 1)
    ]
    actual = collect_sorted_rows(similar_homes(spark, data_dir))
    assert_same_rows(
        [(zpid, rank, distance) for zpid, rank, _, distance in actual], expected
    )
    assert all(
        distance == pytest.approx(distances[zpid][other_zpid])
        for zpid, _, other_zpid, distance in actual
    )
    assert len(
        {(zpid, other_zpid) for zpid, _, other_zpid, _ in actual if zpid != other_zpid}
    ) == len(actual)


def test_sketches_of_small_groups_are_exact(spark, odd_dir):
    count_aggs = "count(*) AS listing_days, count(DISTINCT zpid) AS approx_listings"
    statement = BY_GRAIN_SQL.format(figures=count_aggs, condition="true")
    assert_matches_sql(
        sketches.approx_distinct_listings(spark, odd_dir), statement, odd_dir
    )

    price_aggs = "count(*) AS priced_rows, min(price) AS lowest_price, max(price) AS highest_price"
    for percentile in rollups.PERCENTILES:
        price_aggs += f", quantile_disc(price, {percentile / 100}) AS p{percentile}"
    statement = BY_GRAIN_SQL.format(figures=price_aggs, condition="price IS NOT NULL")
    assert_matches_sql(
        sketches.approx_price_percentiles(spark, odd_dir), statement, odd_dir
    )

    overlap_sql = """
        WITH ids AS (
            SELECT as_of_date, list(DISTINCT zpid) AS ids
            FROM raw_listings WHERE zpid IS NOT NULL GROUP BY ALL
        )
        SELECT a.as_of_date AS earlier_capture, b.as_of_date AS later_capture,
            b.as_of_date - a.as_of_date AS days_apart,
            len(list_intersect(a.ids, b.ids)) AS approx_shared,
            len(list_distinct(a.ids || b.ids)) AS approx_either
        FROM ids AS a JOIN ids AS b ON a.as_of_date < b.as_of_date
    """
    assert_matches_sql(
        sketches.approx_capture_overlap(spark, odd_dir), overlap_sql, odd_dir
    )


def test_sketches_of_large_groups_are_within_tolerance(spark, lake):
    # Three days of 100,000 listings, half of them new each day. Each price equals its rank.
    day_offset = floor(col("id") / 100_000).cast("int")
    panel = spark.range(300_000).select(
        date_add(lit(day(0)), day_offset).alias("as_of_date"),
        (col("id") - 50_000 * day_offset).alias("zpid"),
        col("id").cast("double").alias("price"),
        lit("Alder").alias("city"),
    )
    first_day_df = panel.where(col("as_of_date") == day(0))
    table = rollups.store_listing_sketches(lake, first_day_df)
    mtimes_before = get_file_mtimes(table.location)
    table = rollups.store_listing_sketches(lake, panel)
    assert mtimes_before.items() <= get_file_mtimes(table.location).items()

    for row in rollups.distinct_listings(table.read()).collect():
        assert row.approx_listings == pytest.approx(200_000, rel=0.05)
    for row in rollups.price_percentiles(rollups.price_summaries(panel)).collect():
        for percentile in rollups.PERCENTILES:
            assert row[f"p{percentile}"] / 3000 == pytest.approx(percentile, abs=2)
    for row in turnover.estimate_capture_overlap(panel).collect():
        union_size = 100_000 + 50_000 * row.days_apart
        assert row.approx_either == pytest.approx(union_size, rel=0.05)
        assert row.approx_shared == pytest.approx(
            200_000 - union_size, abs=0.05 * union_size
        )

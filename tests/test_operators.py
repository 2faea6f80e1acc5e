"""Compare generic operators with brute-force results, exercising their large-group code paths."""

import math
import random
from collections import defaultdict
from itertools import combinations
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthlake.operators import joins
from hearthlake.operators.components import connected_components
from hearthlake.operators.medians import exact_medians, overall_median
from hearthlake.operators.neighbours import nearest_neighbours
from hearthlake.operators.spelling import find_similar_spellings
from hearthlake.session import create_local_dataframe
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(0)
    return {
        "spread": [rng.lognormvariate(0, 3) - 1 for _ in range(20_000)],
        "two values": [1.0] * 3000 + [2.0] * 3000,
        "mostly null": [None] * 500 + [3.0, 1.0],
        "all null": [None] * 500,
        "small": [1.0, 2.0, 3.0, 10.0],
        None: [float(rng.randrange(50)) for _ in range(2001)],
    }


def lower_median(values):
    non_null_values = [value for value in values if value is not None]
    return median_low(non_null_values) if non_null_values else None


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_medians_of_large_groups_are_exact(spark, groups, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_dataframe(spark, rows, "key string, value double").repartition(7)
    medians = {"median": col("value")}
    result_df = exact_medians(df, ["key"], medians, F.max("value"), max_direct_rows=100)
    expected = [
        (key, max(filter(None, values), default=None), lower_median(values))
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("key", ["spread", "two values", "all null", "small"])
def test_overall_median_is_exact(spark, groups, key):
    df = create_local_dataframe(
        spark, [(value,) for value in groups[key]], "value double"
    )
    assert overall_median(df, col("value"), max_direct_rows=100) == lower_median(
        groups[key]
    )


def test_connected_components_across_many_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = random.Random(0).sample(range(-5000, 5000), 900) + [-(2**63), 2**63 - 1]
    chain = ids[:500]
    star = ids[500:890]
    isolated = ids[890:900]
    extremes = ids[900:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        extremes,
        extremes[::-1],
    ]
    result_df = connected_components(
        create_local_dataframe(spark, [(node,) for node in ids], "id bigint"),
        "id",
        create_local_dataframe(spark, edges, "one bigint, other bigint"),
    )
    components = [chain, star, extremes, *([node] for node in isolated)]
    assert_same_rows(
        result_df,
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


def test_isolated_nodes_form_singleton_components(spark):
    edges_df = create_local_dataframe(spark, [(1, 1)], "one bigint, other bigint")
    assert_same_rows(
        connected_components(spark.range(2), "id", edges_df), [(0, 0, 1), (1, 1, 1)]
    )


def test_nearest_neighbours_with_skewed_point_density(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    points = [("big", rng.gauss(0, 1e-6), rng.gauss(0, 1e-6)) for _ in range(300)]
    points += [("big", rng.uniform(-50, 50), rng.uniform(-50, 50)) for _ in range(300)]
    points += [("big", 3.0, 3.0)] * 40 + [("big", 1e9, -1e9)]
    points += [
        ("lattice", float(x), float(y)) for x in range(-4, 4) for y in range(-4, 4)
    ]
    points += [("pair", 0.0, 0.0), ("pair", 70.0, 0.0), ("alone", 0.0, 0.0)]
    rng.shuffle(points)
    rows = [(point_id, *point) for point_id, point in enumerate(points)]

    expected = []
    for point_id, group, x, y in rows:
        candidates = [row for row in rows if row[1] == group and row[0] != point_id]
        ranked = sorted(
            (math.sqrt((x - u) ** 2 + (y - v) ** 2), key) for key, _, u, v in candidates
        )
        expected += [
            (point_id, rank, key, dist)
            for rank, (dist, key) in enumerate(ranked[:5], 1)
        ]

    points_df = create_local_dataframe(
        spark, rows, "id bigint, kind string, x double, y double"
    )
    result_df = nearest_neighbours(points_df, "id", ["kind"], [col("x"), col("y")], 5)
    assert_same_rows(
        result_df.selectExpr("own.id", "rank", "other.id AS near", "distance"), expected
    )


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        previous_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous_costs[column] + (source_char != target_char)
            costs.append(
                min(substitution_cost, previous_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize("max_direct_texts", [1, 1000])
def test_find_similar_spellings_returns_all_matching_pairs(spark, max_direct_texts):
    # Randomly mutate words from a small alphabet so many pairs are near the distance threshold.
    rng = random.Random(0)
    blocks = defaultdict(set)
    for length in [1, 4, 5, 9, 10, 14, 20, 25, 40]:
        word = rng.choices("abcd ", k=length)
        for _ in range(14):
            mutated = list(word)
            for _ in range(rng.randrange(length // 4 + 2)):
                pos = rng.randrange(len(mutated) + 1)
                mutated[pos : pos + rng.randrange(2)] = rng.choices(
                    "abx", k=rng.randrange(2)
                )
            blocks[rng.choice([1, 1, None])].add("".join(mutated))
    blocks[1] |= {"a" * 8, "a" * 10, "a" * 11}

    expected = [
        (block, longer, shorter, distance)
        for block, texts in blocks.items()
        for shorter, longer in combinations(
            sorted(texts, key=lambda text: (len(text), text)), 2
        )
        if 5 * (distance := edit_distance(longer, shorter)) <= len(longer)
    ]
    rows = [(block, text) for block, texts in blocks.items() for text in texts] * 2
    texts_df = create_local_dataframe(spark, rows, "block bigint, text string")
    assert len(expected) > 50
    assert_same_rows(
        find_similar_spellings(texts_df, ["block"], max_direct_texts), expected
    )

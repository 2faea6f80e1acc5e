"""Tests for Pfair scheduling against a sequential earliest-deadline-first reference."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlake.llm.pfair import _schedule_segment, build_pfair_schedule
from tests.comparing import assert_same_rows


def assert_within_one_block(order, weights):
    block_counts = Counter()
    total_weight = sum(weights.values())
    for n_slots, scheduled_source in enumerate(order, start=1):
        block_counts[scheduled_source] += 1
        for source, weight in weights.items():
            assert (
                abs(block_counts[source] * total_weight - n_slots * weight)
                < total_weight
            )


def reference_schedule(weights, n_slots):
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    block_counts = Counter()
    for slot in range(n_slots):
        next_blocks = [
            (
                math.ceil((block_counts[source] + 1) / share),
                source,
                math.floor(block_counts[source] / share),
            )
            for source, share in enumerate(shares)
        ]
        deadline, source, release = min(
            block for block in next_blocks if block[2] <= slot
        )
        yield slot, source, block_counts[source], release, deadline
        block_counts[source] += 1


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_lag_stays_below_one_block_throughout_period(weights):
    order = [
        assignment[1]
        for assignment in _schedule_segment(weights, range(sum(weights)), None)
    ]
    assert_within_one_block(order, dict(enumerate(weights)))


@pytest.mark.parametrize("segment_slots", [1, 17, 200, 10_000])
def test_segmented_schedule_matches_sequential_reference(spark, segment_slots):
    rng = random.Random(segment_slots)
    weights = [
        rng.randint(1, max_weight)
        for max_weight in (1, 1, 3, 3, 9, 9, 30, 30, 90, 90, 400)
    ]
    expected = list(reference_schedule(weights, 1500))
    assert_same_rows(
        build_pfair_schedule(spark, weights, 1500, segment_slots), expected
    )
    assert_within_one_block(
        [assignment[1] for assignment in expected], dict(enumerate(weights))
    )


def test_weights_beyond_64_bits_are_exact(spark):
    weights = [10**30, 10**30 + 1, 3 * 10**29, 1]
    assert_same_rows(
        build_pfair_schedule(spark, weights, 100, 7),
        list(reference_schedule(weights, 100)),
    )


def test_long_schedule_stays_within_lag_bound(spark):
    weights = [1_000_003, 314_159, 27_183, 7, 2]
    schedule = build_pfair_schedule(spark, weights, 250_000).toArrow().sort_by("slot")
    assert schedule["slot"].to_pylist() == list(range(250_000))
    assert_within_one_block(
        schedule["source_number"].to_pylist(), dict(enumerate(weights))
    )


def test_empty_weights_or_zero_slots_return_empty_schedule(spark):
    assert (
        build_pfair_schedule(spark, [], 10).isEmpty()
        and build_pfair_schedule(spark, [1], 0).isEmpty()
    )

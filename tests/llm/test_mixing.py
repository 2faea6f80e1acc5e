"""Tests for Pfair source mixing: the lag bound on every prefix and document scheduling."""

from collections import Counter

import pytest

from hearthlake.llm.mixing import (
    mix_sources,
    schedule_documents,
    compute_tempered_mixture,
)
from hearthlake.llm.queries import source_mixture
from hearthlake.session import create_local_dataframe
from tests.builders import physical_plan
from tests.comparing import assert_same_rows
from tests.llm.corpus import fail_first_task_attempt, with_clashing_columns
from tests.llm.test_pfair import assert_within_one_block

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def corpus(spark, source_counts):
    """Build the given number of documents per source, each occupying ten characters of a block."""
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return create_local_dataframe(
        spark,
        [(n, f"{n:09d}", source) for n, source in enumerate(sources)],
        DOCS_SCHEMA,
    )


def test_mixture_ends_before_a_source_is_exhausted(spark):
    weights = {"web": 5, "books": 3, None: 2}
    docs = corpus(spark, {"web": 900, "books": 90, None: 100, "unwanted": 7})
    shares = {"web": 0.5, "books": 0.3, None: 0.2, "absent": 0.4, "unwanted": 0}
    rows = schedule_documents(docs, shares, block_chars=30).collect()
    assert sorted(row.doc.doc_id for row in rows) == list(range(1097))
    selected = [row for row in rows if row.selected]
    source_by_slot = {row.slot: row.doc.source for row in selected}
    assert Counter(row.slot for row in selected) == dict.fromkeys(
        range(len(source_by_slot)), 3
    )
    assert_within_one_block(
        [source_by_slot[slot] for slot in sorted(source_by_slot)], weights
    )
    assert Counter(row.doc.source for row in selected) == {
        "web": 153,
        "books": 90,
        None: 60,
    }
    assert all(
        row.release <= row.slot < row.deadline and row.epoch == 0 for row in selected
    )


def test_long_mixture_repeats_small_source_across_epochs(spark):
    docs = corpus(spark, {"web": 50, "books": 4})
    selected = (
        schedule_documents(docs, {"web": 1, "books": 1}, 20, 10)
        .filter("selected")
        .collect()
    )
    assert sorted(row.slot for row in selected) == list(range(20))
    assert Counter(row.epoch for row in selected if row.doc.source == "books") == {
        0: 4,
        1: 4,
        2: 2,
    }


def test_order_depends_on_seed_but_not_partitioning(spark, configure):
    docs = corpus(spark, {"a": 200, "b": 100})
    weights = {"a": 2, "b": 1}

    def get_mixed_ids(df, seed):
        mixed = mix_sources(df, weights, block_chars=20, seed=seed)
        return [row.doc_id for row in mixed.collect()]

    baseline = get_mixed_ids(docs, 1)
    configure({"spark.sql.shuffle.partitions": "37"})
    assert get_mixed_ids(docs.repartition(5), 1) == baseline != get_mixed_ids(docs, 2)
    assert_within_one_block(
        ["a" if doc_id < 200 else "b" for doc_id in baseline[::2]], weights
    )


def test_edge_case_rows_get_distinct_offsets_and_preserve_columns(spark):
    rows = [(1, None, "a"), (2, "", "a"), (None, "x", "a"), *[(3, "same", "a")] * 2]
    docs = with_clashing_columns(
        create_local_dataframe(spark, [*rows, (4, "y" * 10**6, "a")], DOCS_SCHEMA)
    )
    assert_same_rows(mix_sources(docs, {"a": 1}), docs)
    assert schedule_documents(docs, {"a": 1}).select("offset").distinct().count() == 6


def test_only_sources_above_mean_size_are_tempered(spark):
    docs = corpus(spark, {"huge": 400, "a": 40, "b": 30, "c": 29, None: 1})
    weights = {"huge": 200, "a": 40, "b": 30, "c": 29, None: 1}
    assert compute_tempered_mixture(docs, block_chars=10) == (weights, 300)


def test_long_mixture_includes_small_source_documents_exactly_once(spark):
    sizes_by_source = {"huge": [1000] * 1000, "few": [1] * 5, "one": [1]}
    texts = [
        (source, "x" * (size - 1))
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    docs = create_local_dataframe(
        spark,
        [(n, text, source) for n, (source, text) in enumerate(texts)],
        DOCS_SCHEMA,
    )
    weights, n_slots = compute_tempered_mixture(docs, block_chars=1)
    assert n_slots > 500_000
    mixed = mix_sources(docs, weights, n_slots, block_chars=1)
    assert_same_rows(mixed.filter("source <> 'huge'"), docs.filter("source <> 'huge'"))


def test_supports_distinct_source_per_document(spark):
    docs = corpus(spark, {f"site {n}": 1 for n in range(12_000)})
    slots = schedule_documents(docs, *compute_tempered_mixture(docs)).select("slot")
    assert_same_rows(slots, [(slot,) for slot in range(12_000)])


def test_task_retries_do_not_change_schedule(spark):
    docs = corpus(spark, {"a": 60, "b": 30})
    weights = {"a": 2, "b": 1}
    expected = schedule_documents(docs, weights, 50, 20).select(
        "doc.doc_id", "slot", "offset"
    )
    retried = schedule_documents(fail_first_task_attempt(docs), weights, 50, 20)
    assert_same_rows(retried.select("doc.doc_id", "slot", "offset"), expected)


def test_only_source_list_is_broadcast(spark):
    schedule = schedule_documents(
        corpus(spark, {"a": 60, "b": 30}), {"a": 2, "b": 1}, 50, 20
    )
    assert physical_plan(schedule).count("BroadcastExchange") == 1


def test_empty_input_returns_no_rows_and_negative_weights_raise(spark):
    empty_docs = corpus(spark, {})
    assert mix_sources(empty_docs, *compute_tempered_mixture(empty_docs)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(empty_docs, {"a": -1})


def test_sample_schedule_lists_each_document_once(spark, sample_dir):
    rows = source_mixture(spark, sample_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        > sum(row.selected for row in rows)
        > 0
    )
    assert all(row.release <= row.slot < row.deadline for row in rows if row.selected)

"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import struct
import sys

import pytest
import tiktoken

from hearthlake.llm.bpe import SPLIT_PATTERN, decode_documents, encode_documents
from hearthlake.llm.queries import token_round_trip
from hearthlake.llm.tables import read_table
from hearthlake.session import create_local_dataframe
from tests.builders import executed_plan
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    fail_first_task_attempt,
    random_text,
    sha256,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  they'll\tI'M\r\n\n  end  ",
    "naïve 東京 🙂👩‍👩‍👧 ١٢٣   x\x1c\x85y\x00z",
    "<|endoftext|>",
    "1234567890 3.14 ---===",
]


@pytest.fixture(scope="module")
def encode(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    tokenizer = tiktoken.Encoding("whole texts", **options)
    return lambda text: tokenizer.encode_ordinary(text or "")


def assert_round_trip(docs, rows, ranks, encode):
    expected = [
        (i, len(encode(text)), encode(text), (text or "").encode()) for i, text in rows
    ]
    assert_same_rows(decode_documents(encode_documents(docs, ranks), ranks), expected)


def test_round_trips_edge_cases_across_blocks_and_shards(
    spark, ranks, encode, many_blocks_and_shards
):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(random_text(seed, 80) for seed in range(20))])
    )
    rows += [(None, "no id"), rows[3], (3, "the same id again")]
    docs = with_clashing_columns(documents(spark, rows)).repartition(3)
    assert_round_trip(docs, rows, ranks, encode)


def test_round_trips_long_texts_and_words(spark, ranks, encode):
    rows = list(
        enumerate([random_text(1, 300_000), "ab" * 100_000, " " * 50_000 + "x"])
    )
    assert_round_trip(documents(spark, rows), rows, ranks, encode)


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark, ranks, encode):
    code_points = [
        cp for cp in range(0x80, sys.maxunicode // 4, 7) if not 0xD800 <= cp < 0xE000
    ]
    rows = [(0, "".join(f"a{chr(cp)}'s " for cp in code_points))]
    assert_round_trip(documents(spark, rows), rows, ranks, encode)


def test_round_trips_empty_texts_and_empty_input(spark, ranks, encode):
    for rows in ([(1, None), (2, "")], []):
        assert_round_trip(documents(spark, rows), rows, ranks, encode)


def test_task_retries_do_not_change_results(
    spark, ranks, encode, many_blocks_and_shards
):
    rows = [(seed, random_text(seed, 50)) for seed in range(30)]
    assert_round_trip(
        fail_first_task_attempt(documents(spark, rows).repartition(2)),
        rows,
        ranks,
        encode,
    )


def test_invalid_token_ids_decode_to_null(spark, ranks):
    rows = [
        (0, [ranks[b"a"], ranks[b"\xff"]]),
        (1, []),
        (2, None),
        (3, [-1]),
        (4, [10**6, 1]),
    ]
    encoded = create_local_dataframe(
        spark, [*rows, (5, [1, None])], "doc_id bigint, ids array<int>"
    )
    expected = enumerate([b"a\xff", b"", None, None, None, None])
    assert_same_rows(decode_documents(encoded, ranks).drop("ids"), expected)


def test_encoding_scans_once_and_reuses_exchange(spark, ranks, sample_dir):
    plan = executed_plan(
        encode_documents(read_table(spark, sample_dir, "documents"), ranks)
    )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_sample_document_digests_match_reference(spark, sample_dir, encode):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(token_round_trip(spark, sample_dir), expected)

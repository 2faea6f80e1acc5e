"""Tests for line deduplication against hand-computed results and reference SQL."""

from hearthlake.duckdb_sql import duckdb_sql
from hearthlake.llm.line_dedup import drop_repeated_lines, compute_keep_bitmaps
from hearthlake.llm.queries import deduplicated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_columns_match_sql,
    assert_native,
    documents,
    with_clashing_columns,
)

FOOTER = "All rights reserved"


def test_keeps_duplicate_line_only_in_first_document(spark):
    cases = [
        (5, f"{FOOTER}\nfirst body\n{FOOTER}", f"{FOOTER}\nfirst body\n{FOOTER}"),
        (
            6,
            f"nine char\n\t {FOOTER.upper()}\r\nsecond body\n",
            "nine char\nsecond body\n",
        ),
        (
            7,
            "nine char\nten chars!\nÉcole publique",
            "nine char\nten chars!\nÉcole publique",
        ),
        (8, "TEN CHARS!\nécole publique\nÉCOLE PUBLIQUE", "école publique"),
        (9, FOOTER, ""),
        (9, FOOTER, ""),
        (10, "under one id, twice\none", "under one id, twice\none"),
        (10, f"under one id, twice\n{FOOTER}", "under one id, twice"),
        (None, "second body\nonly without an id", "only without an id"),
        (11, None, ""),
        (12, "", ""),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    expected = with_clashing_columns(
        documents(spark, [(i, deduped) for i, _, deduped in cases])
    )
    result = drop_repeated_lines(docs)
    assert result.columns == docs.columns
    assert_same_rows(result, expected)


def test_keep_bitmaps_are_run_length_encoded_for_long_texts(spark):
    lines = [f"line number {number}" for number in range(100_000)]
    docs = documents(spark, ["\n".join(lines[10:99_990]), "\n".join(lines), None])
    assert_same_rows(
        compute_keep_bitmaps(docs).drop("text_hash"),
        [
            (0, 99_980, 0, [(0, 99_980)]),
            (1, 100_000, 99_980, [(0, 10), (99_990, 10)]),
            (2, 1, 0, [(0, 1)]),
        ],
    )


def test_line_shared_by_all_documents_is_kept_once(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", f"concat('{FOOTER}\n', id) AS text"
    )
    assert_same_rows(
        compute_keep_bitmaps(docs).filter("n_dropped = 0").select("doc_id"), [(0,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_sql(spark, sample_dir):
    result = deduplicated_lines(spark, sample_dir)
    assert_native(result)
    assert_columns_match_sql(
        result, duckdb_sql("llm", "deduplicated_lines"), sample_dir
    )

"""Test WARC round trips. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
import random

import pytest

from hearthlake.duckdb_sql import duckdb_sql
from hearthlake.llm.queries import archived_pages
from hearthlake.llm.warc import index_pages, read_archives, write_archives
from hearthlake.llm.warc_format import (
    GZIP_MAGIC,
    CorruptArchiveError,
    MemberScanner,
    compress_record,
)
from hearthlake.operators import joins
from hearthlake.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_columns_match_sql,
    fail_first_task_attempt,
    random_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(block: bytes, verbatim: bool = False) -> bytes:
    record = compress_record({"WARC-Type": "resource"}, block)
    return (
        gzip.compress(gzip.decompress(record), compresslevel=0) if verbatim else record
    )


def read_blocks_by_split(archive: bytes, split_bytes: int) -> list[bytes]:
    scanner = MemberScanner(io.BytesIO(archive), len(archive), "archive")
    split_starts = range(0, len(archive), split_bytes)
    return [
        record.block
        for start in split_starts
        for record in scanner.records(start, start + split_bytes)
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 7, 100, 10**6])
def test_each_record_is_read_exactly_once_for_any_split_size(split_bytes):
    blocks = [
        b"",
        GZIP_MAGIC * 5,
        gzip.compress(b"no record"),
        make_gzip_member(b"inner") * 3,
        b"\r\n" * 9,
    ]
    archive = b"".join(make_gzip_member(block, verbatim=True) for block in blocks)
    assert read_blocks_by_split(archive, split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [9_973, 16_384, 150_000])
def test_large_archive_nested_in_payload_is_not_parsed_as_records(split_bytes):
    random_bytes = random.Random(1).randbytes
    nested_archive = b"".join(make_gzip_member(random_bytes(3000)) for _ in range(100))
    blocks = [
        random_bytes(40_000),
        nested_archive,
        *(random_bytes(900) for _ in range(200)),
        random_bytes(2_500_000),
        b"last",
    ]
    archive = b"".join(
        make_gzip_member(block, verbatim=block is nested_archive) for block in blocks
    )
    assert read_blocks_by_split(archive, split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [500, 30_000, 10**6])
def test_corrupt_archive_raises(split_bytes):
    random_bytes = random.Random(2).randbytes
    archive = b"".join(make_gzip_member(random_bytes(2000)) for _ in range(100))
    for corrupted in (
        archive[:120_000] + b"?" + archive[120_000:],
        archive[:-9],
        b"?" + archive,
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_split(corrupted, split_bytes)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = random_text(1, 500_000)
    cases = [
        (1, "http://a.example/", large_html, 9),
        (None, "http://b.example/", large_html, 9),
        (9, "http://c.example/", large_html, None),
        (9, "http://c.example/", large_html, None),
        (3, "http://d.example/", small_html, None),
        (4, "http://e.example/ü", small_html, None),
        (5, None, None, None),
        (-6, "http://f.example/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n", None),
        (7, "http://g.example/", huge_html, None),
    ]
    sanitized_urls = {
        None: "about:blank",
        cases[7][1]: "http://f.example/%0D%0AWARC-Type:%20revisit",
    }
    location = str(tmp_path / "with space")
    pages = with_clashing_columns(
        create_local_dataframe(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert sum(
        row.n_records for row in write_archives(pages, location).collect()
    ) == len(cases)

    def make_expected_row(page_id, url, html, original_id):
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        digest = hashlib.sha1(payload).hexdigest()
        return (
            page_id,
            len(payload),
            digest,
            record_type,
            original_id,
            sanitized_urls.get(url, url),
        )

    records = read_archives(spark, location, split_bytes=100_000)
    assert_same_rows(index_pages(records), [make_expected_row(*case) for case in cases])
    with pytest.raises(FileExistsError):
        write_archives(pages, location)


def test_task_retries_do_not_duplicate_records(spark, tmp_path):
    rows = [
        (page_id, "http://a.example/", random_text(page_id, 20))
        for page_id in range(50)
    ]
    write_archives(
        fail_first_task_attempt(
            create_local_dataframe(spark, rows, PAGES_SCHEMA).repartition(3)
        ),
        str(tmp_path),
    )
    records = read_archives(spark, str(tmp_path), split_bytes=300)
    assert_same_rows(records.selectExpr("page_id", "url", "string(payload)"), rows)
    assert all(
        gzip.open(path).read(8) == b"WARC/1.1" for path in tmp_path.glob("*.warc.gz")
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(
        create_local_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path)
    ).isEmpty()
    (tmp_path / "empty.warc.gz").touch()
    assert index_pages(read_archives(spark, str(tmp_path))).isEmpty()


def test_sample_pages_match_sql(spark, sample_dir):
    statement = duckdb_sql("llm", "archived_pages")
    assert_columns_match_sql(archived_pages(spark, sample_dir), statement, sample_dir)

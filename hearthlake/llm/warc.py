"""Write web pages to `.warc.gz` archives and read archives in parallel splits.

A gzip file is not normally splittable, but each record in an archive is a separate gzip member.
Each task scans a byte range for the gzip magic bytes, validates a candidate by decoding it as a
record, and reads every record that starts inside the range, even if it ends outside it.

Tasks open files through `pyarrow.fs`, so archives may be local or on HDFS, S3, GCS or Azure.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha1,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthlake.llm.blocks import rows_to_batches, batches_to_rows
from hearthlake.llm.tables import checkpoint_step, text_or_empty
from hearthlake.llm.warc_format import (
    BLANK_LINE,
    MemberScanner,
    Record,
    compress_record,
)
from hearthlake.operators.joins import broadcast_if_small, null_safe_join
from hearthlake.sources.files import Folder

# The WARC standard's profile URI for a record whose payload duplicates another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
_PAGE_ID_HEADER = "X-Page-ID"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to a new directory, one file per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a `response` and the others as `revisit` records that refer to it. All other
    pages are responses. Returns the manifest (`file`, `n_records`), which is also written to
    `_manifest` once all files are complete.

    Null html becomes an empty payload, and payloads are never truncated. A null URL becomes
    `UNKNOWN_URL`; spaces and control characters in URLs are percent-encoded. Null ids sort lowest.
    Rows that tie for the largest id are all responses and share one record id. Empty input writes
    no archives. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = Folder(spark, location)
    if folder.names():
        raise FileExistsError(f"{folder.location} is not empty")
    output_dir = folder.location
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (_page_record(date, *row) for row in batches_to_rows(batches))
        if (first_member := next(members, None)) is None:
            return
        fs, path = _open_storage(output_dir)
        fs.create_dir(path)
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for n_records, member in enumerate(chain([first_member], members), start=1):
                archive.write(member)
        # Retries are idempotent: every task attempt writes the same records to this file name.
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"file": [f"{output_dir}/{file_name}"], "n_records": [n_records]}
        )

    prepared_pages = _with_revisit_targets(pages, min_revisit_bytes)
    manifest = prepared_pages.mapInArrow(
        write_partition, "file string, n_records bigint"
    )
    manifest.write.parquet(f"{output_dir}/_manifest/files")
    return spark.read.schema(manifest.schema).parquet(f"{output_dir}/_manifest/files")


def read_archives(
    spark: SparkSession, location: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read every `.warc.gz` file under a path, in splits of at most `split_bytes`.

    Returns one row per record of any type: `file`, `offset`, `record_id`, `record_type`, `date`,
    `url`, `page_id`, `refers_to` (a record id), `stated_digest` and `payload` (the raw body, for
    an HTTP message). Missing headers are null.

    The result is independent of split boundaries, even if a record spans several splits or
    contains a nested archive. Empty files and directories produce no rows. Corrupt data raises
    `CorruptArchiveError` instead of silently dropping records.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files = reader.format("binaryFile").load(location).where("length > 0")
    files = checkpoint_step(files.select("_metadata.file_path", "length"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    # Like Spark's built-in readers, use smaller splits for small inputs to keep every core busy.
    bytes_per_task = total_bytes // (4 * spark.sparkContext.defaultParallelism)
    split_size = min(split_bytes, max(bytes_per_task, 1 << 20))
    split_offsets = sequence(
        expr("0L"), col("length") - 1, lit(split_size).cast("bigint")
    )
    splits = files.withColumn("start", explode(split_offsets))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for encoded_uri, size, start in batches_to_rows(batches):
            file_uri = unquote(encoded_uri)
            fs, path = _open_storage(file_uri)
            with fs.open_input_file(path) as file:
                for record in MemberScanner(file, size, file_uri).records(
                    start, start + split_size
                ):
                    yield _record_row(file_uri, record)

    return splits.repartition(1 + total_bytes // max(split_size, 1 << 20)).mapInArrow(
        lambda batches: rows_to_batches(read_splits(batches), _RECORDS_SCHEMA),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index response and revisit records, resolving each revisit to its original payload.

    Returns `page_id`, `payload_bytes`, `payload_digest` (SHA-1 in hex), `record_type`, `refers_to`
    (the page whose record holds a revisit's payload) and `url`. If a revisit's target is missing
    from `records`, its `payload_bytes`, `payload_digest` and `refers_to` are null.
    """
    is_response = col("record_type") == "response"
    payload_metadata = struct(
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    entries = checkpoint_step(
        records.where(col("record_type").isin("response", "revisit")).select(
            "page_id",
            "url",
            "record_type",
            "record_id",
            "refers_to",
            payload_metadata.alias("facts"),
        )
    )
    responses = entries.where(is_response)
    originals = responses.groupBy(col("record_id").alias("refers_to")).agg(
        F.max("facts").alias("facts"), F.max("page_id").alias("original")
    )
    revisits = entries.where(~is_response).drop("facts")
    revisits = null_safe_join(revisits, originals, ["refers_to"], "left")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "facts.*", "record_type", col("original").alias("refers_to"), "url"
    )


def _open_storage(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@"))


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return `page_id`, `url`, `payload` and `original` (a revisit's target page id, else null).

    Duplicates are grouped using digests only. The targets are then joined back to the page rows,
    which keeps payloads out of the aggregation.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    candidates = hashed_pages.where(length("payload") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    candidates = checkpoint_step(candidates.distinct())
    originals = candidates.groupBy("digest").agg(F.max("page_id").alias("original"))
    with_originals = null_safe_join(candidates, originals, ["digest"])
    revisits = checkpoint_step(with_originals.where("NOT page_id <=> original"))
    revisit_lookup = broadcast_if_small(revisits, revisits.count())
    joined = null_safe_join(hashed_pages, revisit_lookup, ["page_id", "digest"], "left")
    return joined.select("page_id", "url", "payload", "original")


def _page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_page_id} {digest} {date}').urn}>"

    is_revisit = original_id is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URL_CHARS.sub(
            lambda match: quote(match[0]), url or UNKNOWN_URL
        ),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_id) if is_revisit else None,
        _PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    ) % len(payload)
    return compress_record(
        headers, http_header + BLANK_LINE + (b"" if is_revisit else payload)
    )


def _record_row(file_uri: str, record: Record) -> tuple:
    get_header = record.headers.get
    is_http = get_header("content-type", "").startswith("application/http")
    page_id = get_header(_PAGE_ID_HEADER.lower(), "")
    return (
        file_uri,
        record.start,
        get_header("warc-record-id"),
        get_header("warc-type"),
        get_header("warc-date"),
        get_header("warc-target-uri"),
        int(page_id) if re.fullmatch(r"-?[0-9]+", page_id) else None,
        get_header("warc-refers-to"),
        get_header("warc-payload-digest"),
        record.block.partition(BLANK_LINE)[2] if is_http else record.block,
    )

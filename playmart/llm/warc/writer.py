"""Write web pages to WARC archives with one gzip member per record, deduplicating large payloads."""

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    equal_null,
    format_string,
    isnotnull,
    octet_length,
    regexp_extract,
    sha2,
    substring,
    when,
)

from playmart.llm.tasks import MEGABYTE, text_or_empty
from playmart.llm.warc.records import format_record, labelled_sha1
from playmart.operators.joins import skew_join
from playmart.sources.files import Location
from playmart.sources.task_side import resolve_arrow_path, ship_package
from playmart.sources.workspace import materialize

# Standard WARC profile for a revisit whose payload matches that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_COMPRESSION_LEVEL = 3
_ROWS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = 256 * MEGABYTE,
) -> int:
    """Write one record per row (`page_id`, `url`, `html`) to a new directory and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the page with the highest id is written as a response, and the rest as revisits that
    refer to it. Duplicate rows of that page are also responses, and null ids rank lowest. A missing URL
    defaults to `about:blank`.

    Task retries are idempotent: once all its files are complete, a task renames them using its partition id.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)
    ship_package(pages.sparkSession)
    uri = target.make_folder().resolved_uri()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(_build_record(page, date), _COMPRESSION_LEVEL, mtime=0)
            for page in _iter_rows(batches)
        )
        yield pa.record_batch({"records": [_write_files(members, uri, file_bytes)]})

    counts_df = _with_record_ids(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records long"
    )
    return counts_df.agg(F.sum("records")).first()[0] or 0


def extract_page_id(record_id: str | Column) -> Column:
    """Extract the page id from a record id generated by `write_archives`."""
    return regexp_extract(record_id, r"^<urn:x-page:(-?\d+):", 1).try_cast("long")


def _with_record_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's `url`, `payload`, `record_id` and `refers_to` (null unless it is a revisit)."""
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    large_pages_df = hashed_df.where(octet_length("payload") >= min_revisit_bytes)
    digest_counts_df = large_pages_df.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    joined_df = skew_join(
        hashed_df,
        materialize(digest_counts_df.where("copies > 1").drop("copies")),
        ["digest"],
        "left",
    )

    def build_record_id(id_col: str) -> Column:
        return format_string("<urn:x-page:%s:%s>", id_col, substring("digest", 1, 16))

    is_revisit = isnotnull("original") & ~equal_null("original", "page_id")
    refers_to = when(is_revisit, build_record_id("original")).alias("refers_to")
    return joined_df.select(
        "url", "payload", build_record_id("page_id").alias("record_id"), refers_to
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _build_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": labelled_sha1(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if not page["refers_to"]:
        return format_record(headers, http_head.encode() + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": page["refers_to"],
    }
    return format_record(headers | revisit_headers, http_head.encode())


def _write_files(members: Iterator[bytes], uri: str, file_bytes: int) -> int:
    file_system, output_dir = resolve_arrow_path(uri)
    temp_paths = []
    count = 0
    member = next(members, None)
    while member:
        temp_paths.append(f"{output_dir}/.draft-{uuid.uuid4().hex}")
        with file_system.open_output_stream(
            temp_paths[-1], compression=None, buffer_size=MEGABYTE
        ) as file:
            while member and file.tell() <= file_bytes:
                file.write(member)
                count, member = count + 1, next(members, None)
    for index, temp_path in enumerate(temp_paths):
        file_system.move(
            temp_path,
            f"{output_dir}/pages-{TaskContext.get().partitionId():06d}-{index:03d}.warc.gz",
        )
    return count

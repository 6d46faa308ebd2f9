"""Fault-tolerant reader for archives that may be truncated, overwritten or spliced.

Every gzip member and record is validated. After a failure, the reader resynchronizes at the next gzip
signature or version line that passes all checks. The skipped bytes are reported as a gap, so every byte
of a file belongs to either a record or a gap.

A member may contain multiple records or an entire file. Its content is scanned for version lines in the same
way, so intact records can be recovered even from a member that is reported as a gap.
"""

import re
from collections.abc import Generator, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.tasks import MEGABYTE
from playmart.llm.warc.records import (
    VERSION_LINE,
    CorruptRecordError,
    Record,
    parse_digest,
    parse_record,
)
from playmart.llm.warc.storage import FileWindow, GzipMember
from playmart.sources.files import escape_glob
from playmart.sources.task_side import resolve_arrow_path, ship_package

MAX_RECORD_BYTES = 1024 * MEGABYTE

_GZIP_SIGNATURE = b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_SIGNATURE) + b"|" + VERSION_LINE.pattern
)
_BATCH_BYTES = 4 * MEGABYTE
_BYTES_PER_ROW = 2048
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


class Entry(NamedTuple):
    """A byte range in a file: either a record, or a gap with the validation error found at its start."""

    offset: int
    length: int
    record: Record | None = None
    damage: str | None = None


def read_archives(
    spark: SparkSession, input_dir: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Recursively read the `.warc` and `.warc.gz` files in `input_dir`, returning one row per record or gap.

    Every row has `file`, `offset` and `length`. Gap rows add only `damage`. Record rows add `headers`,
    columns for the common headers (with `payload_digest` in hex), `payload`, and `http_head` if present.

    Records in a gzip member share the member's offset. Its length is assigned to the last record, or to
    a gap if any part of the member is corrupt; the other records have length 0.

    Records over `max_record_bytes` would not fit in a row and are reported as "too large" gaps.
    Empty files and directories produce no rows. Each file is streamed by a single task.
    """
    ship_package(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file_path"].to_pylist():
                yield from _read_file(uri, max_record_bytes)

    files_df = reader.load(escape_glob(input_dir)).select("_metadata.file_path")
    return files_df.mapInArrow(read_files, from_arrow_schema(_ENTRY_SCHEMA))


def salvage_archives(
    spark: SparkSession, input_dir: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Load the archives in one pass into a new table at `output_path`, and return its records and gaps."""
    entries_df = read_archives(spark, input_dir)
    classified_df = entries_df.withColumn(
        "verdict", when(isnull("damage"), "recovered").otherwise("quarantined")
    )
    classified_df.write.partitionBy("verdict").parquet(output_path)
    stored_df = spark.read.schema(classified_df.schema).parquet(
        escape_glob(output_path)
    )
    gaps_df = stored_df.where("verdict = 'quarantined'").select(
        "file", "offset", "length", "damage"
    )
    return stored_df.where("verdict = 'recovered'").drop("verdict", "damage"), gaps_df


def scan(file: FileWindow, max_record_bytes: int = MAX_RECORD_BYTES) -> Iterator[Entry]:
    """Yield a file's records and gaps in order, merging consecutive failures into a single gap."""
    gap = None
    for entry in _iter_raw_entries(file, max_record_bytes):
        if entry.damage:
            gap = gap._replace(length=gap.length + entry.length) if gap else entry
            continue
        if gap:
            yield gap
        gap = None
        yield entry
    if gap:
        yield gap


def _iter_raw_entries(file: FileWindow, max_bytes: int) -> Iterator[Entry]:
    offset, recovered_blocks = 0, {}
    while offset < file.size:
        if file.read(offset, len(_GZIP_SIGNATURE)) == _GZIP_SIGNATURE:
            entry = yield from _read_gzip_member(
                file, offset, max_bytes, recovered_blocks
            )
        else:
            entry = _read_plain_record(file, offset, max_bytes, _RECORD_START_PATTERN)
            # Avoid duplicates: gzip may store data uncompressed, so rescanning a corrupt member can find a record again.
            if (
                recovered_blocks
                and entry.record
                and offset < recovered_blocks.get(hash(entry.record.block), 0)
            ):
                entry = Entry(offset, entry.length, damage="corrupt member")
        yield entry
        offset += entry.length


def _read_plain_record(
    file: FileWindow, offset: int, max_bytes: int, start_pattern: re.Pattern[bytes]
) -> Entry:
    """Return the record at `offset`, or a gap up to the next `start_pattern` match if parsing fails."""
    try:
        record, end = parse_record(file.read, offset, max_bytes)
    except CorruptRecordError as error:
        return Entry(
            offset, file.find(start_pattern, offset + 1) - offset, damage=str(error)
        )
    return Entry(offset, end - offset, record)


def _read_gzip_member(
    file: FileWindow, offset: int, max_bytes: int, recovered_blocks: dict[int, int]
) -> Generator[Entry, None, Entry]:
    """Yield a member's records as zero-length entries, except for the returned entry, which spans its bytes.

    If the member's checksum cannot be verified, a record needs a valid block digest to be recovered.
    `recovered_blocks` is then updated to map the block's hash to the member's end offset in the file.
    """
    member = GzipMember(file, offset)
    content = FileWindow(member)
    parsed_bytes = 0
    damage = member.damage
    while parsed_bytes < content.size:
        entry = _read_plain_record(content, parsed_bytes, max_bytes, VERSION_LINE)
        parsed_bytes = parsed_bytes + entry.length
        damage = damage or entry.damage
        if parsed_bytes == content.size and not damage:
            return Entry(offset, member.end - offset, entry.record)
        if entry.record and not member.damage:
            yield Entry(offset, 0, entry.record)
        # Reject a record that fills a corrupt member: the corruption may be in its headers, which no digest covers.
        elif (
            entry.record
            and entry.record.has_block_digest()
            and entry.length < content.size
        ):
            recovered_blocks[hash(entry.record.block)] = member.end
            yield Entry(offset, 0, entry.record)
    end = file.find(_RECORD_START_PATTERN, offset + 1) if member.damage else member.end
    return Entry(offset, end - offset, damage=damage or "no version line")


def _read_file(uri: str, max_record_bytes: int) -> Iterator[pa.RecordBatch]:
    file_system, path = resolve_arrow_path(uri)
    rows, batch_bytes = [], 0
    with file_system.open_input_file(path) as file:
        for entry in scan(FileWindow(file), max_record_bytes):
            fields = (
                _record_to_row(entry.record)
                if entry.record
                else {"damage": entry.damage}
            )
            rows.append(
                {"file": uri, "offset": entry.offset, "length": entry.length, **fields}
            )
            batch_bytes += _BYTES_PER_ROW + len(fields.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _record_to_row(record: Record) -> dict[str, object]:
    http_head, payload = record.http_parts()
    return {
        "record_type": record.headers["warc-type"],
        "record_id": record.headers["warc-record-id"],
        "target_uri": record.headers.get("warc-target-uri"),
        "refers_to": record.headers.get("warc-refers-to"),
        "payload_digest": parse_digest(record.headers.get("warc-payload-digest", ""))[
            1
        ],
        "headers": record.headers,
        "http_head": None if http_head is None else http_head.decode("latin-1"),
        "payload": payload,
    }

"""WARC archives round-trip their contents, and corruption loses only the affected records.

All pages are synthetic, and files are corrupted on purpose.
"""

import gzip
import hashlib
import random
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.warc import storage
from playmart.llm.warc.records import format_record
from playmart.llm.warc.salvage import Entry, read_archives, salvage_archives, scan
from playmart.llm.warc.storage import FileWindow
from playmart.llm.warc.writer import extract_page_id, write_archives
from tests.comparing import assert_same_rows
from tests.llm import made_up

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [made_up.generate_text(random.Random(seed), 30).encode() for seed in range(6)]


def record(block: bytes) -> bytes:
    return format_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": "<urn:x>",
            "WARC-Date": "2020-01-01",
        },
        block,
    )


def scan_entries(data: bytes, **options) -> list[Entry]:
    return list(scan(FileWindow(pa.BufferReader(data)), **options))


def outcome(data: bytes, **options) -> list[bytes | str]:
    return [
        entry.damage or entry.record.block for entry in scan_entries(data, **options)
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 500), st.binary(max_size=40))
def test_recovers_records_outside_spliced_range(
    compressed, relative_offset, removed_length, inserted_bytes
):
    records = [
        gzip.compress(record(block), mtime=0) if compressed else record(block)
        for block in BLOCKS
    ]
    archive = b"".join(records)
    splice_offset = int(relative_offset * len(archive))
    damaged = (
        archive[:splice_offset]
        + inserted_bytes
        + archive[splice_offset + removed_length :]
    )
    entries = scan_entries(damaged)

    intact_blocks = {
        block for block, record_bytes in zip(BLOCKS, records) if record_bytes in damaged
    }
    assert (
        intact_blocks
        <= {entry.record.block for entry in entries if entry.record}
        <= set(BLOCKS)
    )
    boundaries = [0, *(entry.offset + entry.length for entry in entries)]
    assert [*(entry.offset for entry in entries), len(damaged)] == boundaries


@pytest.mark.parametrize(
    "damaged, damage",
    [
        (b"stray bytes", "no version line"),
        (record(b"abc").replace(b"abc", b"abd"), "wrong digest"),
        (
            record(b"abc").replace(b"Length: 3", b"Length: 999999999999999"),
            "wrong length",
        ),
        (record(b"abc").replace(b"WARC-Date", b"WARC Date"), "broken header"),
        (record(b"abc")[:40], "broken header"),
        (gzip.compress(record(b"abc"))[:-8] + bytes(8), "corrupt member"),
        (gzip.compress(b"not a record"), "no version line"),
    ],
    ids=range(7),
)
def test_gap_reports_failed_check(damaged, damage):
    before = record(b"before")
    after = gzip.compress(record(b"after"))
    assert outcome(before + damaged + after) == [b"before", damage, b"after"]
    assert scan_entries(before + damaged + after)[1][:2] == (len(before), len(damaged))


def test_scan_handles_edge_case_files():
    nested = record(b"inner") + gzip.compress(record(b"inner"))
    assert outcome(b"") == []
    assert outcome(record(nested)) == [nested]
    assert outcome(gzip.compress(record(b"") + record(b"second"))) == [b"", b"second"]
    assert outcome(gzip.compress(record(b"abc"))[:-1]) == ["truncated member"]
    assert outcome(gzip.compress(b"") + record(b"next")) == ["no version line", b"next"]
    for content, damage in (
        (record(bytes(10**7)), "too large"),
        (bytes(10**7), "no version line"),
    ):
        assert outcome(
            gzip.compress(content) + record(b"next"), max_record_bytes=1000
        ) == [damage, b"next"]
    assert outcome(bytes(9 * 2**20 - 4) + record(b"far away")) == [
        "no version line",
        b"far away",
    ]


@pytest.fixture
def many_blocks(monkeypatch) -> list[bytes]:
    """Return enough blocks for a gzip member to span many sections; the reader buffers only one at a time."""
    monkeypatch.setattr(storage, "_SECTION_BYTES", 30_000)
    monkeypatch.setattr(storage, "_READ_AHEAD", 5000)
    return [
        made_up.generate_text(random.Random(seed), 300).encode() for seed in range(200)
    ]


def test_single_member_file_can_exceed_max_record_size(many_blocks):
    archive = gzip.compress(b"".join(map(record, many_blocks)))
    assert outcome(archive, max_record_bytes=5000) == many_blocks
    assert sum(entry.length for entry in scan_entries(archive)) == len(archive)


def test_corrupt_record_does_not_affect_rest_of_member(many_blocks):
    records = list(map(record, many_blocks))
    records[7] = records[7].replace(b"Content-Length: ", b"Content-Length: 20")
    damaged = gzip.compress(b"".join(records)) + record(b"after")
    assert outcome(damaged) == [
        *many_blocks[:7],
        *many_blocks[8:],
        "wrong length",
        b"after",
    ]
    assert sum(entry.length for entry in scan_entries(damaged)) == len(damaged)


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("followed", [False, True])
def test_truncated_member_yields_earlier_records_once(many_blocks, level, followed):
    archive = gzip.compress(b"".join(map(record, many_blocks)), level, mtime=0)
    damaged = archive[: len(archive) // 2] + followed * gzip.compress(
        record(b"after"), mtime=0
    )
    entries = scan_entries(damaged)
    blocks = [entry.record.block for entry in entries if entry.record]
    assert len(blocks) >= 85 and blocks == many_blocks[
        : len(blocks) - followed
    ] + followed * [b"after"]
    assert [entry[:2] for entry in entries if entry.damage] == [(0, len(archive) // 2)]


def test_record_requires_digest_when_member_checksum_is_missing():
    record_without_digest = record(b"unproven").replace(b"WARC-Block-Digest", b"Remark")
    archive = gzip.compress(record(b"proven") + record_without_digest)
    assert outcome(archive) == [b"proven", b"unproven"]
    assert outcome(archive[:-8]) == [b"proven", "truncated member"]


def test_edge_case_pages_round_trip_with_large_payloads_deduplicated(
    spark, tmp_path, no_broadcasts
):
    repeated_html = "é" * 500
    small_html = "x" * 999
    huge_html = "long page " * 900_000
    rows = [
        (page_id, "http://example.org/", repeated_html) for page_id in range(-1, 90)
    ]
    rows += [
        (89, None, repeated_html),
        (None, "", repeated_html),
        (100, "a b\r\nX: é", None),
    ]
    rows += [(101, "", small_html), (102, "", small_html), (103, "", huge_html)]
    pages_df = made_up.with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA)
    )
    archive_dir = str(tmp_path / "my [crawl] é%20")
    captured_at = datetime(2020, 1, 2, tzinfo=timezone.utc)
    assert write_archives(
        pages_df, archive_dir, captured_at=captured_at, file_bytes=2000
    ) == len(rows)

    records_df = read_archives(spark, archive_dir)
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == repeated_html and page_id != 89
        stored_fields = (
            ("revisit", 89, b"") if is_revisit else ("response", None, payload)
        )
        expected.append((page_id, hashlib.sha1(payload).hexdigest(), *stored_fields))
    columns = (
        extract_page_id("record_id"),
        "payload_digest",
        "record_type",
        extract_page_id("refers_to"),
        "payload",
    )
    assert_same_rows(records_df.select(*columns), expected)
    headers = records_df.where(extract_page_id("record_id") == 100).first().headers
    assert (headers["warc-target-uri"], headers["warc-date"]) == (
        "a%20b%0D%0AX:%20%C3%A9",
        "2020-01-02T00:00:00Z",
    )
    assert (
        records_df.select("refers_to")
        .dropna()
        .subtract(records_df.select("record_id"))
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_salvage_writes_recovered_records_and_gap_log(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(page_id, None, block.decode()) for page_id, block in enumerate(BLOCKS)],
        PAGES_SCHEMA,
    )
    write_archives(pages_df.coalesce(1), str(tmp_path / "crawl"))
    (archive_path,) = (tmp_path / "crawl").iterdir()
    data = bytearray(archive_path.read_bytes())
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == len(BLOCKS)
    third_entry = scan_entries(bytes(data))[2]
    data[third_entry.offset + 50] ^= 0xFF
    archive_path.write_bytes(data)

    records_df, gaps_df = salvage_archives(
        spark, str(tmp_path / "crawl"), str(tmp_path / "salvaged")
    )
    assert_same_rows(
        records_df.select(extract_page_id("record_id")), [(0,), (1,), (3,), (4,), (5,)]
    )
    assert_same_rows(
        gaps_df.drop("file"),
        [(third_entry.offset, third_entry.length, "corrupt member")],
    )

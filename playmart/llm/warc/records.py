"""Serialization, parsing and validation of individual WARC records."""

import base64
import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")

_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_HEADER_FIELD = re.compile(r"([!-9;-~]+):[ \t]*([^\r\n]*)")
_LINE_FOLD = re.compile(r"\r\n[ \t]+")
# Try a small read that covers typical headers, then fall back to the maximum header size.
_HEADER_BYTES = (2048, 1 << 22)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when archive data fails validation. The message identifies the failed check."""


@dataclass(frozen=True)
class Record:
    """A WARC record: headers keyed by lowercase name, and the content block."""

    headers: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[bytes | None, bytes]:
        """Split the block into the HTTP head (None for non-HTTP blocks) and the raw payload as transferred."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, self.block
        head, _, payload = self.block.partition(_BLANK_LINE)
        return head, payload

    def has_block_digest(self) -> bool:
        """Return whether the record has a supported block digest, which `parse_record` will have verified."""
        return parse_digest(self.headers.get("warc-block-digest", ""))[0] is not None


def labelled_sha1(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def parse_digest(labelled_digest: str) -> tuple[str, str] | tuple[None, None]:
    """Parse a base32 or hex digest into (algorithm, hex value). Return (None, None) for unsupported formats."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        size = hashlib.new(algorithm).digest_size
        value = value.rstrip("=")
        if len(value) == 2 * size and re.fullmatch("[0-9a-f]+", value):
            return algorithm, value
        if len(value) == (8 * size + 4) // 5 and re.fullmatch("[a-z2-7]+", value):
            return (
                algorithm,
                base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
            )
    return None, None


def format_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to `headers`."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_sha1(block),
        "Content-Length": len(block),
    }
    head = "".join(f"\r\n{name}: {value}" for name, value in fields.items())
    return b"".join([b"WARC/1.1", head.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(
    read: Callable[[int, int], bytes], start: int, max_bytes: int
) -> tuple[Record, int]:
    """Parse the record at `start` using `read(offset, length)` and return it with its end offset.

    Raises `CorruptRecordError` if validation fails.
    """
    head = _read_head(read, start)
    headers = _parse_headers(head)
    block_start = start + len(head) + len(_BLANK_LINE)
    length = int(headers["content-length"])
    if read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("wrong length")
    if length > max_bytes:
        raise CorruptRecordError("too large")
    block = read(block_start, length)
    algorithm, expected = parse_digest(headers.get("warc-block-digest", ""))
    if algorithm and hashlib.new(algorithm, block).hexdigest() != expected:
        raise CorruptRecordError("wrong digest")
    return Record(headers, block), block_start + length + len(_BLANK_LINE)


def _read_head(read: Callable[[int, int], bytes], start: int) -> bytes:
    for size in _HEADER_BYTES:
        head, blank_line, _ = read(start, size).partition(_BLANK_LINE)
        if not VERSION_LINE.match(head):
            raise CorruptRecordError("no version line")
        if blank_line:
            return head
    raise CorruptRecordError("broken header")


def _parse_headers(head: bytes) -> dict[str, str]:
    fields = [
        _HEADER_FIELD.fullmatch(line)
        for line in _LINE_FOLD.sub(" ", head.decode(errors="replace")).split("\r\n")[1:]
    ]
    if not all(fields):
        raise CorruptRecordError("broken header")
    names = [field[1].lower() for field in fields]
    headers = {name: field[2].rstrip() for name, field in zip(names, fields)}
    # A truncated header merges with the next record's header, producing duplicate fields.
    if any(names.count(name) != 1 for name in _REQUIRED_HEADERS) or not re.fullmatch(
        "[0-9]{1,18}", headers["content-length"]
    ):
        raise CorruptRecordError("broken header")
    return headers

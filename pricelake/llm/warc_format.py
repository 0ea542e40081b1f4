"""WARC records (ISO 28500), each compressed as a gzip member of its own."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# The first bytes of a gzip member that uses deflate.
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8192


class WarcRecord(NamedTuple):
    """A WARC record with its byte range in the compressed file. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode_member(headers: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Encode a WARC record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join([_VERSIONS[-1], lines.encode(), b"\r\n", block, _BLANK_LINE])
    return zlib.compress(record, level, _GZIP_WINDOW)


def read_records_in_range(
    file: BinaryIO, start: int, stop: int
) -> Iterator[WarcRecord]:
    """Yield each record that starts in the byte range [start, stop), even if it ends past `stop`.

    The gzip magic bytes can occur by chance, so a candidate is accepted only if it decompresses to
    a WARC header and a block of the declared length, with a valid checksum. The same checks skip
    corrupt members. A nested archive stored uncompressed inside a record is indistinguishable from
    the outer archive.
    """
    position = start
    while (position := _find_next_magic(file, position, stop)) is not None:
        record = _read_record_at(file, position)
        if record:
            yield record
        position += record.length if record else 1


def _find_next_magic(file: BinaryIO, start: int, stop: int) -> int | None:
    for position in range(start, stop, _READ_BYTES):
        file.seek(position)
        index = file.read(min(_READ_BYTES, stop - position) + len(GZIP_MAGIC) - 1).find(
            GZIP_MAGIC
        )
        if index >= 0:
            return position + index
    return None


def _read_record_at(file: BinaryIO, offset: int) -> WarcRecord | None:
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    while not decompressor.eof:
        chunk = file.read(_READ_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or (
            len(content) >= len(_VERSIONS[0]) and not content.startswith(_VERSIONS)
        ):
            return None

    raw_headers, _, body = bytes(content).partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or int(content_length) > len(body):
        return None
    if body[int(content_length) :].lstrip().startswith(_VERSIONS):
        raise ValueError(
            "an archive can be split only if each record is a gzip member of its own"
        )
    member_length = file.tell() - len(decompressor.unused_data) - offset
    return WarcRecord(offset, member_length, headers, body[: int(content_length)])

"""Write web pages to WARC archives and read archives of any size in parallel."""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.clock import utc_now
from pricelake.llm.joins import join_aggregate
from pricelake.llm.task_files import resolve_filesystem
from pricelake.llm.texts import SLICE_BYTES, slice_batches, sanitise_text
from pricelake.llm.warc_format import WarcRecord, encode_member, read_records_in_range
from pricelake.storage.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_BUFFER_BYTES = 1 << 20

# Maps reader output columns to the WARC headers they are copied from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "page_id": "page-id",
}


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to archives in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID is written as a response and the others as revisit records. A null `html` becomes an empty
    payload and a null `url` becomes `about:blank`. Pages with a null ID are always responses, and
    duplicate input rows are not dropped.
    """
    payload = sanitise_text("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        sanitise_text("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"))
    )
    records = join_aggregate(pages, originals, "content", "left")
    members = records.mapInArrow(
        partial(_encode_member_batches, utc_now()), "member binary"
    )
    # Spark's text writer preserves raw bytes, and its commit protocol makes task retries safe. The
    # NUL line separator restores the trailing zero byte that was stripped from each gzip member.
    members.select(F.col("member").cast("string")).write.text(
        folder, "none", lineSep="\0"
    )


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read the archives at `path` in splits of `split_bytes`, returning one row per record.

    The columns are the gzip member's `path`, `offset` and `length`; the headers `record_id`,
    `record_type`, `url`, `date`, `refers_to` and `page_id`; and `payload`, `payload_bytes` and
    `payload_digest` (base32 SHA-1). Corrupt records are skipped. The result is empty if there are
    no files.
    """
    files = spark.read.format("binaryFile").load(path).filter(F.col("length") > 0)
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    splits = files.select("path", start_offsets.alias("start"))
    schema = (
        f"path string, offset long, length long, {' string, '.join(_HEADER_COLUMNS)} string, "
        "payload binary, payload_bytes long, payload_digest string"
    )
    repartitioned = splits.repartition(max(splits.count(), 1))
    records = repartitioned.mapInArrow(partial(_read_splits, split_bytes), schema)
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return `page_id`, payload size and digest, type and `refers_to` per response or revisit.

    A revisit inherits the size and digest of the response it references, and `refers_to` becomes
    that response's `page_id`. All three are null if the response is missing from `records`.
    """
    payload_cols = ["payload_bytes", "payload_digest"]
    header_cols = ["record_id", "record_type", "refers_to", "page_id"]
    index = materialize(records.select(*header_cols, *payload_cols))
    responses = index.filter(F.col("record_type") == "response")
    targets = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_cols
    )
    revisits = (
        index.filter(F.col("record_type") == "revisit")
        .select("page_id", "record_type", F.col("refers_to").alias("record_id"))
        .join(targets.distinct(), "record_id", "left")
    )
    pages = revisits.unionByName(responses.drop("refers_to"), allowMissingColumns=True)
    return pages.select("page_id", *payload_cols, "record_type", "refers_to")


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{content_hash.hex()}').urn}>"


def _encode_member_batches(
    date: datetime, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    timestamp = f"{date:%Y-%m-%dT%H:%M:%SZ}"
    for batch in slice_batches(batches, "payload"):
        members = (_encode_page_member(timestamp, **page) for page in batch.to_pylist())
        # A gzip member ends with its uncompressed size, whose last byte is zero below 16 MiB.
        # If that byte is nonzero, append an empty member so the row still ends in zero.
        zero_terminated = (
            member + _EMPTY_MEMBER if member[-1] else member for member in members
        )
        yield pa.record_batch({"member": [member[:-1] for member in zero_terminated]})


def _encode_page_member(
    timestamp: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    content: bytes,
    original: int | None,
) -> bytes:
    is_revisit = None not in (page_id, original) and page_id != original
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, content),
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original, content) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD.format(len(payload)).encode()
    return encode_member(headers, http_head if is_revisit else http_head + payload)


def _read_splits(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        path = unquote(split["path"])
        start = split["start"]
        filesystem, file_path = resolve_filesystem(path)
        with io.BufferedReader(
            filesystem.open_input_file(file_path), _BUFFER_BYTES
        ) as file:
            pending, pending_bytes = [], 0
            for record in read_records_in_range(file, start, start + split_bytes):
                pending.append(record)
                pending_bytes += record.length + len(record.block)
                if pending_bytes >= SLICE_BYTES:
                    yield _records_to_batch(path, pending)
                    pending, pending_bytes = [], 0
            if pending:
                yield _records_to_batch(path, pending)


def _records_to_batch(path: str, records: list[WarcRecord]) -> pa.RecordBatch:
    payloads = [record.payload for record in records]
    headers = {
        column: pa.array([record.headers.get(name) for record in records], pa.string())
        for column, name in _HEADER_COLUMNS.items()
    }
    return pa.record_batch(
        {
            "path": [path] * len(records),
            "offset": [record.offset for record in records],
            "length": [record.length for record in records],
            **headers,
            "payload": payloads,
            "payload_bytes": [len(payload) for payload in payloads],
            "payload_digest": [_payload_digest(payload) for payload in payloads],
        }
    )

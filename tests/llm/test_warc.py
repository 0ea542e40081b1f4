import base64
import gzip
import hashlib
import io
import random

import pyarrow.parquet as pq
import pytest

from pricelake.llm.queries import warc_round_trip
from pricelake.llm.warc import read_warc, resolve_revisits, write_warc
from pricelake.llm.warc_format import GZIP_MAGIC, encode_member, read_records_in_range
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def brute_force(pages, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    original_ids = {payload: page_id for page_id, payload in sorted(payloads)}
    for page_id, payload in sorted(payloads):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            len(payload) >= min_revisit_bytes and original_ids[payload] != page_id
        )
        revisit_fields = (
            ("revisit", original_ids[payload]) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *revisit_fields


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 100, 8192, 10**6])
def test_each_record_is_read_by_exactly_one_split(split_bytes):
    # Synthetic false record boundaries, stored uncompressed: magic bytes and non-record gzip members.
    rng = random.Random(0)
    false_boundaries = [
        GZIP_MAGIC * 5,
        gzip.compress(b"not a record"),
        gzip.compress(b"WARC/1.1\r\nx\r\n\r\n"),
    ]
    blocks = [*false_boundaries, b"", rng.randbytes(20_000), b"last"]
    members = [
        encode_member({"WARC-Type": "resource"}, block, level=0) for block in blocks
    ]
    corrupt_member = encode_member({}, b"damaged")[:-6] + b"\xff" * 6
    archive = b"".join([*members[:3], corrupt_member, *members[3:], members[4][:500]])
    records = [
        record
        for start in range(0, len(archive), split_bytes)
        for record in read_records_in_range(
            io.BytesIO(archive), start, start + split_bytes
        )
    ]
    assert [record.payload for record in records] == blocks
    assert [archive[record.offset :][: record.length] for record in records] == members


def test_rejects_multiple_records_in_one_gzip_member():
    archive = gzip.compress(2 * gzip.decompress(encode_member({}, b"block")))
    with pytest.raises(ValueError, match="member of its own"):
        list(read_records_in_range(io.BytesIO(archive), 0, len(archive)))


def test_edge_case_pages_round_trip(spark, tmp_path):
    urls = [
        None,
        "http://example.org/a b\r\nWARC-Type: forged",
        "http://example.org/é?q=1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        "y" * (17 << 20),
    ]
    pages = [(i, urls[i % 3], text) for i, text in enumerate(texts)]
    pages += [pages[4], pages[14]]
    output_dir = tmp_path / "a folder 100%"
    df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA), "payload", "original"
    )
    write_warc(df, str(output_dir), min_revisit_bytes=4)

    records = read_warc(spark, str(output_dir), split_bytes=3000)
    assert sorted(resolve_revisits(records).collect()) == list(brute_force(pages, 4))
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.glob("part-*")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(pages)


def test_page_with_null_id_is_written_as_response(spark, tmp_path):
    write_warc(
        spark.createDataFrame([(None, "u", "p"), (1, "u", "p")], PAGES_SCHEMA),
        str(tmp_path / "a"),
    )
    actual = read_warc(spark, str(tmp_path / "a")).select(
        "page_id", "record_type", "url", "payload"
    )
    assert set(actual.collect()) == {
        (None, "response", "u", b"p"),
        (1, "response", "u", b"p"),
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none"))
    assert resolve_revisits(read_warc(spark, str(tmp_path / "none"))).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    pages = zip(*pq.read_table(f"{corpus_dir}/pages.parquet").to_pydict().values())
    assert sorted(warc_round_trip(spark, corpus_dir).collect()) == list(
        brute_force(pages)
    )

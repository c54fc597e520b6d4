"""Tests for reading and writing WARC archives. All pages are synthetic; some archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import random
import zlib
from io import BytesIO

import pytest
from pyspark.errors import PythonException

from plantflow.llm.queries import archived_pages
from plantflow.llm.warc import read_archives, resolve_revisits, write_archives
from plantflow.llm.warc_records import compress_record, digest, read_records
from tests.llm.corpus import stored_rows, with_clashing_columns
from tests.support import assert_same_rows, create_dataframe, values

PAGES_SCHEMA = "page_id long, url string, html string"


def round_trip_archives(spark, folder, rows, **options):
    write_archives(
        with_clashing_columns(
            create_dataframe(spark, PAGES_SCHEMA, rows), "payload", "original"
        ),
        str(folder),
        **options,
    )
    return read_archives(spark, str(folder))


def resource_record(block: bytes) -> bytes:
    return compress_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": digest(block)}, block
    )


def tampered_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(resource_record(b"second")).replace(old, new))


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_html = random.Random(1).randbytes(3 * 2**20).hex()
    rows = [
        *[
            (1, "http://a.example/1", warc_like_html),
            (9, "http://a.example/x y\r\nWARC-Type: x", warc_like_html),
        ]
        * 2,
        (None, None, warc_like_html),
        (-3, "", None),
        (2, "http://a.example/2", ""),
        (2**62, "http://a.example/ü", large_html),
    ]
    records = round_trip_archives(spark, tmp_path / "an odd 100% folder", rows)
    size = len(warc_like_html.encode())
    payload = warc_like_html.encode()
    assert_same_rows(
        records.select(
            "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload"
        ),
        [
            *[(1, "http://a.example/1", "revisit", 9, size, None)] * 2,
            *[
                (
                    9,
                    "http://a.example/x%20y%0D%0AWARC-Type:%20x",
                    "response",
                    None,
                    size,
                    payload,
                )
            ]
            * 2,
            (None, "about:blank", "response", None, size, payload),
            (-3, "about:blank", "revisit", 2, 0, None),
            (2, "http://a.example/2", "response", None, 0, b""),
            (
                2**62,
                "http://a.example/%C3%BC",
                "response",
                None,
                len(large_html),
                large_html.encode(),
            ),
        ],
    )
    assert set(values(records, "refers_to_record")) < {
        None,
        *values(records, "record_id"),
    }


def test_resolves_revisit_payloads_unless_response_is_missing(
    spark, tmp_path, large_tables
):
    rows = [
        (1, None, "é"),
        (2, None, "é"),
        (2, None, "é"),
        (3, None, None),
        (4, None, ""),
        (None, None, "alone"),
    ]
    records = round_trip_archives(
        spark, tmp_path / "warc", [*rows, (5, None, "lost"), (6, None, "lost")]
    )
    resolved_df = resolve_revisits(records.filter("page_id IS DISTINCT FROM 6"))
    expected = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert resolved_df.columns == records.columns
    assert_same_rows(resolved_df.select("page_id", "payload"), [*expected, (5, None)])


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")]
    records = round_trip_archives(spark, tmp_path / "warc", rows, min_revisit_bytes=3)
    assert_same_rows(
        records.select("page_id", "refers_to"),
        [(1, None), (2, None), (3, 4), (4, None)],
    )


def test_skewed_payload_is_distributed_across_archives(spark, tmp_path, large_tables):
    pages = spark.range(0, 4000, 1, 16).selectExpr(
        "id AS page_id", "'u' AS url", "string(id * (id % 2)) AS html"
    )
    write_archives(pages, str(tmp_path / "warc"))
    records = read_archives(spark, str(tmp_path / "warc"))
    assert values(records, "refers_to") == [None] * 2001 + [3998] * 1999
    assert max(values(records.groupBy("archive").count(), "count")) < 1500


def test_empty_input_returns_no_records_and_existing_folder_raises(spark, tmp_path):
    assert round_trip_archives(spark, tmp_path / "warc", []).collect() == []
    with pytest.raises(FileExistsError):
        round_trip_archives(spark, tmp_path / "warc", [(1, None, "a")])


def test_each_record_is_a_gzip_member_readable_from_its_offset(spark, tmp_path):
    rows = [(page_id, None, f"page {page_id}") for page_id in range(9)]
    for record in round_trip_archives(spark, tmp_path / "warc", rows).collect():
        data = (tmp_path / "warc" / record.archive.rpartition("/")[2]).read_bytes()
        member = zlib.decompressobj(wbits=31).decompress(data[record.offset :])
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            f"\r\n\r\npage {record.page_id}\r\n\r\n".encode()
        )


def test_records_are_read_lazily():
    file = BytesIO(
        resource_record(b"first") + resource_record(random.Random(1).randbytes(2**20))
    )
    assert next(read_records(file)).payload == b"first" and file.tell() < 2**16


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (tampered_record(b"second", b"sekond"), "block digest"),
        (
            tampered_record(b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"),
            "payload digest",
        ),
        (tampered_record(b"Length: 6", b"Length: 5"), "Content-Length"),
        (tampered_record(b"Length: 6", b"Length: 700"), "Content-Length"),
        (tampered_record(b"Length: 6", b"Length: -6"), "Content-Length"),
        (tampered_record(b"WARC/1.1", b"HTTP/1.1"), "not a WARC record"),
        (resource_record(b"second")[:-8] + bytes(8), "data check"),
        (resource_record(b"second")[:40], ""),
        (bytes(40_000), "header check"),
    ],
    ids=range(9),
)
def test_corrupt_record_is_reported_without_affecting_other_records(damaged, problem):
    first, second, third = read_records(
        BytesIO(resource_record(b"first") + damaged + resource_record(b"third"))
    )
    assert (first.payload, first.problem, third.payload, third.problem) == (
        b"first",
        None,
        b"third",
        None,
    )
    assert problem in second.problem


def test_parses_record_from_third_party_writer():
    block_digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: SHA-256:{block_digest}\r\ncontent-length:3"
    (record,) = read_records(
        BytesIO(gzip.compress(f"{header}\r\n\r\nabc\r\n\r\n".encode()))
    )
    assert (record.headers["warc-type"], record.payload, record.problem) == (
        "resource",
        b"abc",
        None,
    )


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        resource_record(b"first") + resource_record(b"second")[:-20]
    )
    records = read_archives(spark, str(tmp_path), strict=False)
    assert values(records, "problem") == [None, "the file ends inside a record"]
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()


def test_archived_sample_pages_match_reference(spark, small_folder):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in stored_rows(small_folder, "pages")
    }

    def build_expected_row(page_id, payload):
        canonical_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        type_fields = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_fields,
        )

    assert_same_rows(
        archived_pages(spark, small_folder),
        map(build_expected_row, payloads, payloads.values()),
    )

"""Tests for WARC archives: lossless round trips, file format and selective record reads."""

import base64
import gzip
import hashlib
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, spark_partition_id

from jobtally.llm.queries import web_archive_round_trip
from jobtally.llm.statements import WEB_ARCHIVE_RECORDS_SQL
from jobtally.llm.warc import WarcArchive, coalesce_ranges
from tests.building import make_df, values
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_passage, run_reference_sql

PAGES_SCHEMA = "page_id bigint, url string, html string"
HUNDRED_BYTES = "é" * 50
URL = "http://a.example/"
# Each case is (page row, ID of the page it revisits or None). Two cases attempt WARC header injection.
CASES = [
    ((5, URL, HUNDRED_BYTES), 2),
    ((2, URL, HUNDRED_BYTES), None),
    ((2, URL, HUNDRED_BYTES), None),
    ((9, None, HUNDRED_BYTES), 2),
    ((None, URL, HUNDRED_BYTES), None),
    ((10, URL, "x" * 99), None),
    ((11, URL, "x" * 99), None),
    ((12, URL, None), None),
    ((13, f"{URL}\r\nWARC-Type: revisit", ""), None),
    ((14, URL, "\r\n\r\nWARC/1.1\r\n\r\n"), None),
    ((15, URL, generate_passage(400_000, 1)), None),
]


def make_crawler_record(
    record_type: str, record_id: int, block: bytes, *extra_headers: str
) -> bytes:
    """Build a synthetic record in the older WARC/1.0 format, as a crawler would write it."""
    base_headers = (
        f"WARC-Type: {record_type}",
        f"warc-record-id:<urn:{record_id}>",
        f"WARC-Target-URI: {URL}{record_id}",
    )
    lines = (
        "WARC/1.0",
        *base_headers,
        "Content-Type: application/http",
        f"Content-Length: {len(block)}",
        *extra_headers,
    )
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_archive(spark, folder, content: bytes) -> WarcArchive:
    (folder / "records").mkdir()
    (folder / "records" / "crawl 1.warc.gz").write_bytes(content)
    return WarcArchive(spark, str(folder))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "with space"


@pytest.fixture(scope="module")
def archive(spark, folder):
    pages = make_df(spark, PAGES_SCHEMA, [page for page, _ in CASES]).coalesce(2)
    archive = WarcArchive(spark, str(folder))
    archive.write(
        pages.withColumns({"payload": lit(1), "record_id": lit(2)}), file_bytes=1_200
    )
    return archive


def test_pages_round_trip(archive):
    actual = values(
        archive.read_pages(archive.index()),
        "page_id",
        "payload",
        "refers_to",
        "record_type",
    )
    assert Counter(actual) == Counter(
        (
            page_id,
            (html or "").encode(),
            original_id,
            "revisit" if original_id else "response",
        )
        for (page_id, _, html), original_id in CASES
    )


def test_selected_revisit_resolves_payload_from_unselected_response(archive):
    selected = archive.index().filter("page_id IN (9, 10)")
    actual = values(archive.read_pages(selected), "page_id", "url", "payload")
    assert actual == [(9, None, HUNDRED_BYTES.encode()), (10, URL, b"x" * 99)]


def test_skewed_revisits_are_resolved_across_multiple_partitions(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(
        spark.range(6_000)
        .select("id", lit(URL), lit(HUNDRED_BYTES))
        .toDF("page_id", "url", "html")
    )
    pages = (
        archive.read_pages(archive.index())
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert (
        Counter((page.refers_to, page.payload.decode()) for page in pages)[
            0, HUNDRED_BYTES
        ]
        == 5_999
    )
    assert max(Counter(page.task for page in pages).values()) < 4_000


def test_files_are_readable_without_index(archive, folder):
    type_counts = Counter()
    files = list((folder / "records").iterdir())
    for file in files:
        data = gzip.decompress(file.read_bytes())
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and data[length : length + 4] == b"\r\n\r\n"
            )
            type_counts.update(re.findall(rb"\r\nWARC-Type: (\w+)", header))
            data = data[length + 4 :]
    assert len(files) > 2 and type_counts == {
        b"warcinfo": len(files),
        b"response": 9,
        b"revisit": 2,
    }


def test_indexes_and_selectively_reads_crawler_files(spark, tmp_path):
    payload = generate_passage(100_000, 1).encode()
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    digest = f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    records = [
        make_crawler_record("request", 1, b"GET / HTTP/1.1\r\n\r\n"),
        make_crawler_record("response", 2, http_header + payload, digest),
        make_crawler_record("response", 3, http_header + b"no digest"),
        make_crawler_record(
            "revisit", 4, http_header, digest, "WARC-Refers-To: <urn:2>"
        ),
        make_crawler_record("revisit", 5, http_header),
    ]
    archive = make_archive(spark, tmp_path, b"".join(map(gzip.compress, records)))
    archive.build_index()
    actual = values(
        archive.read_pages(archive.index().filter("record_id != 'urn:2'")),
        "url",
        "payload",
    )
    assert actual == [
        (f"{URL}3", b"no digest"),
        (f"{URL}4", payload),
        (f"{URL}5", None),
    ]


@pytest.mark.parametrize(
    ("copies", "stop", "message"), [(1, -5, "ends inside"), (2, None, "exactly one")]
)
def test_build_index_rejects_truncated_or_multi_record_gzip_member(
    spark, tmp_path, copies, stop, message
):
    archive = make_archive(
        spark,
        tmp_path,
        gzip.compress(make_crawler_record("response", 1, b"") * copies)[:stop],
    )
    with pytest.raises(PythonException, match=message):
        archive.build_index()


def test_read_fails_on_invalid_offset(archive):
    with pytest.raises(PythonException):
        archive.read_records(
            archive.index().withColumn("offset", col("offset") + 1)
        ).collect()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (0, 10), (12, 20), (30, 40), (40, 60), (60, 200)]
    assert list(coalesce_ranges(ranges, 5, 50)) == [ranges[:3], ranges[3:5], ranges[5:]]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(make_df(spark, PAGES_SCHEMA, []))
    assert archive.read_pages(archive.index()).collect() == []


def test_sample_matches_reference_sql(spark, sample):
    assert_same_rows(
        web_archive_round_trip(spark, sample),
        run_reference_sql(WEB_ARCHIVE_RECORDS_SQL, sample),
    )

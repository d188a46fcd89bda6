"""Read and write indexed web archives in the WARC 1.1 format.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and digest. Readers
select index rows with ordinary DataFrame operations. The selected byte ranges are sorted, nearby ranges are
coalesced into single reads, and the rest of the archive is skipped.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobtally.llm.batches import to_batches
from jobtally.llm.frames import JoinSalt, checkpoint_and_clean_shuffle, sanitize_text
from jobtally.operators.partitioning import broadcast_if_small, repartition_by_keys

_RECORD_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "original_record": pa.string(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _RECORD_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_CONTENT_SCHEMA = pa.schema(_RECORD_FIELDS | {"payload": pa.binary()})

# The WARC profile for a revisit with an unchanged payload, and the standard placeholder URI for a missing URL.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_SCAN_BYTES = 1 << 16


class WarcArchive:
    """A directory with WARC files in ``records`` and a Parquet ``index``, on storage shared by all executors.

    Each task attempt writes files under unique names, and Spark commits the index rows of only one attempt,
    so the index never references orphaned files from a lost executor.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = folder.rstrip("/")
        self._index = f"{self._folder}/index"
        records_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            folder, "records"
        )
        fs = records_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._records = fs.makeQualified(records_path).toUri().toASCIIString()

    def write(
        self,
        pages: DataFrame,
        *,
        min_revisit_bytes: int = 100,
        file_bytes: int = 1 << 30,
        date: datetime | None = None,
    ) -> None:
        """Write one record per row from ``page_id``, ``url`` and ``html``. The index must not already exist.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is written as a
        response and the others as revisits of it. Files roll over once they reach ``file_bytes``.

        Null or empty HTML becomes an empty payload, and long HTML is not truncated. Spaces, control characters
        and non-ASCII characters in a URL are percent-encoded in the record. Duplicate rows each get a record,
        with the same record ID. Rows that tie for the lowest ID, or have a null ID, are all responses. Other
        columns are ignored, and empty input produces an empty index.
        """
        payloads = pages.select(
            col("page_id").cast("long"),
            "url",
            sanitize_text("html").cast("binary").alias("payload"),
        )
        record_hash = md5(concat_ws(" ", "page_id", "payload_digest"))
        payloads = payloads.withColumn(
            "payload_digest", sha2("payload", 256)
        ).withColumn(
            "record_id",
            regexp_replace(
                record_hash,
                "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
                "urn:uuid:$1-$2-3$3-8$4-$5",
            ),
        )
        originals = checkpoint_and_clean_shuffle(
            payloads.where(
                col("page_id").isNotNull()
                & (octet_length("payload") >= min_revisit_bytes)
            )
            .groupBy("payload_digest")
            .agg(
                F.min(struct("page_id", "record_id")).alias("original"),
                count("*").alias("copies"),
            )
            .where("copies > 1")
        )
        original_record_id = when(
            col("page_id") > col("original.page_id"), col("original.record_id")
        )
        records = payloads.join(
            broadcast_if_small(originals, originals.count()), "payload_digest", "left"
        )
        timestamp = (
            (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        index = records.select(
            *payloads.columns, original_record_id.alias("original_record")
        ).mapInArrow(
            partial(_write_files, self._records, file_bytes, timestamp),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        index.write.parquet(self._index)

    def build_index(self) -> None:
        """Index the ``.warc.gz`` files that a crawler wrote to ``records``. The index must not already exist.

        Each file is streamed once by a single task, and its response and revisit records are indexed. Digests
        other than SHA-256 keep their algorithm prefix. The job fails if a file is truncated or is not compressed
        per record.
        """
        listing = self.spark.read.format("binaryFile").load(
            f"{self._folder}/records", pathGlobFilter="*.warc.gz"
        )
        filenames = listing.select(substring_index("path", "/", -1).alias("file"))
        filenames.mapInArrow(
            partial(_scan_files, self._records), from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(self._index)

    def index(self) -> DataFrame:
        """Return the index, with one row per record."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self._index
        )

    def read_records(
        self, index_rows: DataFrame, *, max_gap: int = 1 << 16, max_read: int = 1 << 22
    ) -> DataFrame:
        """Read the record for each of the given index rows. Revisits have a null ``payload``.

        Ranges at most ``max_gap`` bytes apart are coalesced into reads of up to ``max_read`` bytes. Files are
        split across tasks. The read fails if a record is corrupt or does not match its digest.
        """
        ranges = index_rows.selectExpr(
            "file", "offset", "length", f"offset div {max_read} AS stretch"
        )
        sorted_ranges = repartition_by_keys(
            ranges, "file", "stretch"
        ).sortWithinPartitions("file", "offset")
        return sorted_ranges.mapInArrow(
            partial(_read_files, self._records, max_gap, max_read),
            from_arrow_schema(_CONTENT_SCHEMA),
        )

    def read_pages(self, index_rows: DataFrame) -> DataFrame:
        """Like ``read_records``, but resolve each revisit to its response's payload and page ID (``refers_to``).

        A response is fetched once for all its revisits, even if it is not in ``index_rows``. The join is salted
        to spread the revisits of a heavily referenced response across tasks. A revisit whose response is missing
        from the archive has a null payload.
        """
        responses = self.read_records(index_rows.where("record_type = 'response'"))
        revisits = index_rows.where("record_type = 'revisit'")
        referenced_ids = revisits.selectExpr("original_record AS record_id").distinct()
        originals = self.read_records(
            self.index()
            .join(referenced_ids, "record_id", "left_semi")
            .dropDuplicates(["record_id"])
        )
        payloads = originals.selectExpr(
            "record_id AS original_record", "payload", "page_id AS refers_to"
        )
        salt = JoinSalt(revisits, "original_record")
        join_keys = ["original_record", "lane"]
        salted_revisits = repartition_by_keys(
            salt.deal(self.read_records(revisits).drop("payload"), "record_id"),
            *join_keys,
        )
        resolved = salted_revisits.join(
            salt.copy(payloads).hint("merge"), join_keys, "left"
        ).drop("lane")
        return responses.unionByName(resolved, allowMissingColumns=True)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, stop)`` byte ranges so that each group can be fetched in a single read."""
    group = []
    for start, stop in ranges:
        if group and (start - group[-1][1] > max_gap or stop - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, stop))
    if group:
        yield group


def _write_files(
    uri: str, file_bytes: int, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    pages = (page for batch in batches for page in batch.to_pylist())

    def write_records() -> Iterator[dict]:
        for first_page in pages:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            fs.create_dir(folder)
            with fs.open_output_stream(
                f"{folder}/{filename}.open", compression=None, buffer_size=1 << 20
            ) as stream:
                offset = stream.write(_build_warcinfo_record(filename, date))
                for page in chain([first_page], pages):
                    page["record_type"] = (
                        "revisit" if page["original_record"] else "response"
                    )
                    length = stream.write(
                        _build_page_record(page, page.pop("payload"), date)
                    )
                    yield page | {"file": filename, "offset": offset, "length": length}
                    offset += length
                    if offset >= file_bytes:
                        break
            fs.move(f"{folder}/{filename}.open", f"{folder}/{filename}")

    return to_batches(
        write_records(), _INDEX_SCHEMA, lambda entry: len(entry["url"] or "")
    )


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    return _serialize_record(
        "warcinfo", uuid.uuid4().urn, date, fields, b"format: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, payload: bytes, date: str) -> bytes:
    fields = {
        "WARC-Target-URI": quote(page["url"] or _PLACEHOLDER_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    if page["original_record"]:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{page['original_record']}>",
        }
        payload = b""
    return _serialize_record(
        page["record_type"],
        page["record_id"],
        date,
        fields,
        http_header + _BLANK_LINE + payload,
    )


def _serialize_record(
    record_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    required = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in (required | fields).items()),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compresslevel=4, mtime=0
    )


def _read_files(
    uri: str, max_gap: int, max_read: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)

    def iter_records() -> Iterator[dict]:
        for filename, entries in groupby(
            (entry for batch in batches for entry in batch.to_pylist()),
            itemgetter("file"),
        ):
            ranges = (
                (entry["offset"], entry["offset"] + entry["length"])
                for entry in entries
            )
            with fs.open_input_file(f"{folder}/{filename}") as file:
                for group in coalesce_ranges(ranges, max_gap, max_read):
                    base_offset = group[0][0]
                    data = file.read_at(group[-1][1] - base_offset, base_offset)
                    for start, stop in group:
                        yield _parse_record(
                            gzip.decompress(
                                data[start - base_offset : stop - base_offset]
                            )
                        )

    return to_batches(
        iter_records(), _CONTENT_SCHEMA, lambda record: len(record["payload"] or b"")
    )


def _scan_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)

    def iter_index_entries() -> Iterator[dict]:
        for filename in (
            filename for batch in batches for filename in batch["file"].to_pylist()
        ):
            with fs.open_input_stream(
                f"{folder}/{filename}", compression=None, buffer_size=1 << 22
            ) as stream:
                offset = 0
                for record, length in _iter_gzip_members(stream):
                    entry = _parse_record(record) | {
                        "payload": None,
                        "file": filename,
                        "offset": offset,
                        "length": length,
                    }
                    if entry["record_type"] in ("response", "revisit"):
                        yield entry
                    offset += length

    return to_batches(
        iter_index_entries(), _INDEX_SCHEMA, lambda entry: len(entry["url"] or "")
    )


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed content and compressed length of each gzip member in a stream."""
    data = b""
    while data := data or stream.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (data := data or stream.read(_SCAN_BYTES)):
                raise ValueError("a WARC file ends inside a record")
            chunks.append(decompressor.decompress(data))
            length += len(data) - len(decompressor.unused_data)
            data = decompressor.unused_data
        yield b"".join(chunks), length


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", 0))
    if not version.startswith("WARC/") or body[length:].strip():
        raise ValueError("a gzip member does not hold exactly one WARC record")
    digest = fields.get("warc-payload-digest")
    payload = None
    if fields["warc-type"] == "response":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
        if digest and not _verify_digest(payload, digest):
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    url = fields.get("warc-target-uri", _PLACEHOLDER_URL)
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": None if url == _PLACEHOLDER_URL else url,
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "original_record": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": digest and digest.removeprefix("sha256:"),
        "payload": payload,
    }


def _verify_digest(payload: bytes, labelled_digest: str) -> bool:
    """Return whether the payload matches a hex or Base32 digest such as ``sha1:...``."""
    algorithm, _, expected = labelled_digest.partition(":")
    actual = hashlib.new(algorithm.lower(), payload).digest()
    return expected.upper().rstrip("=") in (
        actual.hex().upper(),
        base64.b32encode(actual).decode().rstrip("="),
    )

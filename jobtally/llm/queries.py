"""Queries that run each text operator over a full table in ``data_dir``, replacing large outputs with digests.

The tables are ``documents`` (doc_id, text), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``conversations`` (conv_id, turn, role, text), each stored as a Parquet file or folder named ``<name>.parquet``.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length, regexp_replace, sha2, trim
from pyspark.sql.pandas.types import from_arrow_schema

from jobtally.llm.batches import to_batches
from jobtally.llm.byte_bpe import BytePairEncoding, tokenize
from jobtally.llm.chat import TAGGED_TEMPLATE, format_conversations, parse_tagged
from jobtally.llm.decontamination import flag_contaminated
from jobtally.llm.frames import configure_arrow_batch_size, sanitize_text
from jobtally.llm.html_text import extract_text
from jobtally.llm.licenses import scan_licenses
from jobtally.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from jobtally.llm.quality import evaluate_quality
from jobtally.llm.repeated_spans import remove_repeated_spans
from jobtally.llm.warc import WarcArchive
from jobtally.storage.folders import resolve_output_folder

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table and configure the session to send rows to Python in small Arrow batches."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression ratios, and whether it passes the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    ratio_cols = ("compression_ratio", "repetitive_share", "incompressible_share")
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", *ratio_cols
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a Jaccard similarity of at least 0.8 over four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occur earlier, and return word counts and a digest of each remaining text."""
    deduplicated_df = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    normalized_text = trim(
        regexp_replace(sanitize_text("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers, names and units."""
    flagged_df = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select(
        "doc_id", "contaminated", "item_ids", "coverage", "reparameterized"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document mentions or contains, with their offsets."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "license_findings"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoding = BytePairEncoding(spark, ranks_file)
    return tokenize(read_table(spark, data_dir, "documents"), encoding).select(
        "doc_id",
        "n_tokens",
        _digest_token_ids("token_ids").alias("ids_sha256"),
        sha2(encoding.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read them back, and return each record's metadata and payload digest."""
    archive = WarcArchive(spark, f"{resolve_output_folder(spark, out_dir)}/web_archive")
    archive.write(read_table(spark, data_dir, "pages"))
    return archive.read_pages(archive.index()).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and compute digests of the turns and the text in loss spans.

    Single-part conversations are hashed in the partition where they were formatted. Partial digests cannot be
    merged, so the examples of a multi-part conversation are reshuffled and streamed through one task in order.
    """
    examples_df = format_conversations(turns, TAGGED_TEMPLATE)
    multipart_df = (
        examples_df.where("is_cut")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "example")
    )
    combined_df = examples_df.where("NOT is_cut").union(multipart_df)
    return combined_df.mapInArrow(
        _digest_conversations, from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    )


def _digest_token_ids(ids_col: str) -> Column:
    @arrow_udf("string")
    def digest_udf(rows: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in rows
            ],
            pa.string(),
        )

    return digest_udf(ids_col)


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        (example for batch in batches for example in batch.to_pylist()),
        itemgetter("conv_id"),
    )
    return to_batches(
        (_digest_conversation(*group) for group in conversations),
        _CHAT_DIGEST_SCHEMA,
        lambda _: 128,
    )


def _digest_conversation(conv_id: int | None, examples: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for example in examples:
        formatted = example["formatted"]
        without_context = formatted[example["spans"][0]["start"] :]
        formatted_chars += len(without_context)
        for role, text in parse_tagged(without_context):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in filter(itemgetter("loss"), example["spans"]):
            text = TAGGED_TEMPLATE.unescape(
                formatted[span["text_start"] : span["text_stop"]]
            )
            loss_chars += len(text)
            loss_hash.update(text.encode())
    row_values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_CHAT_DIGEST_SCHEMA.names, row_values))

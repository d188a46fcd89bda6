"""Document quality rules based on word statistics and compression ratio bounds.

Prose has a predictable compression ratio for its length. Text that compresses much better is repetitive,
and text that compresses much worse is noise, such as encoded binaries. The document-level ratio detects
long-range repetition; fixed-size chunks detect repetitive and noisy sections whose ratios would cancel out.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from jobtally.llm.batches import TokenizedWords, mix_hash64, iter_batch_slices
from jobtally.llm.frames import sanitize_text, expand_struct

# (length in bytes, minimum ratio, maximum ratio), where the ratio is compressed size / uncompressed size.
# The bounds are just outside the range of clean Latin-script prose; other scripts need their own bands.
# The band is wider for short texts, which have little context, and for very long ones, which vary by subject.
COMPRESSION_BANDS = (
    (16, 0.90, 1.40),
    (64, 0.66, 1.15),
    (128, 0.60, 1.06),
    (256, 0.53, 0.86),
    (512, 0.50, 0.75),
    (1_024, 0.475, 0.67),
    (2_048, 0.45, 0.60),
    (4_096, 0.43, 0.55),
    (8_192, 0.40, 0.52),
    (16_384, 0.35, 0.50),
    (65_536, 0.30, 0.47),
    (1_048_576, 0.26, 0.45),
)

_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    compression_ratio double, least_ratio double, greatest_ratio double,
    repetitive_share double, incompressible_share double"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. ``bands`` are calibrated for zstandard at ``level``."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_pct: int = 20
    bands: Sequence[tuple[int, float, float]] = COMPRESSION_BANDS
    level: int = 3
    chunk_bytes: int = 2_048
    max_odd_share: float = 0.4

    def band(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratio for each size, interpolated on log length."""
        lengths, min_ratios, max_ratios = zip(*self.bands)
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(lengths), min_ratios), np.interp(
            log_sizes, np.log(lengths), max_ratios
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text: str = "text"
) -> DataFrame:
    """Add quality metrics, ``base_failed``, ``reason`` (the first failed rule) and ``kept`` to each document.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` the words covered by n-grams that repeat within the text. The two share
    columns are the fractions of bytes in chunks whose ratio is below and above its band. Requires no shuffle.

    Null and empty texts have zero counts and a null ratio, and fail with too few words. Long texts are not
    truncated. Rows are evaluated independently, so ids, ties and duplicate rows do not affect the result. Other
    columns pass through unless their names collide with an output column. Empty input produces empty output.
    """

    @arrow_udf(_METRICS_SCHEMA)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(texts[row_slice], rules)
                for row_slice in iter_batch_slices(texts)
            ]
        )

    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_pct * col(
        "n_words"
    )
    reason = (
        when(too_short, "too_few_words")
        .when(too_many_repeats, "repeated_words")
        .when(col("compression_ratio") < col("least_ratio"), "repetitive")
        .when(col("compression_ratio") > col("greatest_ratio"), "incompressible")
        .when(
            col("repetitive_share") + col("incompressible_share") > rules.max_odd_share,
            "odd_chunks",
        )
    )
    result_cols = {
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return expand_struct(docs, metrics_udf(sanitize_text(text))).withColumns(
        result_cols
    )


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = TokenizedWords(texts)
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    metrics = {
        "n_words": words.counts,
        "word_chars": np.bincount(
            words.row, pc.utf8_length(words.values).to_numpy(), len(texts)
        ).astype(np.int64),
        "n_symbols": [
            len(data) - len(data.translate(None, _SYMBOLS)) for data in encoded_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(data) for data in encoded_texts],
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
    }
    return pa.record_batch(
        metrics | _compute_compression_metrics(encoded_texts, rules)
    ).to_struct_array()


def _count_duplicate_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedWords, window_size: int) -> np.ndarray:
    starts = words.window_starts(window_size)
    doc_scoped_hashes = words.window_hashes(window_size)[starts] ^ mix_hash64(
        words.row[starts].astype(np.uint64)
    )
    _, window_ids, occurrences = np.unique(
        doc_scoped_hashes, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[occurrences[window_ids] > 1]
    covered_mask = np.zeros(len(words.row), bool)
    for offset in range(window_size):
        covered_mask[repeated_starts + offset] = True
    return np.bincount(words.row[covered_mask], minlength=len(words.counts))


def _compute_compression_metrics(
    encoded_texts: list[bytes], rules: QualityRules
) -> dict[str, np.ndarray | pa.Array]:
    # Omit the frame's magic number and content size so that header overhead distorts short texts' ratios less.
    zstd_params = zstandard.ZstdCompressionParameters.from_level(
        rules.level, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False
    )
    compress = zstandard.ZstdCompressor(compression_params=zstd_params).compress

    def compute_sizes_and_ratios(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        raw_sizes = np.array([len(buffer) for buffer in buffers])
        return raw_sizes, np.array(
            [len(compress(buffer)) for buffer in buffers]
        ) / np.maximum(raw_sizes, 1)

    sizes, ratios = compute_sizes_and_ratios(encoded_texts)
    chunk_bytes = rules.chunk_bytes
    chunks = [
        data[offset : offset + chunk_bytes]
        for data in encoded_texts
        for offset in range(0, len(data), chunk_bytes)
    ]
    chunk_sizes, chunk_ratios = compute_sizes_and_ratios(chunks)
    doc_indices = np.repeat(np.arange(len(encoded_texts)), -(-sizes // chunk_bytes))

    def compute_byte_fraction(chunk_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            doc_indices, chunk_sizes * chunk_mask, len(encoded_texts)
        ) / np.maximum(sizes, 1)

    (min_ratios, max_ratios), (chunk_min_ratios, chunk_max_ratios) = rules.band(
        sizes
    ), rules.band(chunk_sizes)
    return {
        "compression_ratio": pa.array(ratios, mask=sizes == 0),
        "least_ratio": min_ratios,
        "greatest_ratio": max_ratios,
        "repetitive_share": compute_byte_fraction(chunk_ratios < chunk_min_ratios),
        "incompressible_share": compute_byte_fraction(chunk_ratios > chunk_max_ratios),
    }

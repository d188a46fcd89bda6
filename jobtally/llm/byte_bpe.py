"""Byte-level BPE implemented as a tree reduction.

Encoded texts form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``, with the empty list as identity.
A text is recursively split in half until the chunks are short, then their tokens are joined. A join re-encodes
only a window around the split point, so no single step processes a long text, even one that is a single word.

Tokens outside the window are provably unchanged when each window boundary meets two conditions:

1. The pre-tokenization regex splits the text on each side of the boundary independently of the other side. It
   only looks past a run of same-class characters at contractions and at the end of whitespace.
2. The window's outermost token is unchanged by re-encoding. A token sequence is the BPE encoding of its text
   if and only if each adjacent pair is (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), and
   every pair then lies within one of the three encodings being concatenated.
"""

import base64
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from jobtally.llm.frames import MAX_BROADCAST_BYTES, optimization_barrier, sanitize_text

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex: splits a text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters with the Unicode White_Space property, and the contraction prefixes in SPLIT_PATTERN.
_WHITESPACE_PATTERN = (
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)
_WHITESPACE_END_RE = re.compile(f"{_WHITESPACE_PATTERN}(?!{_WHITESPACE_PATTERN}{{2}})")
_CONTRACTION_RE = re.compile("'[strvmld]")
# Enough tokens to cover the two full characters, and the three bytes, inspected next to a boundary.
_CONTEXT_SIZE = 8
_INITIAL_WINDOW_SIZE = 4


class TreeCodec:
    """Encodes and decodes individual texts. ``ranks`` is the content of a rank file, one base64 token per line."""

    def __init__(self, ranks: bytes, leaf_size: int = 2_048) -> None:
        if leaf_size < 1:
            raise ValueError("leaf_size must be positive")
        lines = (line.split() for line in ranks.splitlines() if line.strip())
        merges = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "leaves", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
        )
        self._encode_flat = encoding.encode_ordinary
        self._decode_flat = encoding.decode_bytes
        self._leaf_size = leaf_size

    def encode(self, text: str) -> list[int]:
        """Encode a text to token ids, without special tokens."""
        if len(text) <= self._leaf_size:
            return self._encode_flat(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token ids to bytes. Raises ``KeyError`` for an out-of-vocabulary id."""
        if len(ids) <= self._leaf_size:
            return self._decode_flat(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Combine the token ids of two texts into the encoding of their concatenation."""
        radius = _INITIAL_WINDOW_SIZE
        while True:
            start = next(
                (
                    i
                    for i in range(len(left) - radius, 0, -1)
                    if self._is_neutral(left, i)
                ),
                0,
            )
            stop = next(
                (i for i in range(radius, len(right)) if self._is_neutral(right, i)),
                len(right),
            )
            window = self._encode_flat(
                self._decode_flat(left[start:] + right[:stop]).decode()
            )
            if (start == 0 or window[0] == left[start]) and (
                stop == len(right) or window[-1] == right[stop - 1]
            ):
                return left[:start] + window + right[stop:]
            radius *= 2

    def _is_neutral(self, ids: list[int], index: int) -> bool:
        """Return whether pre-tokenization can safely restart at token ``index``."""
        next_bytes = self._decode_flat(ids[index : index + _CONTEXT_SIZE])
        if next_bytes[0] & 0xC0 == 0x80:
            return False
        prev_chars = self._decode_flat(
            ids[max(index - _CONTEXT_SIZE, 0) : index]
        ).decode(errors="ignore")[-3:]
        context = prev_chars + next_bytes.decode(errors="ignore")[:2]
        return not _CONTRACTION_RE.search(context) and not _WHITESPACE_END_RE.match(
            context, len(prev_chars) - 1
        )


class BytePairEncoding:
    """Column functions for a vocabulary that is read on the driver and broadcast to the executors.

    ``ranks_file`` defaults to the multilingual vocabulary in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_file: str | Path | None = None,
        leaf_size: int = 2_048,
    ) -> None:
        path = Path(ranks_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        if path.stat().st_size > MAX_BROADCAST_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        self._ranks = spark.sparkContext.broadcast(path.read_bytes())
        self._leaf_size = leaf_size

    def encode(self, text: str, *, verify: bool = False) -> Column:
        """Encode a text column to token ids (empty for null). With ``verify``, fail the job unless they round-trip."""
        ranks, leaf_size = self._ranks, self._leaf_size

        def encode_text(codec: TreeCodec, text: str) -> np.ndarray:
            ids = codec.encode(text)
            if verify and codec.decode(ids) != text.encode():
                raise ValueError("the tokens of a text do not decode to it")
            return np.array(ids, np.int32)

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = TreeCodec(ranks.value, leaf_size)
            for texts in batches:
                yield pa.array(
                    [encode_text(codec, value.as_py()) for value in texts],
                    pa.list_(pa.int32()),
                )

        return bpe_encode(sanitize_text(text))

    def decode(self, ids: str) -> Column:
        """Decode a token id column (empty for null). Returns bytes because a token may contain a partial character."""
        ranks, leaf_size = self._ranks, self._leaf_size

        @arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = TreeCodec(ranks.value, leaf_size)
            for rows in batches:
                id_lists = (
                    row.values.drop_null().to_numpy().tolist() if row.is_valid else []
                    for row in rows
                )
                yield pa.array(map(codec.decode, id_lists), pa.binary())

        return bpe_decode(ids)


def tokenize(
    docs: DataFrame,
    encoding: BytePairEncoding,
    *,
    text: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, checking that the tokens round-trip if ``verify`` is set.

    Null and empty texts have no tokens, long texts are not truncated, and special-token strings are encoded
    as ordinary text. Rows are encoded independently, so ids, ties and duplicates have no effect. Other columns
    pass through unless they share a name with an output column, and empty input produces empty output.
    """
    encoded_df = docs.withColumn(
        "token_ids", optimization_barrier(encoding.encode(text, verify=verify))
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))

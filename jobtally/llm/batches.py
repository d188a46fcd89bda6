"""Executor-side Arrow batch helpers: size-bounded slicing, word tokenization and n-gram hashing."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from xxhash import xxh3_64_intdigest

_SLICE_BYTES = 1 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices, each with at most 1 MiB of text excluding its last row."""
    sizes = pc.binary_length(texts).to_numpy()
    return map(slice, *find_run_boundaries((np.cumsum(sizes) - sizes) // _SLICE_BYTES))


def to_batches(
    rows: Iterable[dict], schema: pa.Schema, size_fn: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of about 1 MiB. ``size_fn`` returns the byte size of a row's large field."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size_fn(row) + 8 * len(schema)
        if buffered_bytes >= _SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def find_run_boundaries(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class TokenizedWords:
    """The flattened words of a batch of texts, split on ASCII whitespace (space and U+0009 to U+000D).

    ``values``, ``row`` and ``position`` have one entry per word; ``counts`` and ``first`` have one per text.
    """

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(word_lists.flatten(), "")
        self.values = word_lists.flatten().filter(is_nonempty)
        self.row = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        self.counts = np.bincount(self.row, minlength=len(texts))
        self.first = np.cumsum(self.counts) - self.counts
        self.position = np.arange(len(self.row)) - self.first[self.row]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the indices of the words that start a full window of ``width`` words."""
        return np.flatnonzero(self.position + width <= self.counts[self.row])

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word window starting at each word, truncated at the end of its text."""
        dict_encoded = self.values.dictionary_encode()
        unique_words = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )

        padded_indices = np.arange(len(self.row)) + self.row * width
        size = len(self.row) + len(self.counts) * width
        padded = np.zeros(size + width, np.uint64)
        hashes = np.zeros(size, np.uint64)
        padded[padded_indices] = word_hashes[dict_encoded.indices.to_numpy()]
        for offset in range(width):
            hashes *= GOLDEN_RATIO_64
            hashes += padded[offset : offset + size]
        return mix_hash64(hashes[padded_indices])

    def excerpts(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """For each ``i``, join the ``counts[i]`` words starting at index ``starts[i]`` with single spaces."""
        offsets = np.concatenate([[0], np.cumsum(counts)])
        words = self.values.take(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), words.cast(pa.string())),
            " ",
        )

"""Substring deduplication: remove long spans of words that occur earlier in the corpus.

The reference text is split into shards of bounded size. A suffix automaton is built for each shard and sent
to the tasks that stream documents through it. The matching statistics identify the spans to remove.

Matching every document against every shard would take quadratic time, so word windows are routed by their
anchor (minimizer), the minimum hash of their shorter n-grams. Identical windows have identical anchors. For
each repeated anchor, the surrounding words in its first document are added to the reference, and those in all
its documents are matched against that shard. An unmatched window may still duplicate one in the anchor's
second or a later document, so a second pass searches those few windows, using each as its own anchor. Hashes
are only used for routing: a word is removed only after an exact match in an automaton.
"""

import math
import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from jobtally.llm.batches import TokenizedWords, find_run_boundaries, iter_batch_slices
from jobtally.llm.frames import (
    MAX_BROADCAST_BYTES,
    checkpoint_and_clean_shuffle,
    join_skewed,
    unused_column_name,
    sanitize_text,
    expand_struct,
)
from jobtally.llm.suffix_automaton import (
    SuffixAutomaton,
    build_automaton,
    find_earliest_matches,
)
from jobtally.operators.partitioning import broadcast_if_small

# A passage is the ``text`` that begins at word ``start`` of a document. These columns define corpus order.
_POSITION_COLUMNS = ["doc", "variant", "start"]
_POSITION_SCHEMA = "doc bigint, variant int, start int"
_MAX_DOC_ID = 2**63 - 1

# Reserved token IDs: the separator between reference passages and the out-of-vocabulary token.
_SEPARATOR, _UNKNOWN, _FIRST_WORD = range(3)
# Per token: two 16-byte states, two 12-byte branches and a vocabulary offset. Per passage: its corpus position.
_BYTES_PER_TOKEN, _BYTES_PER_PASSAGE = 60, 84
_SHARDS_PER_SALT_BUCKET = 4


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 20,
    *,
    shard_words: int = 100_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also starts earlier in the input.

    Earlier means in a document with a smaller integer ID, or at a lower offset in the same document.
    Whitespace outside the removed spans is preserved. Adds ``n_words`` (the count before removal),
    ``n_removed``, and the maximal ``removed_spans`` as zero-based word offsets with an exclusive ``stop``.

    Null and empty texts are unchanged. Long texts are searched in full and spread across several shards.
    Null IDs sort last, and different texts with the same ID are ordered by hash. Duplicate rows count as one
    document, and each receives its result. Other columns pass through unless they share a name with an output
    column. Empty input produces empty output.
    """
    if min_words < 1 or shard_words < 1:
        raise ValueError("min_words and shard_words must be positive")
    doc = coalesce(col(doc_id).cast("bigint"), lit(_MAX_DOC_ID))
    variant = F.hash(sanitize_text(text))
    passages = docs.select(doc, variant, lit(0), sanitize_text(text)).toDF(
        *_POSITION_COLUMNS, "text"
    )

    first_pass = _find_repeated_spans(
        passages, min_words, math.ceil(0.4 * min_words), shard_words
    )
    second_pass = _find_repeated_spans(
        first_pass.filter("NOT repeated").select(*_POSITION_COLUMNS, "text"),
        min_words,
        min_words,
        shard_words,
    )
    repeats_by_doc = (
        first_pass.unionByName(second_pass).filter("repeated").groupBy("doc", "variant")
    )
    spans = repeats_by_doc.agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )

    temp_name = unused_column_name(docs)
    match_col = col(temp_name)
    joined = docs.join(
        spans.select(struct("*").alias(temp_name)),
        [match_col.doc == doc, match_col.variant == variant],
        "left",
    )
    return expand_struct(joined, _remove_spans(text, match_col.spans)).drop(temp_name)


def _find_repeated_spans(
    passages: DataFrame, width: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """Return spans from ``start`` to ``stop`` that are either ``repeated`` or unmatched, the latter with their ``text``."""
    routes = checkpoint_and_clean_shuffle(
        _route_windows_to_shards(passages, width, anchor_words, shard_words)
    )
    routed = passages.dropDuplicates(_POSITION_COLUMNS).join(routes, _POSITION_COLUMNS)
    schema = f"{_POSITION_SCHEMA}, home bigint, is_reference boolean, n_words int, text string"
    excerpts = checkpoint_and_clean_shuffle(
        routed.mapInArrow(partial(_extract_excerpts, width), schema)
    )
    schema = f"{_POSITION_SCHEMA}, stop int, repeated boolean, text string"
    return checkpoint_and_clean_shuffle(
        _join_automata(excerpts, shard_words).mapInArrow(
            partial(_match_bundles, width), schema
        )
    )


def _route_windows_to_shards(
    passages: DataFrame, width: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """Collect each passage's runs of windows with a repeated anchor, along with their reference's shard key (``home``)."""
    schema = f"anchor bigint, {_POSITION_SCHEMA}, first int, windows int, homes int"
    anchors = passages.mapInArrow(
        partial(_extract_anchors, width, anchor_words, shard_words), schema
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min("doc").alias("origin"),
        F.max("homes").alias("homes"),
        count("*").alias("occurrences"),
    )
    route = struct(
        "first",
        "windows",
        xxhash64("origin", pmod("anchor", "homes")).alias("home"),
        (col("doc") == col("origin")).alias("is_reference"),
    )
    repeated_anchors = join_skewed(
        anchors.drop("homes"), anchor_stats.filter("occurrences > 1"), "anchor"
    )
    return repeated_anchors.groupBy(*_POSITION_COLUMNS).agg(
        sort_array(collect_set(route)).alias("routes")
    )


def _join_automata(excerpts: DataFrame, shard_words: int) -> DataFrame:
    """Group ``excerpts`` into bundles of bounded size and join each to its shard's ``automaton``.

    Hot shards are salted into multiple bundles, which go to different tasks. The automata are broadcast if
    they are small enough; otherwise each is replicated only to the bundles that need it.
    """
    reference = excerpts.filter("is_reference")
    num_passages, num_words, text_bytes = reference.agg(
        count("*"), F.sum("n_words"), F.sum(octet_length("text"))
    ).first()
    num_shards = 1 + (num_words or 0) // shard_words
    size_bound = (
        (text_bytes or 0)
        + _BYTES_PER_TOKEN * (num_words or 0)
        + _BYTES_PER_PASSAGE * num_passages
    )

    sharded = excerpts.withColumn("shard", pmod("home", lit(num_shards)))
    automata = (
        sharded.filter("is_reference")
        .groupBy("shard")
        .applyInArrow(_build_shard_automaton, "shard bigint, automaton binary")
    )
    salt_counts = sharded.groupBy("shard").agg(
        ceil(F.sum("n_words") / (_SHARDS_PER_SALT_BUCKET * shard_words)).alias("lanes")
    )
    salt_counts = broadcast_if_small(salt_counts, num_shards)
    bundles = (
        sharded.join(salt_counts, "shard")
        .groupBy("shard", pmod(xxhash64(*_POSITION_COLUMNS), "lanes").alias("lane"))
        .agg(
            collect_list(struct(*_POSITION_COLUMNS, "is_reference", "text")).alias(
                "excerpts"
            )
        )
    )
    if size_bound <= MAX_BROADCAST_BYTES:
        return bundles.join(broadcast(checkpoint_and_clean_shuffle(automata)), "shard")
    replicated = automata.join(salt_counts, "shard").withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    return bundles.join(replicated.hint("merge"), ["shard", "lane"])


def _extract_anchors(
    width: int, anchor_words: int, shard_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share the same anchor occurrence."""
    for passages in _split_batches(batches):
        words = TokenizedWords(passages["text"])
        starts = words.window_starts(width)
        hashes = words.window_hashes(anchor_words).view(np.int64)
        min_hashes, min_positions = hashes[starts], starts
        for offset in range(1, width - anchor_words + 1):
            candidates = hashes[starts + offset]
            min_positions = np.where(
                candidates < min_hashes, starts + offset, min_positions
            )
            min_hashes = np.minimum(min_hashes, candidates)
        run_starts, run_stops = find_run_boundaries(min_positions)
        row = words.row[starts[run_starts]]
        yield pa.record_batch(
            {
                "anchor": min_hashes[run_starts],
                **{name: passages[name].take(row) for name in _POSITION_COLUMNS},
                "first": words.position[starts[run_starts]].astype(np.int32),
                "windows": (run_stops - run_starts).astype(np.int32),
                "homes": (1 + words.counts[row] // shard_words).astype(np.int32),
            }
        )


def _extract_excerpts(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text covered by each run of adjacent routes with the same shard key."""
    for passages in _split_batches(batches):
        words = TokenizedWords(passages["text"])
        row = np.repeat(
            np.arange(len(passages)), passages["routes"].value_lengths().to_numpy()
        )
        first_window, window_counts, shard_keys, is_reference = map(
            np.asarray, passages["routes"].flatten().flatten()
        )
        skipped_windows = first_window - (np.cumsum(window_counts) - window_counts)
        run_starts, _ = find_run_boundaries(row, shard_keys, skipped_windows)
        n_words = (np.add.reduceat(window_counts, run_starts) + width - 1).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                **_places(passages, row[run_starts], first_window[run_starts]),
                "home": shard_keys[run_starts],
                "is_reference": is_reference[run_starts],
                "n_words": n_words,
                "text": words.excerpts(
                    words.first[row[run_starts]] + first_window[run_starts], n_words
                ),
            }
        )


def _build_shard_automaton(shard: pa.Table) -> pa.Table:
    """Build an automaton over a shard's passages in corpus order and serialize it with their vocabulary and positions."""
    passages = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    words = TokenizedWords(passages["text"].combine_chunks())
    vocabulary = words.values.unique()
    automaton = build_automaton(_encode_words(words, vocabulary, _SEPARATOR))
    offsets = words.first + np.arange(len(passages))
    serialized = zstandard.compress(
        pickle.dumps(
            (tuple(automaton), vocabulary, offsets, passages.select(_POSITION_COLUMNS))
        ),
        1,
    )
    return pa.table({"shard": shard["shard"][:1], "automaton": [serialized]})


def _match_bundles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle, serialized in zip(batch["excerpts"], batch["automaton"]):
            yield _find_matching_spans(
                pa.RecordBatch.from_struct_array(bundle.values),
                serialized.as_py(),
                width,
            )


def _find_matching_spans(
    excerpts: pa.RecordBatch, serialized: bytes, width: int
) -> pa.RecordBatch:
    tables, vocabulary, offsets, reference = pickle.loads(
        zstandard.decompress(serialized)
    )
    words = TokenizedWords(excerpts["text"])
    starts = words.window_starts(width)
    row = words.row[starts]
    matches = find_earliest_matches(
        SuffixAutomaton(*tables), _encode_words(words, vocabulary, _UNKNOWN), width
    )
    match_starts = matches[starts + row + width - 1]

    reference_row = np.searchsorted(offsets, np.maximum(match_starts, 0), "right") - 1
    match_pos = _places(reference, reference_row, match_starts - offsets[reference_row])
    window_pos = _places(excerpts, row, words.position[starts])
    is_earlier = np.zeros(len(starts), bool)
    for name in reversed(_POSITION_COLUMNS):
        is_earlier = np.where(
            match_pos[name] == window_pos[name],
            is_earlier,
            match_pos[name] < window_pos[name],
        )
    is_repeated = (match_starts >= 0) & is_earlier

    # A window in its anchor's first document with no earlier match is a first occurrence and needs no second pass.
    run_starts, run_stops = find_run_boundaries(row, is_repeated)
    should_emit = (
        is_repeated[run_starts] | ~np.asarray(excerpts["is_reference"])[row[run_starts]]
    )
    run_starts, n_words = (
        run_starts[should_emit],
        (run_stops - run_starts + width - 1)[should_emit],
    )
    return pa.record_batch(
        {
            **{name: window_pos[name][run_starts] for name in _POSITION_COLUMNS},
            "stop": (window_pos["start"][run_starts] + n_words).astype(np.int32),
            "repeated": is_repeated[run_starts],
            "text": words.excerpts(
                starts[run_starts], np.where(is_repeated[run_starts], 0, n_words)
            ),
        }
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows] for batch in batches for rows in iter_batch_slices(batch["text"])
    )


def _places(
    passages: pa.RecordBatch | pa.Table, row: np.ndarray, position: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert passage rows and word offsets to corpus positions."""
    doc, variant, start = (passages[name].to_numpy()[row] for name in _POSITION_COLUMNS)
    return {
        "doc": doc,
        "variant": variant,
        "start": (start + position).astype(np.int32),
    }


def _encode_words(
    words: TokenizedWords, vocabulary: pa.Array, separator: int
) -> list[int]:
    """Encode words as token IDs, with a separator after each passage."""
    tokens = np.full(len(words.row) + len(words.counts), separator)
    token_ids = pc.add(pc.index_in(words.values, vocabulary), _FIRST_WORD)
    tokens[np.arange(len(words.row)) + words.row] = token_ids.fill_null(
        _UNKNOWN
    ).to_numpy()
    return tokens.tolist()


def _remove_spans(text: str, spans: Column) -> Column:
    @arrow_udf(
        f"`{text}` string, n_words bigint, n_removed bigint, removed_spans array<struct<start int, stop int>>"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        merged = [_merge_spans(doc_spans or ()) for doc_spans in spans.to_pylist()]
        results = {
            text: pa.array(map(_remove_spans_from_bytes, encoded, merged), pa.string()),
            "n_words": [len(_find_word_offsets(data or b"")) for data in encoded],
            "n_removed": [
                sum(stop - start for start, stop in doc_spans) for doc_spans in merged
            ],
            "removed_spans": pa.array(
                merged, pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
            ),
        }
        return pa.record_batch(results).to_struct_array()

    return remove_spans_udf(make_valid_utf8(text), spans)


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["stop"]))
        else:
            merged.append((span["start"], span["stop"]))
    return merged


def _find_word_offsets(data: bytes) -> np.ndarray:
    codes = np.frombuffer(b" " + data, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    return np.flatnonzero(is_space[:-1] > is_space[1:])


def _remove_spans_from_bytes(
    data: bytes | None, spans: list[tuple[int, int]]
) -> bytes | None:
    """Remove each span and its trailing whitespace, or its leading whitespace if the span ends the text."""
    if not spans:
        return data
    offsets = np.append(_find_word_offsets(data), len(data))
    boundaries = [0, *offsets[np.ravel(spans)], len(data)]
    remaining = b"".join(
        data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return remaining.rstrip() if boundaries[-2] == len(data) else remaining

"""Near-duplicate detection: cluster documents by the Jaccard similarity of their word shingles.

1. Compute SetSketch registers for each text. Texts with identical shingle sets collapse into one node.
2. Assign nodes with an identical band of registers to the same LSH bucket.
3. Pair each bucket member with the bucket's pivot only. Estimate each pair's similarity from the registers
   by maximum likelihood and, unless the estimate rules out a match, verify it on the full shingle sets.
4. A bucket whose members are now all in one cluster is resolved, regardless of its size. Members of the
   remaining buckets go through an exact prefix filter, which only pairs nodes from different clusters.

Buckets are never truncated, collected into a single task or expanded into all pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from jobtally.llm.batches import TokenizedWords, find_run_boundaries, iter_batch_slices
from jobtally.llm.frames import (
    ROWS_PER_SALT_BUCKET,
    JoinSalt,
    checkpoint_and_clean_shuffle,
    join_skewed,
    row_key,
    unused_column_name,
    sanitize_text,
)
from jobtally.llm.setsketch import LEVEL_DTYPE, JointLikelihood, compute_sketches
from jobtally.operators.components import find_connected_components
from jobtally.operators.partitioning import left_join_skewed


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. ``miss_rate`` is the LSH false-negative rate exactly at the threshold."""

    shingle_words: int = 5
    threshold_pct: int = 80
    band_registers: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.band_registers < 1
            or not 0 < self.threshold_pct <= 100
        ):
            raise ValueError(
                "shingles and bands must not be empty, and the threshold must be 1 to 100 per cent"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet ``miss_rate``."""
        collision_prob = (self.threshold_pct / 100) ** self.band_registers
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its cluster) and ``kept`` flag.

    Only ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text shorter than the shingle
    size yields one shingle; a null or empty text yields none and forms its own cluster. Long texts are not truncated.

    Rows are matched on text only: duplicate rows each produce an output row, and every row with its cluster's
    minimum id is ``kept``. A null id is the minimum only if the cluster has no non-null id. Other columns are
    ignored. Empty input produces empty output.
    """
    clusters_df = _assign_clusters(docs, similarity, doc_id, text)
    row_id = col("key.id")
    min_id = col("leader.id")
    return clusters_df.select(
        row_id.alias(doc_id),
        "n_shingles",
        min_id.alias("component_id"),
        row_id.eqNullSafe(min_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, as defined by ``cluster_near_duplicates``.

    Duplicate rows are kept once, and ties between texts with the same id are broken by the smaller hash. All
    columns pass through, regardless of their names.
    """
    key_col = unused_column_name(docs)
    representatives_df = (
        _assign_clusters(docs, similarity, doc_id, text)
        .filter("key = leader")
        .select(col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key(doc_id, text))
        .dropDuplicates([key_col])
        .join(representatives_df, key_col, "left_semi")
        .drop(key_col)
    )


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader``, the key of its cluster's representative row."""
    texts_df = docs.select(
        row_key(doc_id, text).alias("key"), sanitize_text(text).alias("text")
    )
    shingles = _hash_shingles(col("text"), similarity)
    sketches_df = checkpoint_and_clean_shuffle(
        texts_df.select(
            "key", _sketch_shingles(shingles, similarity).alias("set")
        ).select("key", "set.*")
    )

    first_row = F.min(struct(isnull("key.id").alias("unnamed"), "key")).alias("first")
    distinct_df = (
        sketches_df.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(first_row)
    )
    # Sort so that node ids are deterministic across task retries.
    nodes_df = checkpoint_and_clean_shuffle(
        distinct_df.sortWithinPartitions("digest").withColumn(
            "node", monotonically_increasing_id()
        )
    )

    members_df = checkpoint_and_clean_shuffle(_build_lsh_buckets(nodes_df, similarity))
    shingle_sets_df = checkpoint_and_clean_shuffle(
        nodes_df.join(members_df, "node", "left_semi")
        .join(texts_df.dropDuplicates(["key"]), col("first.key") == col("key"))
        .select("node", "n_shingles", "registers", shingles.alias("shingles"))
    )
    roots_df = _verify_and_merge_pairs(
        members_df.select("node", col("pivot").alias("other")),
        shingle_sets_df,
        similarity,
    )
    roots_df = _merge_unresolved_clusters(
        shingle_sets_df.join(
            _filter_unresolved_buckets(members_df, roots_df), "node", "left_semi"
        ),
        roots_df,
        similarity,
    )

    clustered_df = _add_cluster_id(nodes_df.select("node", "digest", "first"), roots_df)
    representatives_df = left_join_skewed(
        clustered_df,
        clustered_df.groupBy("class").agg(F.min("first")["key"].alias("leader")),
        ["class"],
    )
    return sketches_df.join(representatives_df, "digest", "left").select(
        "key", "n_shingles", coalesce("leader", "key").alias("leader")
    )


def _hash_shingles(text: Column, similarity: SimilarityConfig) -> Column:
    """Return the sorted, distinct shingle hashes of each text."""
    shingle_size = similarity.shingle_words

    def hash_slice(texts: pa.Array) -> pa.Array:
        words = TokenizedWords(texts)
        hashes = words.window_hashes(shingle_size).view(np.int64)
        stops = words.first + np.maximum(
            words.counts - shingle_size + 1, words.counts > 0
        )
        sorted_hashes = (
            np.sort(hashes[start:stop]) for start, stop in zip(words.first, stops)
        )
        return pa.array(
            [
                doc_hashes[find_run_boundaries(doc_hashes)[0]]
                for doc_hashes in sorted_hashes
            ],
            pa.list_(pa.int64()),
        )

    @arrow_udf("array<bigint>")
    def shingle_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                hash_slice(pc.ascii_lower(texts[row_slice]))
                for row_slice in iter_batch_slices(texts)
            ]
        )

    return shingle_udf(text)


def _sketch_shingles(shingles: Column, similarity: SimilarityConfig) -> Column:
    n_registers = similarity.bands * similarity.band_registers

    @arrow_udf("n_shingles bigint, digest binary, registers binary")
    def set_sketch_udf(shingle_sets: pa.Array) -> pa.Array:
        hashes = shingle_sets.flatten().to_numpy().view(np.uint64)
        counts = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        digests = [
            xxh3_128_digest(doc_hashes.tobytes())
            for doc_hashes in np.split(hashes, np.cumsum(counts)[:-1])
        ]
        registers = [
            sketch.tobytes() for sketch in compute_sketches(hashes, counts, n_registers)
        ]
        return pa.record_batch(
            {"n_shingles": counts, "digest": digests, "registers": registers}
        ).to_struct_array()

    return set_sketch_udf(shingles)


def _build_lsh_buckets(nodes_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of each multi-node ``bucket``, with its ``size`` and its minimum node id as ``pivot``."""
    band_bytes = similarity.band_registers * LEVEL_DTYPE.itemsize
    bands_df = nodes_df.select(
        "node", "registers", explode(lit(list(range(similarity.bands)))).alias("band")
    )
    band_values = substring("registers", col("band") * band_bytes + 1, band_bytes)
    members_df = bands_df.select("node", xxhash64("band", band_values).alias("bucket"))
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return join_skewed(members_df, buckets_df.filter("size > 1"), "bucket")


def _add_cluster_id(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return (
        df.join(roots_df, "node", "left")
        .withColumn("class", coalesce("root", "node"))
        .drop("root")
    )


def _filter_unresolved_buckets(members_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters. Two-node buckets are already fully checked."""
    clustered_df = _add_cluster_id(members_df.filter("size > 2"), roots_df)
    unresolved_df = (
        clustered_df.groupBy("bucket")
        .agg((F.min("class") != F.max("class")).alias("mixed"))
        .filter("mixed")
    )
    return join_skewed(members_df, unresolved_df, "bucket").select("node")


def _verify_and_merge_pairs(
    pairs_df: DataFrame,
    shingle_sets_df: DataFrame,
    similarity: SimilarityConfig,
    roots_df: DataFrame | None = None,
) -> DataFrame:
    """Verify candidate ``(node, other)`` pairs, merge the matches with any ``roots_df``, and return the cluster roots."""
    threshold_pct = similarity.threshold_pct
    pairs_df = pairs_df.filter("node != other").distinct()
    sketch_pairs_df = _join_pair_features(
        pairs_df, shingle_sets_df.select("node", "n_shingles", "registers")
    )
    size_cols = ("n_shingles", "other_n_shingles")
    candidates_df = sketch_pairs_df.filter(
        100 * least(*size_cols) >= threshold_pct * greatest(*size_cols)
    ).filter(_passes_sketch_filter(similarity))

    shingle_pairs_df = _join_pair_features(
        checkpoint_and_clean_shuffle(candidates_df.select("node", "other")),
        shingle_sets_df.select("node", "n_shingles", "shingles"),
    )
    overlap = size(array_intersect("shingles", "other_shingles")).cast("bigint")
    is_match = (100 + threshold_pct) * overlap >= threshold_pct * (
        col("n_shingles") + col("other_n_shingles")
    )
    edges_df = checkpoint_and_clean_shuffle(
        shingle_pairs_df.filter(is_match).select("node", col("other").alias("root"))
    )
    if roots_df is None:
        return find_connected_components(edges_df)
    return (
        roots_df
        if edges_df.isEmpty()
        else find_connected_components(edges_df.unionByName(roots_df))
    )


def _join_pair_features(pairs_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Join the features of both nodes. Salt the pivot side: a node has few pivots, but a pivot can be a hot key."""
    other_features_df = features_df.toDF(
        "other", *(f"other_{name}" for name in features_df.columns[1:])
    )
    salt = JoinSalt(pairs_df, "other")
    return (
        salt.deal(pairs_df, "node")
        .join(features_df, "node")
        .join(salt.copy(other_features_df), ["other", "lane"])
    )


def _passes_sketch_filter(similarity: SimilarityConfig) -> Column:
    """Reject pairs whose estimate is below the threshold and at least 1/``miss_rate`` times as likely as it."""
    threshold = similarity.threshold_pct / 100
    log_margin = -math.log(similarity.miss_rate)

    def decode_registers(registers: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(registers.to_pylist()), LEVEL_DTYPE).reshape(
            len(registers), -1
        )

    @arrow_udf("boolean")
    def is_candidate_udf(
        left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array
    ) -> pa.Array:
        likelihood = JointLikelihood(
            decode_registers(left),
            decode_registers(right),
            left_size.to_numpy(),
            right_size.to_numpy(),
        )
        estimate = likelihood.estimate()
        return pa.array(
            (estimate >= threshold)
            | (likelihood.log(estimate) - likelihood.log(threshold) < log_margin)
        )

    return is_candidate_udf(
        "registers", "other_registers", "n_shingles", "other_n_shingles"
    )


def _merge_unresolved_clusters(
    shingle_sets_df: DataFrame, roots_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find all cross-cluster matches in ``shingle_sets_df`` and merge them into ``roots_df``."""
    shingle_sets_df = checkpoint_and_clean_shuffle(shingle_sets_df)
    if shingle_sets_df.isEmpty():
        return roots_df
    postings_df = checkpoint_and_clean_shuffle(
        _build_prefix_postings(shingle_sets_df, similarity.threshold_pct)
    )
    hub_pairs_df = postings_df.filter(
        "n_shingles <= hub.reach AND hub.n_shingles <= reach"
    )
    roots_df = _verify_and_merge_pairs(
        hub_pairs_df.select("node", col("hub.node").alias("other")),
        shingle_sets_df,
        similarity,
        roots_df,
    )
    remaining_pairs_df = checkpoint_and_clean_shuffle(
        _generate_cross_cluster_pairs(_add_cluster_id(postings_df, roots_df))
    )
    return (
        roots_df
        if remaining_pairs_df.isEmpty()
        else _verify_and_merge_pairs(
            remaining_pairs_df, shingle_sets_df, similarity, roots_df
        )
    )


def _build_prefix_postings(shingle_sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Build prefix-filter postings: each node's shingles that could be the rarest one shared with a matching node.

    Such a pair shares at most ``rest`` shingles (that one and those after it in rarest-first order), which
    bounds the other node's size by ``reach``. This prunes texts that only share a passage before any pairing.
    A shingle's ``hub`` is its node with the most slack (``reach - n_shingles``), the likeliest match for the others.
    """
    node_shingles_df = shingle_sets_df.select(
        "node", "n_shingles", explode("shingles").alias("shingle")
    )
    shared_shingles_df = (
        node_shingles_df.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("holders"), "shingle"))
        .cast("bigint")
    )
    prefixes_df = (
        join_skewed(node_shingles_df, shared_shingles_df, "shingle")
        .withColumn("rest", suffix_length)
        .filter(f"100 * rest >= {threshold_pct} * n_shingles")
        .selectExpr(
            "shingle",
            "node",
            "n_shingles",
            f"(rest * {100 + threshold_pct}) div {threshold_pct} - n_shingles AS reach",
        )
    )
    shingle_stats_df = prefixes_df.groupBy("shingle").agg(
        count("*").alias("postings"),
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("widest"),
        F.max(
            struct(expr("reach - n_shingles AS spare"), "node", "n_shingles", "reach")
        ).alias("hub"),
    )
    postings_df = join_skewed(
        prefixes_df, shingle_stats_df.filter("postings > 1"), "shingle"
    )
    return postings_df.filter("smallest <= reach AND n_shingles <= widest").select(
        *prefixes_df.columns, "hub"
    )


def _generate_cross_cluster_pairs(postings_df: DataFrame) -> DataFrame:
    """Pair nodes outside each shingle's largest cluster with size-compatible nodes from other clusters.

    Postings of frequent shingles are salted to avoid skew, and each node outside the largest cluster is replicated to every salt bucket.
    """
    cluster_counts_df = postings_df.groupBy("shingle", "class").count()
    shingle_stats_df = cluster_counts_df.groupBy("shingle").agg(
        count("*").alias("classes"),
        F.max(struct("count", "class"))["class"].alias("largest"),
        ceil(F.sum("count") / ROWS_PER_SALT_BUCKET).alias("lanes"),
    )
    unresolved_df = join_skewed(
        postings_df.drop("hub"), shingle_stats_df.filter("classes > 1"), "shingle"
    )
    replicated_df = unresolved_df.filter("class != largest").withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    salted_df = unresolved_df.select(
        "shingle",
        pmod(xxhash64("node"), "lanes").alias("lane"),
        struct("node", "class", "n_shingles", "reach").alias("other"),
    )
    return (
        replicated_df.join(salted_df, ["shingle", "lane"])
        .filter("other.class = largest OR other.class < class")
        .filter("n_shingles <= other.reach AND other.n_shingles <= reach")
        .select("node", col("other.node").alias("other"))
        .distinct()
    )

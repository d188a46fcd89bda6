"""Tests for SetSketch properties and for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from jobtally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from jobtally.llm.queries import near_duplicates
from jobtally.llm.setsketch import JointLikelihood, merge, compute_sketches
from jobtally.llm.statements import NEAR_DUPLICATES_SQL
from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    generate_passage,
    generate_words,
    run_reference_sql,
    words_of,
)


def build_sketches(*sets: np.ndarray, registers: int = 256) -> np.ndarray:
    return compute_sketches(
        np.concatenate(sets), np.array([len(elements) for elements in sets]), registers
    )


def generate_random_elements(count: int) -> np.ndarray:
    return np.random.default_rng(count).integers(0, 2**64, count, np.uint64)


def brute_force_pair_classes(rows: list[tuple], shingle_size: int) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in words_of(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    expected = Counter()
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        min_doc_id = min(
            (
                row[0]
                for row, row_label in zip(rows, labels)
                if row_label == label and row[0] is not None
            ),
            default=None,
        )
        expected[doc_id, len(shingles), min_doc_id, doc_id == min_doc_id] += 1
    return expected


def apply_random_edits(words: list[str], n_edits: int, seed: object) -> str:
    rng, words = random.Random(str(seed)), list(words)
    for index in rng.sample(range(0, len(words), 5), n_edits):
        words[index] = rng.choice(("x", "y"))
    return " ".join(words)


@pytest.mark.parametrize("size", [2, 40, 50_000])
def test_merged_sketches_equal_sketch_of_union(size):
    union = generate_random_elements(size)
    left, right = build_sketches(union[: size * 3 // 4], union[size // 2 :])
    assert (merge(left, right) == build_sketches(union[::-1])[0]).all()


def test_empty_sketch_is_merge_identity():
    empty, non_empty = build_sketches(
        generate_random_elements(0), generate_random_elements(9)
    )
    assert (merge(empty, non_empty) == non_empty).all() and non_empty.all()


@pytest.mark.parametrize(
    ("left", "right", "shared"),
    [(900, 900, 800), (1000, 500, 500), (600, 900, 100), (50, 50, 0)],
)
def test_register_match_rate_and_estimate_approximate_jaccard_similarity(
    left, right, shared
):
    union = generate_random_elements(left + right - shared)
    left_sketch, right_sketch = build_sketches(
        union[:left], union[-right:], registers=4_096
    )
    estimate = JointLikelihood(
        left_sketch[None], right_sketch[None], np.array([left]), np.array([right])
    ).estimate()
    assert (left_sketch == right_sketch).mean() == pytest.approx(
        shared / len(union), abs=0.025
    )
    assert estimate[0] == pytest.approx(shared / len(union), abs=0.02)


def test_clusters_match_brute_force(spark):
    base = generate_words(120, "base")
    prefix = generate_passage(100, "core")
    chain = generate_words(400, "chain")
    long_doc = generate_words(250_000, "long")
    texts = [
        *(apply_random_edits(base, 1 + seed % 6, seed) for seed in range(150)),
        *(f"{prefix} {generate_passage(4 + seed % 40, seed)}" for seed in range(150)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(chain[:count]) for count in (12, 14, 17)),
        *(" ".join(long_doc), apply_random_edits(long_doc, 100, 0)),
        *(None, None, "", " ", "a b", "A\tB", "a b c", "É", "é"),
    ]
    random.Random(1).shuffle(texts)
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, "another text"),
        (None, prefix),
        (None, "alone"),
        (-5, prefix),
    ]
    result = cluster_near_duplicates(
        make_documents(spark, rows, "key", "node", "kept", "n_shingles")
    )
    assert Counter(values(result)) == brute_force_pair_classes(rows, 5)


def test_keeps_one_full_row_per_cluster(spark):
    text = generate_passage(60, 1)
    rows = [
        (2, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (None, text),
        (3, None),
        (4, None),
        (None, "alone"),
    ]
    deduplicated = drop_near_duplicates(make_documents(spark, rows, "key", "leader"))
    assert values(deduplicated) == [
        (*row, "key", "leader") for row in (rows[1], *rows[4:])
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_lsh_band_count_meets_target_false_negative_rate():
    assert (1 - 0.8**5) ** SimilarityConfig().bands <= 1e-6 and SimilarityConfig(
        threshold_pct=100
    ).bands == 1


def test_sample_matches_reference_sql(spark, sample):
    assert_same_rows(
        near_duplicates(spark, sample), run_reference_sql(NEAR_DUPLICATES_SQL, sample)
    )

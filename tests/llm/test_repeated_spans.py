"""Tests for the suffix automaton and repeated span removal against brute-force reference implementations."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from jobtally.llm import repeated_spans
from jobtally.llm.queries import repeated_span_removal
from jobtally.llm.repeated_spans import remove_repeated_spans
from jobtally.llm.statements import REPEATED_SPAN_REMOVAL_SQL
from jobtally.llm.suffix_automaton import build_automaton, find_earliest_matches
from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    generate_passage,
    run_reference_sql,
    words_of,
)

TOKENS = st.lists(st.integers(0, 2), max_size=40)


def compute_expected_words(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    seen, expected = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            removed.update(range(start, start + window_size) if window in seen else ())
            seen.add(window)
        expected.append([word for i, word in enumerate(words) if i not in removed])
    return expected


def assert_matches_brute_force(spark, texts, window_size, **options):
    result = remove_repeated_spans(
        make_documents(spark, list(enumerate(texts))[::-1]), window_size, **options
    )
    actual = [
        (words_of(text), n_words - n_removed)
        for _, text, n_words, n_removed, _ in values(result)
    ]
    assert actual == [
        (words, len(words)) for words in compute_expected_words(texts, window_size)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 6))
def test_automaton_finds_first_occurrence_of_each_window(reference, query, window_size):
    automaton = build_automaton(reference)
    expected = [
        bytes(reference).find(bytes(query[i : i + window_size]))
        for i in range(len(query) - window_size + 1)
    ]
    assert (
        find_earliest_matches(automaton, query, window_size)
        .clip(-1)[window_size - 1 :]
        .tolist()
        == expected
    )
    assert len(automaton.link) <= 2 * len(reference) + 1 and len(
        automaton.branch_keys
    ) <= 2 * len(reference)


def test_small_vocabulary_matches_brute_force_across_shards_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(repeated_spans, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(90))) for _ in range(120)]
    assert_matches_brute_force(
        spark, [*texts, " ".join(rng.choices("abc", k=2_000))], 9, shard_words=400
    )


def test_common_passages_and_long_texts_match_brute_force(spark):
    common = generate_passage(60, "common")
    long_text = generate_passage(120_000, "long")
    overlapping_texts = [
        f"{generate_passage(n % 30, n % 50)}\n{common}\t{generate_passage(n % 25, -n % 70)}"
        for n in range(300)
    ]
    assert_matches_brute_force(
        spark,
        [
            None,
            "",
            *overlapping_texts,
            long_text,
            f"new {long_text[999:]}",
            "a " * 21,
            "b " * 20,
        ],
        20,
    )


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    first = (1, "a b c d")
    second = (2, " x\n\na b c\ty  a b c d\n")
    rows = [
        first,
        first,
        second,
        second,
        (None, "b c d e"),
        (3, None),
        (4, ""),
        (5, "p q r s"),
        (5, "p q r t"),
    ]
    result = remove_repeated_spans(
        make_documents(spark, rows, "doc", "start", "spans", "n_words"), 3
    )
    row_counts = Counter(
        values(
            result.filter("doc_id IS DISTINCT FROM 5"),
            "doc_id",
            "text",
            "n_words",
            "start",
        )
    )
    assert row_counts == {
        (1, "a b c d", 4, "start"): 2,
        (2, " x\n\ny", 9, "start"): 2,
        (None, "e", 4, "start"): 1,
        (3, None, 0, "start"): 1,
        (4, "", 0, "start"): 1,
    }
    assert values(result.filter("doc_id = 5"), "n_removed") == [(0,), (3,)]
    assert result.filter("doc_id = 2").first().removed_spans == [(1, 4), (5, 9)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample):
    assert_same_rows(
        repeated_span_removal(spark, sample),
        run_reference_sql(REPEATED_SPAN_REMOVAL_SQL, sample),
    )

"""Tests for quality rules, using pure-Python reference counts and texts that each violate one rule."""

import base64
import random
from collections import Counter

from jobtally.llm.quality import evaluate_quality
from jobtally.llm.queries import document_quality
from tests.building import read_rows, values
from tests.llm.corpora import (
    make_documents,
    generate_passage,
    get_physical_plan,
    generate_words,
    words_of,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def generate_base64_noise(size: int) -> str:
    return base64.encodebytes(random.Random(size).randbytes(size)).decode()


def test_edge_case_rows_match_reference_counts(spark):
    texts = [
        None,
        "",
        " \n\t",
        "a\vb\fc\rd\x1ce\xa0f 😀 #<>",
        "x\nx\n \n \nx\r\n",
        "a " * 6,
        generate_passage(300_000, 1),
    ]
    rows = [
        *enumerate(texts),
        (6, texts[3]),
        (6, texts[3]),
        (None, "a b c d e a b c d e f"),
    ]
    result = evaluate_quality(
        make_documents(spark, rows, "kept", "n_words", "_", "reason")
    )
    assert Counter(values(result, "doc_id", "_", *COUNT_COLUMNS)) == Counter(
        (i, "_", *compute_reference_counts(t)) for i, t in rows
    )


def test_each_rule_reports_its_rejection_reason(spark):
    long_words = " ".join(f"{'spam' * 12}{number % 997}" for number in range(130))
    texts = {
        None: generate_passage(400, 1),
        "too_few_words": "too short",
        "repeated_words": generate_passage(20, 2) + f" {generate_passage(6, 3)}" * 2,
        "repetitive": long_words,
        "incompressible": generate_base64_noise(6_000),
        "odd_chunks": f"{long_words} {generate_base64_noise(4_500)}",
    }
    result = evaluate_quality(make_documents(spark, list(enumerate(texts.values()))))
    assert values(result, "doc_id", "reason", "kept") == [
        (i, reason, not reason) for i, reason in enumerate(texts)
    ]


def test_keeps_prose_of_any_length(spark):
    result = evaluate_quality(
        make_documents(
            spark,
            [
                (n, generate_passage(n, n))
                for n in (10, 30, 100, 1_000, 10_000, 300_000)
            ],
        )
    )
    assert values(result, "kept") == [(True,)] * 6


def test_rejects_prose_padded_with_filler_or_mixed_with_noise(spark):
    # Synthetic corrupted texts.
    padded = [
        " ".join(f"{word} |---|" for word in generate_words(count, count))
        for count in (100, 400, 1_600)
    ]
    noisy = [
        " ".join(
            f"{generate_passage(8, line)} {line}"
            for line in generate_base64_noise(size).split()
        )
        for size in (600, 2_400, 9_600)
    ]
    result = evaluate_quality(make_documents(spark, list(enumerate(padded + noisy))))
    reasons = ["repetitive"] * 3 + ["incompressible"] * 3
    assert values(result, "doc_id", "reason") == list(enumerate(reasons))


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents(spark, [])).collect() == []


def test_filter_evaluates_udf_once_without_shuffle(spark):
    plan = get_physical_plan(
        evaluate_quality(make_documents(spark, [(1, "a")])).filter("kept")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sample_matches_reference_counts_and_keeps_high_quality_documents(
    spark, sample
):
    rows_by_doc_id = {
        row.doc_id: row for row in document_quality(spark, sample).collect()
    }
    expected = {
        doc["doc_id"]: compute_reference_counts(doc["text"])
        for doc in read_rows(sample, "documents")
    }
    assert {
        doc_id: tuple(row[name] for name in COUNT_COLUMNS)
        for doc_id, row in rows_by_doc_id.items()
    } == expected
    high_quality = [
        rows_by_doc_id[label["doc_id"]]
        for label in read_rows(sample, "labels")
        if label["quality"] == 1
    ]
    assert (
        sum(not row.kept and not row.base_failed for row in high_quality)
        <= len(high_quality) // 200
    )

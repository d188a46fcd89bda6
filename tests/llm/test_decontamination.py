"""Tests for decontamination, using synthetic questions: copies, reparameterized variants and near misses."""

import pytest

from jobtally.llm import decontamination
from jobtally.llm.decontamination import flag_contaminated
from jobtally.llm.queries import benchmark_contamination
from tests.building import make_df, read_rows, values
from tests.llm.corpora import make_documents, generate_passage, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and {3} walks {4} {2} to the same place. "
    "If {5} turns back after {6} {2}, how much farther does {7} have to walk?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ana", "12", "km", "Bo", "30", "Ana", "12", "Bo"
)
SHORT = "why is the lake green"
LONG = generate_passage(80, "item")
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT),
    (3, LONG),
    (4, None),
    (5, ""),
    (6, "so on"),
    (7, "1 2 3 4 5"),
]

# Each case is (document text, expected item IDs, expected reparameterized flag).
CASES = [
    (ORIGINAL_QUESTION, [1], False),
    (ORIGINAL_QUESTION.upper().replace(" ", "!! "), [1], False),
    (ORIGINAL_QUESTION.lower().replace(" ", "\n"), [1], False),
    (
        QUESTION_TEMPLATE.format(
            "Émile", "1,250.5", "miles", "Kit", "seven", "Émile", "1,250.5", "Kit"
        ),
        [1],
        True,
    ),
    (QUESTION_TEMPLATE.format("Cy", "4", "km", "Di", "9", "Ed", "4", "Flo"), [], False),
    (QUESTION_TEMPLATE.format("Cy", "4", "km", "Cy", "9", "Cy", "4", "Cy"), [], False),
    (QUESTION_TEMPLATE.format("Cy", "4", "km", "Di", "9", "Cy", "5", "Di"), [], False),
    (f"{generate_passage(200_000, 1)} {ORIGINAL_QUESTION} {SHORT}", [1, 2], False),
    (" ".join(LONG.split()[30:43]), [3], False),
    (" ".join(LONG.split()[30:42]), [], False),
    ("and so on 9 8 7 6 5 4", [], False),
    ("1," * 50_000, [], False),
    ("", [], False),
    (None, [], False),
]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_flags_contamination_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        *((doc_id, case[0]) for doc_id, case in enumerate(CASES)),
        (None, "clean"),
        (None, LONG),
        (None, LONG),
    ]
    flagged = flag_contaminated(
        make_documents(spark, rows, "key", "item_ids"),
        make_df(spark, ITEMS_SCHEMA, BENCHMARK),
    )
    expected = [
        (doc_id, bool(items), items, reparameterized, "key")
        for doc_id, (_, items, reparameterized) in enumerate(CASES)
    ]
    expected += [(None, False, [], False, "key")] + [
        (None, True, [3], False, "key")
    ] * 2
    assert (
        values(flagged, "doc_id", "contaminated", "item_ids", "reparameterized", "key")
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_flags_copies_of_items_with_many_numbers_and_names(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # Synthetic questions.
    items = [
        "What is the mean of 12, 15, 18, 22, 30, 41, 55, 60, 72, 81, 90, 95?",
        "Calculate (12 + 7) * 3 - 45 / 9 + 18 * 2 - 6.",
        "Which River Flows Through Vienna, Bratislava, Budapest And Belgrade?",
        "1 2 3 4 5",
        ORIGINAL_QUESTION,
        SHORT,
    ]
    copies = [
        (n, case_fn(item))
        for n, item in enumerate(items)
        for case_fn in (str, str.title, str.capitalize)
    ]
    negatives = [
        (-1, "Calculate (31 + 8) * 4 - 77 / 5 + 19 * 1 - 0."),
        (-2, "Ana Bo Cy Di Ed Flo Gus Hal Ivy Jo"),
    ]
    rows = [
        (n, f"{generate_passage(20, n)} {text} {generate_passage(20, text)}")
        for n, text in copies + negatives
    ]
    flagged = flag_contaminated(
        make_documents(spark, rows),
        make_df(spark, ITEMS_SCHEMA, list(enumerate(items))),
    )
    expected = [
        (-2, [], 0.0, False),
        (-1, [], 0.0, False),
        *((n, [n], 1.0, False) for n, _ in copies),
    ]
    assert (
        sorted(values(flagged, "doc_id", "item_ids", "coverage", "reparameterized"))
        == expected
    )


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            make_documents(spark, []), make_df(spark, ITEMS_SCHEMA, BENCHMARK)
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(
            make_documents(spark, [(1, ORIGINAL_QUESTION)]),
            make_df(spark, ITEMS_SCHEMA, []),
        )
        .first()
        .contaminated
    )


def test_flags_exact_matches_in_sample_with_few_false_positives(spark, sample):
    items = [item["text"] for item in read_rows(sample, "benchmark")]
    docs = read_rows(sample, "documents")
    exact_match_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item in (doc["text"] or "") for item in items)
    }
    result = benchmark_contamination(spark, sample)
    flagged_ids = {
        doc_id
        for doc_id, contaminated in values(result, "doc_id", "contaminated")
        if contaminated
    }
    assert (
        exact_match_ids <= flagged_ids
        and len(flagged_ids - exact_match_ids) <= len(docs) // 500
    )
    assert "Python" not in get_physical_plan(result)

"""Tests for license scanning on synthetic documents, with candidate pruning checked against brute force."""

import random
from itertools import pairwise

from jobtally.llm.license_templates import MIT, TEMPLATES
from jobtally.llm.licenses import normalize_words, read_templates, scan_licenses
from jobtally.llm.queries import document_licenses
from tests.building import read_rows, values
from tests.llm.corpora import make_documents, generate_passage


def dice_coefficient(left_text: str, right_text: str) -> float:
    left, right = (
        set(pairwise(normalize_words(text))) for text in (left_text, right_text)
    )
    return 2 * len(left & right) / (len(left) + len(right))


def best_dice_score(sentence: str, template_text: str) -> float:
    """Return the highest Dice score between a template and any candidate span of an unpunctuated sentence."""
    words = normalize_words(sentence)
    template_words = normalize_words(template_text)
    starts = {
        0,
        *(i for i in range(len(words)) if words[i : i + 2] == template_words[:2]),
    }
    stops = {
        len(words),
        *(i + 2 for i in range(len(words)) if words[i : i + 2] == template_words[-2:]),
    }
    spans = [
        (start, stop)
        for start in starts
        for stop in stops
        if len(template_words) > 3 or not start or stop == len(words)
    ]
    return max(
        dice_coefficient(" ".join(words[start:stop]), template_text)
        for start, stop in spans
    )


def test_identifies_every_template_embedded_in_document(spark):
    rows = [
        (n, f"{generate_passage(30, n)}.\n{text}\n{generate_passage(30, -n)}")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    actual = values(scan_licenses(make_documents(spark, rows)), "doc_id", "licenses")
    assert actual == [(doc_id, [name]) for doc_id, (name, _) in enumerate(TEMPLATES)]


def test_handles_license_variants_and_edge_case_rows(spark):
    commented = "\n".join(
        f" * {line}"
        for line in MIT.replace("THE AUTHORS", "EXAMPLE WIDGETS").splitlines()
    )
    cases = [
        (commented, ["MIT"]),
        (
            "Some words. This PROJECT is distributed under the MIT licence! More words.",
            ["MIT"],
        ),
        (
            f"{generate_passage(200_000, 1)}\nAll rights reserved.\nLicense: GPL-3.0",
            ["All-Rights-Reserved", "GPL-3.0"],
        ),
        ("This work is licensed under the Imaginary License.", []),
        ("They said that all rights reserved for the king had lapsed.", []),
        ("", []),
        (None, []),
    ]
    rows = [
        *((doc_id, text) for doc_id, (text, _) in enumerate(cases)),
        (None, MIT),
        (None, MIT),
    ]
    actual = values(
        scan_licenses(make_documents(spark, rows, "licenses", "dice")),
        "doc_id",
        "licenses",
        "dice",
    )
    assert (
        actual
        == [(n, names, "dice") for n, (_, names) in enumerate(cases)]
        + [(None, ["MIT"], "dice")] * 2
    )


def test_detects_notice_inside_longer_sentence(spark):
    # Synthetic sentences.
    cases = [
        (
            "",
            "This project is licensed under the MIT License",
            " - see the LICENSE file for details.",
            "MIT",
        ),
        (
            "Copyright (c) 2020 Acme Inc, ",
            "all rights reserved.",
            "",
            "All-Rights-Reserved",
        ),
        (
            "İstanbul 😀 maps, ",
            "all rights reserved",
            " until further notice.",
            "All-Rights-Reserved",
        ),
        (
            "Our maps are ",
            "released under CC BY-NC 4",
            " and cost nothing to use.",
            "CC-BY-NC-4.0",
        ),
        (
            f"{generate_passage(900, 1)} ",
            " ".join(normalize_words(MIT)),
            f" {generate_passage(900, 2)}",
            "MIT",
        ),
    ]
    scanned = scan_licenses(
        make_documents(spark, [(n, "".join(case[:3])) for n, case in enumerate(cases)])
    )
    actual = [
        [
            (row.text[start:stop], name, score)
            for name, score, start, stop in row.license_findings
        ]
        for row in sorted(scanned.collect())
    ]
    assert actual == [[(notice, name, 1.0)] for _, notice, _, name in cases]


def test_pruning_has_no_false_negatives(spark):
    rng = random.Random(1)
    templates = TEMPLATES[:40]
    texts = []
    for _, template_text in templates * 4:
        drop_rate = rng.uniform(0, 0.25)
        texts.append(
            " ".join(
                word
                for word in normalize_words(template_text)
                if rng.random() > drop_rate
            )
        )
    for row in scan_licenses(
        make_documents(spark, list(enumerate(texts))), templates
    ).collect():
        assert bool(row.licenses) == any(
            best_dice_score(row.text, template_text) >= 0.85
            for _, template_text in templates
        )
        for name, score, start, stop in row.license_findings:
            assert score in [
                dice_coefficient(row.text[start:stop], template_text)
                for template_name, template_text in templates
                if template_name == name
            ]


def test_detects_every_occurrence_of_repeated_notice(spark):
    line = "Licensed under the MIT License.\n"
    (row,) = scan_licenses(make_documents(spark, [(1, line * 20_000)])).collect()
    assert [finding.start for finding in row.license_findings] == list(
        range(0, 20_000 * len(line), len(line))
    )


def test_distinguishes_versions_of_full_licenses_loaded_from_directory(spark, tmp_path):
    clauses = [f"{generate_passage(10, seed)}." for seed in range(600)]
    (tmp_path / "Long-1.0.txt").write_text("\n".join(clauses[:560]))
    (tmp_path / "Long-2.0.txt").write_text("\n".join(clauses[40:]))
    abridged = " ".join(clauses[40:300] + clauses[310:])
    rows = [
        (1, f"{generate_passage(500, -1)}.\n{abridged}\n{generate_passage(500, -2)}"),
        (2, " ".join(clauses[:200])),
    ]
    full_doc, excerpt_doc = sorted(
        scan_licenses(make_documents(spark, rows), read_templates(tmp_path)).collect()
    )
    ((name, _, start, stop),) = full_doc.license_findings
    assert (name, full_doc.text[start:stop], excerpt_doc.licenses) == (
        "Long-2.0",
        abridged,
        [],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_detects_notices_in_sample(spark, sample):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    licenses_by_doc_id = dict(
        values(document_licenses(spark, sample), "doc_id", "licenses")
    )
    for doc in read_rows(sample, "documents"):
        text = doc["text"] or ""
        assert {notices[line] for line in text.split("\n") if line in notices} <= set(
            licenses_by_doc_id[doc["doc_id"]]
        )
        assert (
            not licenses_by_doc_id[doc["doc_id"]]
            or "licens" in text.lower()
            or "rights" in text.lower()
        )

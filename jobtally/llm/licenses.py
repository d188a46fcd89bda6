"""Licence detection: match text passages to licence templates by the Dice coefficient of word bigrams.

For two sets of sizes a and b, the coefficient is at most 2 min(a, b) / (a + b). This upper bound prunes the
search in two ways: a template is a candidate only if the full text contains enough of its bigrams, and a
passage is compared only with candidates of similar size. A passage is a sentence or line, or a sequence of
them up to twice the length the bound allows, counting repeated bigrams. Runtime therefore scales with text length.

A passage may also start mid-sentence at the template's first bigram, or end mid-sentence at its last bigram.
Splitting anywhere else could drop the word that identifies a different licence. Templates of up to three words
are prone to false positives, so their matches must start or end at a clause boundary.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, arrow_udf, sort_array

from jobtally.llm.frames import MAX_BROADCAST_BYTES, optimization_barrier, sanitize_text
from jobtally.llm.license_templates import TEMPLATES

# Words that vary between copies of a notice, mapped to a canonical form. An empty string drops the word.
_WORD_SYNONYMS = {
    **dict.fromkeys(("licenced", "released", "distributed", "available"), "licensed"),
    **dict.fromkeys(
        ("project", "software", "program", "library", "code", "file", "content"), "work"
    ),
    **dict.fromkeys(("a", "an", "the", "version", "v", "0", "http", "https"), ""),
    "licence": "license",
}
_WORD_RE = re.compile(r"[^\W\d_]+|\d+")
_SENTENCE_END_RE = re.compile(r"\n|[.!?;](?=\s)")
_CLAUSE_END_RE = re.compile(r"[^\w\s'’-]|\s-|-\s")
_CHANCE_BIGRAMS = 2
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "dice": pa.float64(),
            "start": pa.int32(),
            "stop": pa.int32(),
        }
    )
)


class _Template(NamedTuple):
    size: int
    length: int
    license: str
    bigrams: frozenset[tuple[str, str]]
    opening: tuple[str, str]
    closing: tuple[str, str]


class _Finding(NamedTuple):
    license: str
    dice: float
    start: int
    stop: int


def read_templates(folder: str | Path) -> list[tuple[str, str]]:
    """Read full licence texts from a folder with one file per licence, named after it (e.g. ``GPL-3.0.txt``)."""
    files = sorted(path for path in Path(folder).iterdir() if path.is_file())
    if sum(path.stat().st_size for path in files) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"the templates in {folder} are too large to send to every task"
        )
    return [
        (path.name.removesuffix(".txt"), path.read_text("utf-8", errors="replace"))
        for path in files
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_dice_pct: int = 85,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``license_findings`` and the distinct ``licenses`` found in each text. Requires no shuffle.

    ``templates`` are (licence name, template text) pairs. Each finding has the ``license``, its ``dice`` score,
    and the passage's ``start`` and ``stop`` offsets in code points. Overlapping passages are resolved by the
    highest count of shared minus differing bigrams, with ties broken by start offset, then licence name.

    Null and empty texts have no findings, and long texts are not truncated. Rows are scanned independently,
    so ids and duplicate rows do not affect the result. Other columns pass through unless their names collide
    with an output column. Empty input produces empty output.
    """
    if not 0 < min_dice_pct <= 100:
        raise ValueError("min_dice_pct must be 1 to 100")
    template_bigrams = {
        (name, tuple(pairwise(normalize_words(template_text))))
        for name, template_text in templates
    }
    parsed_templates = (
        _Template(
            len(set(bigrams)),
            len(bigrams),
            name,
            frozenset(bigrams),
            bigrams[0],
            bigrams[-1],
        )
        for name, bigrams in template_bigrams
        if bigrams
    )
    sorted_templates = sorted(parsed_templates, key=_template_size)
    vocabulary = frozenset().union(*(template.bigrams for template in sorted_templates))

    @arrow_udf("array<struct<license string, dice double, start int, stop int>>")
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_licenses(
                    value.as_py(), sorted_templates, vocabulary, min_dice_pct
                )
                for value in texts
            ],
            _FINDINGS_TYPE,
        )

    findings_df = docs.withColumn(
        "license_findings", optimization_barrier(scan_udf(sanitize_text(text)))
    )
    return findings_df.withColumn(
        "licenses", sort_array(array_distinct("license_findings.license"))
    )


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words and numbers, dropping punctuation and stop words and normalizing synonyms."""
    words = _WORD_RE.findall(text.lower())
    return list(filter(None, map(_WORD_SYNONYMS.get, words, words)))


def _template_size(template: _Template) -> int:
    return template.size


def _find_licenses(
    text: str, templates: list[_Template], vocabulary: frozenset, min_dice_pct: int
) -> list[_Finding]:
    matched_bigrams = vocabulary.intersection(pairwise(normalize_words(text)))
    candidates = [
        template
        for template in templates[
            : bisect_right(
                templates,
                len(matched_bigrams) * (200 - min_dice_pct) // min_dice_pct,
                key=_template_size,
            )
        ]
        if len(matched_bigrams & template.bigrams) * (200 - min_dice_pct)
        >= template.size * min_dice_pct
    ]
    if not candidates:
        return []
    sentence_index = _SentenceIndex(text)
    findings = []
    covered_mask = bytearray(len(text))
    for _, _, finding in sorted(
        match
        for template in candidates
        for match in sentence_index.similar(template, min_dice_pct)
    ):
        if covered_mask.find(1, finding.start, finding.stop) < 0:
            covered_mask[finding.start : finding.stop] = b"\1" * (
                finding.stop - finding.start
            )
            findings.append(finding)
    return sorted(findings, key=lambda finding: finding.start)


class _SentenceIndex:
    """Index of a text's bigram sequence, with the bigram range and character span of each sentence."""

    def __init__(self, text: str) -> None:
        boundaries = [
            0,
            *(match.end() for match in _SENTENCE_END_RE.finditer(text)),
            len(text),
        ]
        words_by_span = {
            span: words
            for span in pairwise(boundaries)
            if (words := normalize_words(text[slice(*span)]))
        }
        word_counts = np.array([len(words) for words in words_by_span.values()])
        self._spans = list(words_by_span)
        self._begins = np.cumsum(word_counts) - word_counts
        self._ends = np.cumsum(word_counts) - 1
        self._text, self._located = text, {}

        self._numbers: dict[tuple[str, str], int] = {}
        bigrams = pairwise(word for words in words_by_span.values() for word in words)
        self._bigrams = np.fromiter(
            (
                self._numbers.setdefault(bigram, len(self._numbers))
                for bigram in bigrams
            ),
            int,
        )
        # A bigram counts as distinct within a passage if its previous occurrence is before the passage start.
        sort_order = np.argsort(self._bigrams, kind="stable")
        repeat_indices = np.flatnonzero(np.diff(self._bigrams[sort_order]) == 0)
        self._last_seen = np.full(len(sort_order), -1)
        self._last_seen[sort_order[repeat_indices + 1]] = sort_order[repeat_indices]

    def similar(
        self, template: _Template, min_dice_pct: int
    ) -> Iterator[tuple[int, int, _Finding]]:
        """Yield the best and the shortest match at each start position as sortable ``(rank, start, finding)`` tuples."""
        in_template = np.isin(
            self._bigrams,
            [
                self._numbers[bigram]
                for bigram in template.bigrams
                if bigram in self._numbers
            ],
        )
        starts = np.union1d(self._begins, self._places(template.opening))
        ends = np.union1d(self._ends, self._places(template.closing) + 1)
        max_ends = np.minimum(
            starts + 2 * template.length * (200 - min_dice_pct) // min_dice_pct,
            len(in_template),
        )
        np.maximum.at(max_ends, starts.searchsorted(self._begins), self._ends)
        cumulative_hits = np.concatenate([[0], np.cumsum(in_template)])
        is_candidate = (cumulative_hits[max_ends] - cumulative_hits[starts]) * (
            200 - min_dice_pct
        ) >= template.size * min_dice_pct

        for first_word, max_end in zip(starts[is_candidate], max_ends[is_candidate]):
            window = slice(first_word, max_end)
            lengths = (
                ends[
                    ends.searchsorted(first_word) : ends.searchsorted(max_end, "right")
                ]
                - first_word
            )
            distinct_offsets = np.flatnonzero(self._last_seen[window] < first_word)
            total_sizes = template.size + distinct_offsets.searchsorted(lengths)
            overlaps = distinct_offsets[
                in_template[window][distinct_offsets]
            ].searchsorted(lengths)
            matches, ranks = (
                np.flatnonzero(200 * overlaps >= min_dice_pct * total_sizes),
                total_sizes - 3 * overlaps,
            )
            if (
                len(matches)
                and template.length <= _CHANCE_BIGRAMS
                and first_word
                and not self._ends_clause(first_word - 1)
            ):
                matches = matches[
                    [
                        self._ends_clause(first_word + length)
                        for length in lengths[matches]
                    ]
                ]
            for match_idx in (
                {matches[0], matches[ranks[matches].argmin()]} if len(matches) else ()
            ):
                start = self._span(first_word)[0]
                stop = self._span(first_word + lengths[match_idx])[1]
                dice = float(2 * overlaps[match_idx] / total_sizes[match_idx])
                yield int(ranks[match_idx]), start, _Finding(
                    template.license, dice, start, stop
                )

    def _places(self, bigram: tuple[str, str]) -> np.ndarray:
        return np.flatnonzero(self._bigrams == self._numbers.get(bigram, -1))

    def _ends_clause(self, word_idx: int) -> bool:
        if self._ends[self._ends.searchsorted(word_idx)] == word_idx:
            return True
        return bool(
            _CLAUSE_END_RE.search(
                self._text, self._span(word_idx)[1], self._span(word_idx + 1)[0]
            )
        )

    def _span(self, word_idx: int) -> list[int]:
        """Return a word's character span. A sentence's first and last words extend to its boundaries."""
        sentence_idx = self._ends.searchsorted(word_idx)
        if sentence_idx not in self._located:
            word_matches = _WORD_RE.finditer(self._text, *self._spans[sentence_idx])
            spans = [
                list(match.span())
                for match in word_matches
                for _ in normalize_words(match[0])
            ]
            spans[0][0], spans[-1][1] = self._spans[sentence_idx]
            self._located[sentence_idx] = spans
        return self._located[sentence_idx][word_idx - self._begins[sentence_idx]]

"""URL filtering by site rules and a blocklist, using only built-in DataFrame functions.

The blocklist may be far too large to broadcast, so a blocked Bloom filter of it is broadcast instead, which rules
out nearly all pages without a shuffle. Only candidate matches are shuffled to an exact hash join that removes
false positives.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_url_decode,
    when,
    xxhash64,
)

from jobtally.llm.frames import unused_column_name, sanitize_text, expand_struct

# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|dclid|msclkid|yclid|igshid|mc_cid|mc_eid|ref|ref_src)(=|$)"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each word of its block.
_WORDS_PER_BLOCK = 8
_BITS_PER_URL = 16
MAX_BLOCKS = 1 << 19


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks the paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    *,
    url: str = "url",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``rule``, ``listed`` and ``verdict`` columns for each URL.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked
    when its canonical URL equals that of a ``url`` in ``blocklist``. The Bloom filter has at most ``max_blocks``
    blocks of 64 bytes; exceeding its capacity sends more pages to the exact join but does not affect results.

    A URL that is null, empty or missing ``://`` gets an empty host and path and a null canonical URL, and is
    allowed; such URLs are ignored in the blocklist. Long URLs are not truncated. Each input row produces exactly
    one output row, regardless of duplicate pages or blocklist entries. Other columns pass through unless they
    share a name with an output column. An empty blocklist blocks nothing, and empty input produces empty output.
    """
    blocked_urls = blocklist.select(
        canonical_url(sanitize_text("url")).alias("entry")
    ).dropna()
    num_blocks = max(
        1,
        min(
            max_blocks,
            math.ceil(blocklist.count() * _BITS_PER_URL / (64 * _WORDS_PER_BLOCK)),
        ),
    )

    url_col = sanitize_text(url)
    url_parts = {
        "host": _extract_host(url_col),
        "path": _extract_url_part(url_col, 2),
        "canonical_url": canonical_url(url_col),
    }
    parsed = pages.withColumns(url_parts)
    temp_name = unused_column_name(parsed)
    probed = probe_bloom_filter(
        parsed,
        "canonical_url",
        build_bloom_filter(blocked_urls, num_blocks),
        num_blocks,
        temp_name,
    )
    bloom_misses = (
        probed.filter(~col(temp_name)).drop(temp_name).withColumn("listed", lit(False))
    )
    exact_lookup = (
        blocked_urls.distinct()
        .repartition(xxhash64("entry"))
        .toDF(temp_name)
        .hint("shuffle_hash")
    )
    bloom_hits = (
        probed.filter(col(temp_name))
        .drop(temp_name)
        .join(exact_lookup, col("canonical_url") == col(temp_name), "left")
    )
    flagged = bloom_misses.union(
        bloom_hits.withColumn("listed", col(temp_name).isNotNull()).drop(temp_name)
    )

    with_rules = expand_struct(
        flagged, _match_site_rule(rules, col("host"), col("path"))
    )
    return with_rules.withColumn(
        "verdict", coalesce("verdict", when(col("listed"), "block").otherwise("allow"))
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no ``://``.

    Removes the scheme, user info, default port, ``www.``, fragment, tracking parameters, dot segments, index page
    and trailing slash, decodes the path and sorts the query parameters.
    """
    host = regexp_replace(_extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443|:)?$", "")
    raw_path = _extract_url_part(url, 2)
    decoded_path = coalesce(
        try_url_decode(replace(raw_path, lit("+"), lit("%2B"))), raw_path
    )
    segments = F.filter(
        split(decoded_path, "/"), lambda segment: ~segment.isin("", ".")
    )
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), _resolve_path_segment
    )
    normalized_segments = when(
        decoded_path.contains("/.."), resolved_segments
    ).otherwise(segments)
    base_url = regexp_replace(
        concat_ws("/", host, normalized_segments), r"/index\.(html?|php)$", ""
    )
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), r"(?s)^(?=.)", "?")
    return when(url.contains("://"), concat(base_url, query))


def build_bloom_filter(keys: DataFrame, num_blocks: int) -> DataFrame:
    """Build a Bloom filter from a single-column DataFrame, with one row of ``words`` per non-empty ``block``."""
    key = col(keys.columns[0])
    hashed = keys.select(
        _block_index(key, num_blocks).alias("block"),
        _bit_pattern_hash(key).alias("pattern"),
    )
    return hashed.groupBy("block").agg(
        array(*map(bit_or, _bit_masks(col("pattern")))).alias("words")
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, num_blocks: int, output_col: str
) -> DataFrame:
    """Add the new boolean column ``output_col``, which is false only if ``key`` is definitely not in the filter."""
    block_struct = col(output_col)
    probed = df.join(
        broadcast(bloom_filter.select(struct("*").alias(output_col))),
        block_struct.block == _block_index(key, num_blocks),
        "left",
    )
    bit_checks = (
        block_struct.words[word].bitwiseAND(mask) != 0
        for word, mask in enumerate(_bit_masks(_bit_pattern_hash(key)))
    )
    return probed.withColumn(output_col, coalesce(reduce(and_, bit_checks), lit(False)))


def _block_index(key: Column | str, num_blocks: int) -> Column:
    """Map a key to a block by scaling the upper 32 bits of its hash to the number of blocks."""
    return shiftright(shiftrightunsigned(xxhash64(key), 32) * num_blocks, 32)


def _bit_pattern_hash(key: Column | str) -> Column:
    return xxhash64(lit("bits"), key)


def _bit_masks(pattern: Column) -> list[Column]:
    bits = (
        shiftright(pattern, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    )
    return [call_function("shiftleft", lit(1).cast("bigint"), bit) for bit in bits]


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(url, _URL_PARTS_PATTERN, group_index)


def _extract_host(url: Column) -> Column:
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def _resolve_path_segment(path: Column, segment: Column) -> Column:
    parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
    return when(segment == "..", parent).otherwise(array_append(path, segment))


def _match_site_rule(rules: Sequence[SiteRule], host: Column, path: Column) -> Column:
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule string, verdict string>")
    )

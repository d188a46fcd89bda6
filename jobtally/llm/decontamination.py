"""Benchmark decontamination that also detects questions rewritten with different numbers, names or units.

Texts are normalized to templates in which those tokens are replaced by typed placeholders (slots). Template
n-gram windows are hash-joined, and the matches between a document and a benchmark item are grouped by offset
into alignments. An alignment counts if its slot bindings are consistent: a value repeated in the item is also
repeated in the document, and distinct names stay distinct. Windows are also joined on their literal tokens, so
exact copies are detected regardless of how many tokens are slots. Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from jobtally.llm.frames import (
    MAX_BROADCAST_BYTES,
    checkpoint_and_clean_shuffle,
    row_key,
    unused_column_name,
    sanitize_text,
)
from jobtally.operators.partitioning import broadcast_if_small

# English number words, and units of money, length, weight, volume, time and temperature.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion""".split()
UNITS = """
    $ € £ ¥ % ° percent dollar dollars cent cents euro euros yen
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft yard
    yards mile miles mph mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    degree degrees celsius fahrenheit""".split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°]"
_NUMBER, _UNIT, _NAME = _SLOTS = ("<number>", "<unit>", "<name>")
_BYTES_PER_WINDOW, _BYTES_PER_TOKEN = 128, 16


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching a document to a benchmark item.

    A document matches if it covers ``coverage_pct`` percent of the item or quotes ``quoted_tokens`` tokens
    verbatim. An item shorter than ``window`` tokens forms a single window. To avoid false positives, items
    shorter than ``min_item_tokens`` are ignored, and windows in which under a quarter of the tokens are
    non-slot words only match verbatim.
    """

    window: int = 8
    min_item_tokens: int = 4
    coverage_pct: int = 70
    quoted_tokens: int = 13
    number_words: Sequence[str] = tuple(NUMBER_WORDS)
    units: Sequence[str] = tuple(UNITS)


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Flag documents that overlap with benchmark items.

    Adds ``contaminated``, the matched ``item_ids``, the maximum ``coverage``, and whether any match is
    ``reparameterized``.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. Matching ignores case, punctuation and
    whitespace, except that capitalised words are treated as names. Benchmark windows are broadcast if they are
    small enough, so that only matches are shuffled; otherwise a shuffle join is used.

    Null and empty texts on either side never match, and long texts are not truncated. Each row is evaluated on
    its own text, even if its id is null or duplicated; duplicate items count once. Other columns pass through
    unless they share a name with an output column. An empty benchmark flags nothing, and empty input gives
    empty output.
    """
    doc_key = row_key(doc_id, text)
    matches_df = checkpoint_and_clean_shuffle(
        _find_matches(
            docs_df.select(doc_key.alias("key"), sanitize_text(text).alias("text")),
            benchmark_df,
            config,
        )
    )
    per_doc_df = matches_df.groupBy("key").agg(
        sort_array(collect_set("item.id")).alias("item_ids"),
        F.max(col("covered") / col("n_tokens")).alias("coverage"),
        bool_or(col("covered") > col("quoted")).alias("reparameterized"),
    )
    temp_column = unused_column_name(docs_df)
    summary = col(temp_column)
    summary_df = broadcast_if_small(
        per_doc_df.select(struct("*").alias(temp_column)), matches_df.count()
    )
    output_columns = {
        "contaminated": summary.isNotNull(),
        "item_ids": coalesce(summary.item_ids, array()),
        "coverage": coalesce(summary.coverage, lit(0.0)),
        "reparameterized": coalesce(summary.reparameterized, lit(False)),
    }
    return (
        docs_df.join(summary_df, summary.key == doc_key, "left")
        .withColumns(output_columns)
        .drop(temp_column)
    )


def _find_matches(
    texts: DataFrame, benchmark_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each matching (document, item) pair with its counts of ``covered`` and ``quoted`` item tokens."""
    item_windows_df = checkpoint_and_clean_shuffle(
        _build_benchmark_windows(benchmark_df, config)
    )
    estimated_bytes = F.sum(
        octet_length("item_words")
        + _BYTES_PER_WINDOW
        + _BYTES_PER_TOKEN * size("kinds")
    )
    total_bytes, widths = item_windows_df.agg(
        estimated_bytes, collect_set(size("kinds"))
    ).first()
    item_windows_df = (
        broadcast(item_windows_df)
        if (total_bytes or 0) <= MAX_BROADCAST_BYTES
        else item_windows_df.hint("shuffle_hash")
    )

    templates_df = _add_token_patterns(texts, config).withColumn(
        "width", explode(lit(sorted(widths) or [config.window]))
    )
    hits_df = _build_ngram_windows(templates_df).select(
        "key", "hash", col("start").alias("doc_start"), "words"
    )
    hits_df = hits_df.join(item_windows_df, "hash")

    slots = arrays_zip(
        "kinds", split("item_words", " ").alias("was"), split("words", " ").alias("now")
    )
    token_positions = sequence("start", col("start") + size("kinds") - 1)
    # Keep higher-order functions out of the join stage, so that it computes ``words`` only for matching rows.
    hits_df = hits_df.select(
        "key", "item", "n_tokens", "start", "doc_start", "kinds", "item_words", "words"
    )
    alignments_df = hits_df.groupBy(
        "key", "item", "n_tokens", col("doc_start") - col("start")
    ).agg(
        _union_arrays(token_positions).alias("aligned"),
        _union_arrays(when(col("words") == col("item_words"), token_positions)).alias(
            "quoted"
        ),
        _union_arrays(F.filter(slots, lambda slot: slot.kinds.isNotNull())).alias(
            "bindings"
        ),
    )
    covered_positions = when(_is_consistent(col("bindings")), col("aligned")).otherwise(
        col("quoted")
    )
    return (
        alignments_df.groupBy("key", "item", "n_tokens")
        .agg(
            size(_union_arrays(covered_positions)).cast("long").alias("covered"),
            size(_union_arrays(col("quoted"))).alias("quoted"),
        )
        .filter(
            f"100 * covered >= {config.coverage_pct} * n_tokens OR quoted >= {config.quoted_tokens}"
        )
    )


def _add_token_patterns(texts: DataFrame, config: OverlapConfig) -> DataFrame:
    """Add lowercased ``tokens`` and a ``pattern`` in which numbers, units and names are replaced by placeholders."""

    def normalize_token(raw_token: Column, token: Column) -> Column:
        placeholder = when(token.isin(*config.units), _UNIT).otherwise(_NUMBER)
        return (
            when(token.isin(*config.units, *config.number_words), placeholder)
            .when(token < ":", _NUMBER)
            .when((raw_token != token) & raw_token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), _NAME)
            .otherwise(token)
        )

    return (
        texts.withColumn("written", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("tokens", transform("written", lambda word: lower(word)))
        .withColumn("pattern", zip_with("written", "tokens", normalize_token))
    )


def _build_ngram_windows(templates_df: DataFrame) -> DataFrame:
    """Explode texts into windows of ``width`` tokens with their ``start`` and ``words``, one row per join ``hash``.

    Every window has a row for the ``literal`` hash of its tokens. Windows with slots have a second row for the
    hash of their template.
    """
    last_start = size("pattern") - col("width") + 1
    tokens, pattern = (
        F.slice(column, "start", "width") for column in ("tokens", "pattern")
    )
    return (
        templates_df.withColumn(
            "start", explode(when(last_start > 0, sequence(lit(1), last_start)))
        )
        .withColumn("literal", xxhash64(tokens))
        .withColumn(
            "hash", explode(array_distinct(array("literal", xxhash64(pattern))))
        )
        .withColumn("words", array_join(tokens, " "))
    )


def _build_benchmark_windows(
    benchmark_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the distinct windows of all benchmark items, with their slot types in ``kinds``.

    Lowercase and uppercase variants are included because names cannot be detected in a single-case copy.
    """
    text = sanitize_text("text")
    case_variants_df = benchmark_df.select(
        row_key("item_id", "text").alias("item"),
        explode(array(text, lower(text), upper(text))).alias("text"),
    )
    templates_df = _add_token_patterns(case_variants_df, config).withColumn(
        "n_tokens", size("pattern").cast("long")
    )
    with_width_df = templates_df.withColumn(
        "width", least("n_tokens", lit(config.window)).cast("int")
    )
    slot_types = transform(
        F.slice("pattern", "start", "width"),
        lambda token: when(token.isin(*_SLOTS), token),
    )
    has_enough_literals = 4 * size(array_compact(slot_types)) <= 3 * col("width")
    return (
        _build_ngram_windows(
            with_width_df.filter(col("n_tokens") >= config.min_item_tokens)
        )
        .filter((col("hash") == col("literal")) | has_enough_literals)
        .select(
            "hash",
            "item",
            "n_tokens",
            "start",
            slot_types.alias("kinds"),
            col("words").alias("item_words"),
        )
        .distinct()
    )


def _union_arrays(arrays: Column) -> Column:
    """Aggregate a group's arrays into their distinct elements. Each group is limited to one document and one item."""
    return array_distinct(flatten(collect_set(arrays)))


def _is_consistent(bindings: Column) -> Column:
    """Check that each item value maps to a single document value and that distinct names stay distinct."""
    name_bindings = F.filter(bindings, lambda slot: slot.kinds == _NAME)
    is_single_valued = size(array_distinct(bindings.was)) == size(bindings)
    return is_single_valued & (
        size(array_distinct(name_bindings.now)) == size(name_bindings)
    )

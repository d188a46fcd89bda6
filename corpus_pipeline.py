"""Five-stage pipeline from raw documents to training tokens. Each stage reads the previous stage's full output.

Each stage's output is written to Parquet and read back, so losing an executor only recomputes part of one stage.
See the operators in ``jobtally.llm`` for how nulls, long texts, ties and duplicate rows are handled. Extra
columns pass through every stage regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from jobtally.llm.byte_bpe import BytePairEncoding, tokenize
from jobtally.llm.decontamination import flag_contaminated
from jobtally.llm.frames import configure_arrow_batch_size
from jobtally.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from jobtally.llm.quality import evaluate_quality
from jobtally.llm.queries import read_table
from jobtally.llm.repeated_spans import remove_repeated_spans
from jobtally.storage.folders import resolve_output_folder
from jobtally.storage.tables import store_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return evaluate_quality(_pack_rows(spark, docs)).filter("kept").select("document.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and drop duplicate rows."""
    similarity = SimilarityConfig(shingle_words=5, threshold_pct=80)
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, similarity)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 20 or more words that already occurred, dropping documents that lose all their words."""
    # Blank the text inside the struct: it is replaced below, so there is no need to shuffle a second copy.
    packed_df = _pack_rows(spark, docs).withColumn(
        "document", col("document").withField("text", lit(""))
    )
    deduped_df = remove_repeated_spans(packed_df, min_words=20)
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(col("n_removed") > 0, length).otherwise(document.n_chars)
        )
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    flagged_df = flag_contaminated(
        _pack_rows(spark, docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, verifying that the encoding round-trips."""
    configure_arrow_batch_size(spark)
    return tokenize(docs, BytePairEncoding(spark), verify=True).drop("text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_per_class),
    ("substring_dedup", cut_repeated_spans),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, write each output under its stage name, and return the last."""
    out_dir = resolve_output_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), out_dir, name)
    return docs


def _pack_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Select the id, the text and the full row as a struct, so operator output cannot overwrite input columns."""
    configure_arrow_batch_size(spark)
    return docs.select("doc_id", "text", struct("*").alias("document"))

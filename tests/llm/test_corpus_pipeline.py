"""End-to-end tests for the corpus pipeline, using synthetic documents that exercise every stage."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from jobtally.storage.tables import StoredTable
from tests.building import make_df, values
from tests.llm.corpora import make_documents, generate_passage

SHARED = generate_passage(60, "shared")
ITEM = generate_passage(18, "item")
TEXTS = {
    1: f"{generate_passage(80, 1)}\n{SHARED}",
    2: f"{generate_passage(80, 1)}\n{SHARED} more",
    3: f"{SHARED}\n{generate_passage(80, 3)}",
    4: f"{generate_passage(80, 4)} {ITEM}",
    5: SHARED,
    6: generate_passage(150_000, 6),
    7: "spam and eggs " * 40,
    8: "",
    9: None,
    None: generate_passage(50, 10),
}
CONFLICTING_COLUMNS = (
    "kept",
    "n_words",
    "n_removed",
    "contaminated",
    "document",
    "key",
)


def run_pipeline(spark, data_dir, rows):
    docs = make_documents(spark, rows, *CONFLICTING_COLUMNS).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.withColumn("lang", lit(None).cast("string")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "item_id bigint, text string", [(0, ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory, ranks):
    data_dir = tmp_path_factory.mktemp("corpus")
    run_pipeline(spark, data_dir, [*TEXTS.items(), (1, TEXTS[1])])
    return {
        name: StoredTable(spark, f"{data_dir}/out/{name}").read()
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_drops_expected_documents(stored):
    assert {
        name: [doc_id for (doc_id,) in values(docs, "doc_id")]
        for name, docs in stored.items()
    } == {
        "quality_rules": [1, 1, 2, 3, 4, 5, 6, None],
        "near_dedup": [1, 3, 4, 5, 6, None],
        "substring_dedup": [1, 3, 4, 6, None],
        "decontamination": [1, 3, 6, None],
        "byte_bpe": [1, 3, 6, None],
    }


def test_preserves_input_columns_with_conflicting_names(stored):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stored[name].columns == [
            "doc_id",
            "text",
            *CONFLICTING_COLUMNS,
            "n_chars",
            "lang",
        ]
    assert set(values(stored["byte_bpe"], *CONFLICTING_COLUMNS)) == {
        CONFLICTING_COLUMNS
    }


def test_token_ids_match_deduplicated_text(stored, flat):
    remaining = [
        (1, TEXTS[1]),
        (3, generate_passage(80, 3)),
        (6, TEXTS[6]),
        (None, TEXTS[None]),
    ]
    expected = [
        (doc_id, len(text), flat.encode_ordinary(text)) for doc_id, text in remaining
    ]
    assert values(stored["byte_bpe"], "doc_id", "n_chars", "token_ids") == expected


def test_empty_corpus_returns_no_rows(spark, tmp_path, ranks):
    assert run_pipeline(spark, tmp_path, []).collect() == []

"""Helpers for small test corpora. All texts, addresses and conversations in these tests are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

_SYLLABLES = "ba do fi gu ke lo mi nu pa ré sö tu vi wo zy an el or".split()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(num_words: int, seed: object) -> list[str]:
    """Generate synthetic words with a compression ratio similar to natural language."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_passage(num_words: int, seed: object) -> str:
    """Return the output of ``generate_words`` as a space-separated string."""
    return " ".join(generate_words(num_words, seed))


def make_documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]], *extra_cols: str
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions. Each extra column holds its own name."""
    docs_df = make_df(spark, "doc_id bigint, text string", rows).coalesce(3)
    return docs_df.withColumns({name: lit(name) for name in extra_cols})


def run_reference_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query over the text tables in a folder."""
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return pa.table(conn.sql(query))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

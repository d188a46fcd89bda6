"""DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from jobtally.operators.partitioning import left_join_skewed
from jobtally.storage.folders import materialize

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT_BUCKET = 256

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def sanitize_text(column: str) -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Duplicate rows share a key."""
    return F.struct(
        col(id_column).alias("id"),
        xxhash64(sanitize_text(text_column)).alias("text_hash"),
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that is longer than every existing one and so cannot collide."""
    return "_" * (1 + max(map(len, df.columns)))


def optimization_barrier(expensive_expr: Column) -> Column:
    """Wrap an expression so that Spark does not re-evaluate it in every filter or function that uses it."""
    return explode(array(expensive_expr))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column of the same name."""
    temp_column = unused_column_name(df)
    with_struct_df = df.withColumn(temp_column, optimization_barrier(struct))
    return with_struct_df.withColumns(
        {
            field: col(temp_column)[field]
            for field in with_struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def join_skewed(df: DataFrame, aggregate_df: DataFrame, key: str) -> DataFrame:
    """Inner join an aggregate to a DataFrame whose join key may be skewed.

    Spark splits a hot key across tasks only if both sides are shuffled for the join itself, so the aggregate is
    repartitioned to discard its existing partitioning.
    """
    return df.join(aggregate_df.repartition(xxhash64(key)).hint("shuffle_hash"), key)


class JoinSalt:
    """Key salting for a skewed join that replicates one wide row onto every row with the same key.

    Spark detects skew from a join's input size, so it would miss this fan-out. Both sides are joined on the key
    and the salt column ``lane``. The number of salt buckets per key scales with its row count, so rare keys
    need no replication.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self._key = key
        self._counts = df.groupBy(key).agg(
            ceil(count("*") / ROWS_PER_SALT_BUCKET).alias("lanes")
        )

    def deal(self, df: DataFrame, hash_column: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing ``hash_column``."""
        with_counts_df = left_join_skewed(df, self._counts, [self._key])
        return with_counts_df.withColumn(
            "lane", pmod(xxhash64(hash_column), "lanes")
        ).drop("lanes")

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row across all salt buckets of its key. Rows with unmatched keys are dropped."""
        with_counts_df = lookup_df.join(self._counts, self._key)
        return with_counts_df.withColumn(
            "lane", expr("explode(sequence(0, lanes - 1))")
        ).drop("lanes")


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and let Spark delete its upstream shuffle files.

    A multi-step job then needs only enough local disk for its largest step, rather than for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # The setting is read when a DataFrame is created, so create a new one with select("*").
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

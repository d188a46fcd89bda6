"""Tests for salted joins on a skewed key."""

from pyspark.sql import functions as F

from jobtally.llm.frames import ROWS_PER_SALT_BUCKET, JoinSalt
from tests.building import values


def test_salting_splits_hot_key_and_preserves_join_result(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id < 10000, 0, id) AS key")
    lookup_df = spark.range(40_000).selectExpr("id AS key", "-id AS fact")
    salt = JoinSalt(skewed_df, "key")
    joined = salt.deal(skewed_df, "id").join(salt.copy(lookup_df), ["key", "lane"])
    assert values(joined, "id", "fact") == values(
        skewed_df.join(lookup_df, "key"), "id", "fact"
    )
    assert (
        joined.groupBy("key", "lane").count().agg(F.max("count")).first()[0]
        < 2 * ROWS_PER_SALT_BUCKET
    )
    assert salt.copy(lookup_df).filter("key != 0").count() == 20_000

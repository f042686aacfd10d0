"""Test the salted join between rows and their group-level attributes."""

from pyspark.sql import functions as F

from scanprep.llm.frames import salted_join
from tests.support.checks import assert_same_rows


def test_spreads_all_hot_keys_across_partitions_despite_uneven_fanout(
    spark, no_broadcast
):
    df = spark.range(5000).selectExpr("id", "if(id < 3000, 'a', 'b') AS key")
    groups_df = spark.range(30).selectExpr(
        "if(id > 0, 'a', 'b') AS key", "id AS fact", "if(id > 0, 3000, 2000) group_size"
    )
    joined = salted_join(df, groups_df, "key", "id").withColumn(
        "task", F.spark_partition_id()
    )
    key_distribution = joined.groupBy("key").agg(F.count("*"), F.count_distinct("task"))
    assert_same_rows(key_distribution, [("a", 29 * 3000, 4), ("b", 2000, 4)])

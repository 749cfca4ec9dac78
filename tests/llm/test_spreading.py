"""Test skew handling: hot keys are distributed across tasks even when their rows are identical."""

from collections import Counter

from pyspark.sql import functions as F

from hirescope.llm.line_dedup import LineIndex
from hirescope.llm.sharding import assign_shards
from hirescope.llm.spreading import materialize_with_row_ids, salted_join
from hirescope.session import session_settings
from tests.llm.corpus import collect_row_counts, make_documents_df


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = materialize_with_row_ids(
        spark.range(3200).select(F.lit(0).alias("key"))
    )
    lookup_df = spark.range(3).selectExpr("cast(id as int) as key", "id + 7 as value")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = salted_join(duplicates_df, lookup_df, ["key"], spread_by="row")
        partition_counts = collect_row_counts(
            joined_df.select("value", F.spark_partition_id())
        )
    assert {value for value, _ in partition_counts} == {7}
    assert partition_counts.total() == 3200 and max(partition_counts.values()) < 800


def test_sharding_distributes_duplicate_rows_across_slots(spark):
    rows = [(None, "notice")] * 400 + [(n, f"text {n}") for n in range(800)]
    duplicate_rows = (
        assign_shards(make_documents_df(spark, rows), 1)
        .filter("doc_id is null")
        .collect()
    )
    quartile_counts = Counter(row.slot // 300 for row in duplicate_rows)
    assert (
        sorted(quartile_counts) == [0, 1, 2, 3] and max(quartile_counts.values()) < 150
    )


def test_line_dedup_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    rows = [
        (1, "the same footer"),
        *[(2, "notice\nthe same footer"), (None, None)] * 800,
    ]
    docs_df = make_documents_df(spark, rows, partitions=8)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        result_df = LineIndex.empty(spark).insert(docs_df).deduplicate(docs_df)
        actual = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter((row.doc_id, row.text, row.n_dropped) for row in actual) == {
        (1, "the same footer", 0): 1,
        (2, "notice", 1): 800,
        (None, "", 0): 800,
    }
    assert max(Counter((row.doc_id, row.task) for row in actual).values()) < 500

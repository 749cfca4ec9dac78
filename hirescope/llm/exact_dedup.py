"""Skew-resistant exact deduplication for duplicate groups of any size.

Texts are duplicates if they match after removing ASCII whitespace. Each group keeps the text with
the most code points, breaking ties by smallest id. Representatives are selected in three stages:
within each input partition, across partitions that share a salt, and across salts. Every stage
groups by the full content as well as the digest, so a hash collision never merges distinct texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.documents import (
    WHITESPACE,
    document_text,
    document_key,
    filter_documents_by_key,
)
from hirescope.llm.spreading import materialize_with_row_ids, salted_join
from hirescope.llm.workspace import workspace
from hirescope.sources.scratch import materialize

DEFAULT_SALTS = 128


def sha256(content: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of a text's UTF-8 bytes."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    salts: int = DEFAULT_SALTS,
    digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return each row's `doc_id`, its group's `keep_id` and `group_size`, `kept` and `digest`.

    Null, empty and whitespace-only texts form one group. Null ids sort first. Identical input rows
    each produce an output row and count toward the group size, and exactly one row per group is
    kept. Empty input returns no rows, and other columns are ignored.
    """
    hashed = _hash_contents(docs, digest)
    with workspace(docs.sparkSession) as persist:
        join_keys, groups = ["digest"], materialize(
            _select_representatives(hashed, salts).drop("content")
        )
        # The digest alone is a safe join key only if there are no hash collisions.
        if not groups.groupBy("digest").count().filter("count > 1").isEmpty():
            join_keys, groups = ["digest", "content"], _select_representatives(
                hashed, salts
            )
        members = materialize_with_row_ids(hashed.select(*join_keys, "identity"))
        first_rows = members.groupBy(F.col("identity").alias("winner")).agg(
            F.min("row").alias("first")
        )
        return persist(
            salted_join(
                members, groups.join(first_rows, "winner"), join_keys, spread_by="row"
            ).select(
                "identity.doc_id",
                F.col("winner.doc_id").alias("keep_id"),
                "group_size",
                (F.col("row") == F.col("first")).alias("kept"),
                "digest",
            )
        )


def drop_exact_duplicates(docs: DataFrame, *, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Return the row that `find_exact_duplicates` keeps for each group, with all its columns."""
    with workspace(docs.sparkSession) as persist:
        groups = _select_representatives(_hash_contents(docs, sha256), salts)
        representative_keys = persist(groups.select(F.col("winner").alias("identity")))
    return filter_documents_by_key(docs, representative_keys)


def _hash_contents(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    content = F.col("text")
    for char in WHITESPACE:
        content = F.replace(content, F.lit(char))
    return (
        docs.select(document_key(), document_text())
        .select("identity", F.length("text").alias("length"), content.alias("content"))
        .withColumn("digest", digest(F.col("content")))
    )


def _select_representatives(hashed: DataFrame, salts: int) -> DataFrame:
    """Return the representative (`winner`) and `group_size` for each distinct content.

    All rows in a partition share a salt, so the first map-side partial aggregation leaves one row
    per content and partition before the shuffle. The number of salts never affects the result.
    """
    if salts < 1:
        raise ValueError("there must be at least one salt")
    sort_key = F.struct((-F.col("length")).alias("shortness"), "identity")
    return (
        hashed.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min(sort_key).alias("claim"), F.count("*").alias("group_size"))
        .groupBy("digest", "content")
        .agg(
            F.min("claim")["identity"].alias("winner"),
            F.sum("group_size").alias("group_size"),
        )
    )

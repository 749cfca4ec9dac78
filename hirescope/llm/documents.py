"""Shared helpers that operators use to read the documents table.

Operators require `doc_id` and `text`. Null text is treated as empty. Documents are keyed by both
id and text, so null and duplicate ids are safe; null ids sort first. Extra columns may have any
name: they are either ignored or passed through under temporary aliases.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table `documents.parquet` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def document_id() -> Column:
    """Return `doc_id` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return `text`, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def document_key() -> Column:
    """Return a compact, non-null key that sorts by id and is equal for duplicate rows."""
    text_hash = F.xxhash64(document_text()).alias("text_hash")
    return F.struct(document_id(), text_hash).alias("identity")


DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def alias_passthrough_columns(docs: DataFrame) -> list[Column]:
    """Alias all columns to avoid name collisions with an operator's own columns."""
    # A single struct would also work, but Catalyst can prune the wrong field around a generator.
    escaped_names = (name.replace("`", "``") for name in docs.columns)
    return [
        F.col(f"`{name}`").alias(f"_carried_{index}")
        for index, name in enumerate(escaped_names)
    ]


def restore_passthrough_columns(docs: DataFrame, **overrides: Column) -> list[Column]:
    """Undo `alias_passthrough_columns`. Overrides replace same-named columns or are appended."""
    columns = {
        name.lower(): F.col(f"_carried_{index}").alias(name)
        for index, name in enumerate(docs.columns)
    }
    return [
        *(
            columns | {name: value.alias(name) for name, value in overrides.items()}
        ).values()
    ]


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row for each document whose `identity` is in `keys`.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    Rows are partially deduplicated before the shuffle.
    """
    tiebreaker = F.to_json(F.struct(*restore_passthrough_columns(docs, text=F.lit(""))))
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy(tiebreaker))
    return (
        docs.select(document_key(), *alias_passthrough_columns(docs))
        .withColumn("place", row_number)
        .filter("place = 1")
        .join(keys.select("identity"), "identity", "left_semi")
        .select(restore_passthrough_columns(docs))
    )

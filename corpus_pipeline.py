"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except packing preserve their input columns, regardless of column names. Every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from hirescope.llm.documents import read_documents
from hirescope.llm.encoding import Encoder
from hirescope.llm.exact_dedup import drop_exact_duplicates
from hirescope.llm.mixing import mix_sources, compute_source_rates
from hirescope.llm.packing import pack_documents
from hirescope.llm.quality import drop_rejected
from hirescope.llm.similarity_join import drop_near_duplicates
from hirescope.llm.workspace import workspace
from hirescope.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return drop_rejected(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster linked by Jaccard similarity >= 0.8."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to weight each source, including null, by the square root of its size."""
    return mix_sources(docs, compute_source_rates(docs), annotate=False)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including repeated rows, into training batches."""
    return pack_documents(docs, Encoder.load(spark))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as persist_result:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))

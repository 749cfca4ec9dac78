"""Datasets built by running each operator with production parameters on a folder of documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import backoff, quality
from hirescope.llm.documents import read_documents
from hirescope.llm.encoding import Encoder
from hirescope.llm.exact_dedup import find_exact_duplicates
from hirescope.llm.line_dedup import LineIndex
from hirescope.llm.mixing import mix_sources, compute_source_rates
from hirescope.llm.packing import pack_documents
from hirescope.llm.sharding import assign_shards
from hirescope.llm.similarity_join import assign_similarity_classes
from hirescope.llm.token_counts import count_tokens
from hirescope.llm.token_store import build_token_manifest, write_tokens
from hirescope.sources.scratch import materialize, create_scratch_dir


def token_store(
    spark: SparkSession, folder: str, *, tokenizer: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write token ids as ORC and read back a manifest of document locations and checksums."""
    path = f"{create_scratch_dir(spark, 'tokens')}/store"
    write_tokens(
        read_documents(spark, folder),
        path,
        Encoder.load(spark, tokenizer),
        end_id=end_id,
    )
    return build_token_manifest(spark, path)


def source_mix(
    spark: SparkSession, folder: str, *, temperature: float = 2.0, epochs: float = 1.0
) -> DataFrame:
    """Return a shuffled mix, by default weighting each source by the square root of its size."""
    docs = read_documents(spark, folder)
    return mix_sources(
        docs, compute_source_rates(docs, temperature=temperature, epochs=epochs)
    )


def token_counts(
    spark: SparkSession, folder: str, *, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context limit."""
    counts = count_tokens(read_documents(spark, folder), Encoder.load(spark, tokenizer))
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def backoff_scores(spark: SparkSession, folder: str, *, order: int = 3) -> DataFrame:
    """Score each document with a leave-one-out n-gram model (trigrams by default)."""
    return backoff.score_leave_one_out(read_documents(spark, folder), order=order)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across documents and return line counts and remaining-text digests."""
    docs = read_documents(spark, folder)
    deduplicated = LineIndex.empty(spark).insert(docs).deduplicate(docs)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality metrics, failure bits and results under two policies."""
    ledger = materialize(quality.build_ledger(read_documents(spark, folder)))
    return quality.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's similarity class and links (5-word shingles, Jaccard >= 0.8)."""
    return assign_similarity_classes(read_documents(spark, folder))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    duplicate_groups = find_exact_duplicates(read_documents(spark, folder))
    return duplicate_groups.withColumnRenamed("digest", "text_sha256")


def length_buckets(
    spark: SparkSession, folder: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Assign each document's sequences to a length bucket, batch and slot."""
    return pack_documents(read_documents(spark, folder), Encoder.load(spark, tokenizer))


def balanced_shards(spark: SparkSession, folder: str, *, shards: int = 24) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, colocating identical texts.

    Changing the shard count reassigns all documents, so `grown_shard` is null.
    """
    return assign_shards(read_documents(spark, folder), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

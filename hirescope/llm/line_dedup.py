"""Incremental, reversible line-level deduplication across documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key that meets the
minimum length and occurs in two or more documents is kept only in the one with the smallest id.

The index has three tables, with keys represented by the first 128 bits of their SHA-256:

- `references`: which documents contain each key.
- `counts`: each key's exact document count and the `owner` document that keeps it.
- `filters`: one cuckoo filter of duplicate keys per shard. A key is added when its count reaches
  two and removed when it drops below two.

Most lines are unique and are ruled out by the filters. The rest are verified against the counts,
so a false positive never drops a line. Stored texts are never modified: when a document is deleted
from the index, its lines reappear in the next document that contains them.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.batches import slice_batches_by_text_size
from hirescope.llm.cuckoo import CuckooFilter
from hirescope.llm.documents import (
    DOCUMENT_KEY_TYPE,
    WHITESPACE,
    alias_passthrough_columns,
    document_id,
    document_text,
    document_key,
    restore_passthrough_columns,
)
from hirescope.llm.spreading import (
    materialize_with_row_ids,
    salted_join,
    get_shuffle_partitions,
)
from hirescope.llm.workspace import workspace
from hirescope.operators.lookups import skew_aware_join
from hirescope.sources.scratch import materialize

# A key's high 64 bits select its shard, and the low 64 bits its position in that shard's filter.
_KEY_COLUMNS = ["high", "low"]
_KEY_SCHEMA = "high bigint, low bigint"
_TABLE_SCHEMAS = {
    "references": f"{_KEY_SCHEMA}, identity {DOCUMENT_KEY_TYPE}",
    "counts": f"{_KEY_SCHEMA}, n_docs bigint, owner {DOCUMENT_KEY_TYPE}",
    "filters": "shard bigint, slots binary",
}
_SETTINGS_SCHEMA = "min_length int, shards int, keys_per_shard int"


@dataclass(frozen=True)
class LineIndex:
    """An immutable index snapshot. Updates return a new snapshot and leave this one usable."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_length: int
    shards: int
    keys_per_shard: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        *,
        min_length: int = 10,
        keys_per_shard: int = 1_000_000,
    ) -> "LineIndex":
        """Create an index for keys of at least `min_length` code points. It reshards as it grows."""
        tables = (
            spark.createDataFrame([], schema).limit(0)
            for schema in _TABLE_SCHEMAS.values()
        )
        return cls(*tables, min_length, get_shuffle_partitions(spark), keys_per_shard)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load a snapshot written by `save`."""
        settings = spark.read.parquet(f"{path}/settings").first()
        tables = (
            spark.read.schema(s).parquet(f"{path}/{name}")
            for name, s in _TABLE_SCHEMAS.items()
        )
        return cls(*tables, *settings)

    def save(self, path: str) -> None:
        """Write this snapshot to a new directory. A partial write cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = [(self.min_length, self.shards, self.keys_per_shard)]
        settings_df = self.counts.sparkSession.createDataFrame(
            settings, _SETTINGS_SCHEMA
        )
        settings_df.coalesce(1).write.parquet(f"{path}/settings")

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with `docs` added. Duplicate rows count once, even across calls."""
        with workspace(docs.sparkSession) as persist:
            incoming = _extract_line_keys(docs, self.min_length).drop("line").distinct()
            new_refs = persist(
                incoming.join(self.references, [*_KEY_COLUMNS, "identity"], "left_anti")
            )
            increments = new_refs.groupBy(*_KEY_COLUMNS).agg(
                F.count("*").alias("gained"), F.min("identity").alias("claimant")
            )
            changes = increments.join(self.counts, _KEY_COLUMNS, "left").select(
                *_KEY_COLUMNS,
                F.zeroifnull("n_docs").alias("before"),
                (F.zeroifnull("n_docs") + F.col("gained")).alias("n_docs"),
                F.least("owner", "claimant").alias("owner"),
            )
            return self._changed(
                self.references.unionByName(new_refs), materialize(changes), persist
            )

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Return a new index as if documents with these `doc_id` values had never been inserted.

        The document text is not required. Unknown ids are ignored, and matching is null-safe.
        """
        with workspace(docs.sparkSession) as persist:
            ids = materialize(docs.select(document_id()).distinct())
            is_deleted = F.col("identity.doc_id").eqNullSafe(F.col("doc_id"))
            remaining_refs = persist(self.references.join(ids, is_deleted, "left_anti"))
            decrements = (
                self.references.join(ids, is_deleted, "left_semi")
                .groupBy(*_KEY_COLUMNS)
                .count()
            )
            new_owners = remaining_refs.groupBy(*_KEY_COLUMNS).agg(
                F.min("identity").alias("heir")
            )
            changes = (
                decrements.join(self.counts, _KEY_COLUMNS)
                .join(new_owners, _KEY_COLUMNS, "left")
                .select(
                    *_KEY_COLUMNS,
                    F.col("n_docs").alias("before"),
                    (F.col("n_docs") - F.col("count")).alias("n_docs"),
                    F.col("heir").alias("owner"),
                )
            )
            return self._changed(remaining_refs, materialize(changes), persist)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove lines that are duplicated in the index and owned by another document.

        `text` holds the remaining lines; an owner keeps all its occurrences. `n_lines` is the
        original line count and `n_dropped` the number removed; both overwrite existing columns.
        Null or empty text counts as one empty line. Duplicate rows get the same result, and heavily
        repeated rows are distributed across tasks. Null ids sort first. Empty input returns no rows.
        """
        with workspace(docs.sparkSession) as persist:
            lines = materialize_with_row_ids(_extract_line_keys(docs, self.min_length))
            candidates = self._by_shard(
                lines.select(*_KEY_COLUMNS).distinct(), _probe_shard_filter, _KEY_SCHEMA
            )
            duplicate_keys = candidates.join(
                self.counts.filter("n_docs > 1"), _KEY_COLUMNS
            )
            dropped = persist(
                salted_join(lines, duplicate_keys, _KEY_COLUMNS, spread_by="row")
                .filter(F.col("identity") != F.col("owner"))
                .groupBy("identity")
                .agg(F.collect_set("line").alias("dropped"))
            )
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        text = F.concat_ws(
            "\n", F.transform(retained_indices, lambda index: F.get("lines", index))
        )
        counts = {
            f"n_{name}": F.size(name).cast("bigint") for name in ("lines", "dropped")
        }
        keyed = docs.select(
            document_key(), document_text(), *alias_passthrough_columns(docs)
        )
        return (
            skew_aware_join(
                keyed, dropped, "identity", "left", spread_by=F.spark_partition_id()
            )
            .withColumn("dropped", F.coalesce("dropped", F.array()))
            .withColumn("lines", F.split("text", "\n"))
            .select(restore_passthrough_columns(docs, text=text, **counts))
        )

    def _changed(
        self,
        references: DataFrame,
        changes: DataFrame,
        persist: Callable[[DataFrame], DataFrame],
    ) -> "LineIndex":
        """Return a new snapshot with the per-key `n_docs` and `owner` changes applied."""
        unchanged = self.counts.join(changes, _KEY_COLUMNS, "left_anti")
        counts = persist(
            unchanged.unionByName(changes.filter("n_docs > 0").drop("before"))
        )
        duplicate_keys = counts.filter("n_docs > 1").select(
            *_KEY_COLUMNS, F.lit(True).alias("enters")
        )
        new_index = replace(
            self, references=references, counts=counts, filters=self.filters.limit(0)
        )

        required_shards = -(-counts.count() // self.keys_per_shard)
        if required_shards > self.shards:
            new_index = replace(new_index, shards=2 * required_shards)
            return replace(
                new_index, filters=persist(new_index._updated_filters(duplicate_keys))
            )
        updates = changes.filter("(before > 1) != (n_docs > 1)")
        filters = persist(
            self._updated_filters(
                updates.selectExpr(*_KEY_COLUMNS, "n_docs > 1 as enters")
            )
        )
        if not (full_shards := filters.filter("slots is null")).isEmpty():
            shard_keys = new_index._with_shard(duplicate_keys).join(
                full_shards, "shard", "left_semi"
            )
            rebuilt_filters = new_index._updated_filters(shard_keys)
            filters = persist(
                filters.filter("slots is not null").unionByName(rebuilt_filters)
            )
        return replace(new_index, filters=filters)

    def _updated_filters(self, updates: DataFrame) -> DataFrame:
        return self._by_shard(updates, _update_shard_filter, _TABLE_SCHEMAS["filters"])

    def _with_shard(self, keys: DataFrame) -> DataFrame:
        return keys.withColumn("shard", F.pmod("high", F.lit(self.shards)))

    def _by_shard(self, keys: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup distinct keys with their shard's filter and apply `func` to each shard."""
        filters = self.filters.select(
            F.col("shard").alias("shard"), F.col("slots").alias("slots")
        )
        groups = (
            self._with_shard(keys).groupBy("shard").cogroup(filters.groupBy("shard"))
        )
        return groups.applyInArrow(func, schema)


def _probe_shard_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    keys = keys.select(_KEY_COLUMNS)
    if not stored.num_rows:
        return keys.slice(0, 0)
    shard_filter = CuckooFilter.from_bytes(stored["slots"][0].as_py())
    return keys.filter(shard_filter.may_contain(keys["low"].to_numpy()))


def _update_shard_filter(
    shard: tuple[pa.Scalar], updates: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply key inserts and deletes to a shard's filter. `slots` is null if it overflows."""
    hashes = updates["low"].to_numpy()
    is_insert = updates["enters"].to_numpy()
    if stored.num_rows:
        shard_filter = CuckooFilter.from_bytes(stored["slots"][0].as_py())
        shard_filter.remove(hashes[~is_insert])
        slots = shard_filter.to_bytes() if shard_filter.add(hashes[is_insert]) else None
    else:
        slots = CuckooFilter.holding(hashes[is_insert]).to_bytes()
    return pa.table(
        {"shard": [shard[0].as_py()], "slots": pa.array([slots], pa.binary())}
    )


def _extract_line_keys(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the line key, document key and line number of each line that meets `min_length`."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            keys = pc.ascii_lower(pc.ascii_trim(lines.values, WHITESPACE))
            indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
            contents = (
                keys.take(indices)
                .cast(pa.large_binary())
                .to_numpy(zero_copy_only=False)
            )
            digests = b"".join(
                hashlib.sha256(content).digest()[:16] for content in contents
            )
            digest_halves = np.frombuffer(digests, "<i8")
            doc_indices = lines.value_parent_indices().to_numpy()[indices]
            yield pa.RecordBatch.from_pydict(
                {
                    "high": digest_halves[0::2],
                    "low": digest_halves[1::2],
                    "identity": batch["identity"].take(doc_indices),
                    "line": (indices - lines.offsets.to_numpy()[doc_indices]).astype(
                        np.int32
                    ),
                }
            )

    texts = docs.select(document_key(), document_text())
    return texts.mapInArrow(hash_lines, f"{_TABLE_SCHEMAS['references']}, line int")

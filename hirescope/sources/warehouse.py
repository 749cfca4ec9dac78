"""Parquet storage with atomic multi-table commits.

Data is only ever written to new directories. A numbered release manifest lists each table's
directories, and readers use the latest manifest. A job that fails midway therefore leaves the
previous release intact. Commits require atomic directory renames, as on HDFS and POSIX.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import date
from itertools import chain, groupby
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.cards import union_by_name
from hirescope.operators.latest import latest_per_key
from hirescope.operators.merge import build_key_filter
from hirescope.sources import files
from hirescope.sources.schemas import TableSpec
from hirescope.sources.scratch import write_parquet

# Each upsert writes only its own rows, as a merge-on-read delta layer. Above MAX_LAYERS the deltas
# are merged into one, or compacted into the base layer if they exceed MAX_LAYER_RATIO of its size.
MAX_LAYERS = 8
MAX_LAYER_RATIO = 0.2
# Each append adds a directory. Above this limit, the most recent small ones are compacted.
MAX_FOLDERS = 16

# Maximum attempts in `Warehouse.apply` when commits conflict with concurrent jobs.
MAX_ATTEMPTS = 5

# Directory name prefix for writes partitioned by the table's `key_day`.
_PARTITIONED_WRITE_MARKER = "/write=d"

T = TypeVar("T")

# Maps each table name to its layers, oldest first. Each layer is a list of directories.
Layout = dict[str, list[list[str]]]


class ConcurrentUpdateError(RuntimeError):
    """Another job modified a table that this transaction read or wrote. Retry the job."""


class Release:
    """A point-in-time snapshot of all tables in a warehouse."""

    def __init__(self, spark: SparkSession, root: str, number: int, layout: Layout):
        self.spark = spark
        self.root = root
        self.number = number
        self.layout = layout

    def folders(self, table: TableSpec) -> list[str]:
        """Return the table's data directories."""
        return [path for layer in self._layers(table) for path in layer]

    def holds(self, table: TableSpec) -> bool:
        """Return whether the table has any data directories."""
        return bool(self.folders(table))

    def days(self, table: TableSpec) -> list[date]:
        """Return the sorted partition dates of a daily table."""
        return sorted(set(map(_parse_partition_date, self.folders(table))))

    def can_amend(self, table: TableSpec, start: date, end: date) -> bool:
        """Return whether every daily partition in [start, end] is below the layer limit."""
        paths_at_limit = chain(*self._layers(table)[MAX_LAYERS - 1 :])
        return not any(
            start <= _parse_partition_date(path) <= end for path in paths_at_limit
        )

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        return _overlay(
            table, [self._scan(table, layer) for layer in self._layers(table)]
        )

    def read_key_days(self, table: TableSpec, keys_df: DataFrame) -> DataFrame:
        """Read the table, pruned to the `key_day` partitions of `keys_df` where possible."""
        if not any(_PARTITIONED_WRITE_MARKER in path for path in self.folders(table)):
            return self.read(table)
        dates = [dt for (dt,) in keys_df.selectExpr(table.key_day).distinct().collect()]
        return _overlay(
            table, [self._scan(table, layer, dates) for layer in self._layers(table)]
        )

    def read_unlike(self, other: "Release", table: TableSpec) -> DataFrame:
        """Read only the table directories that the `other` release does not reference."""
        other_paths = set(other.folders(table))
        diff_paths = [path for path in self.folders(table) if path not in other_paths]
        layers = (
            _group_partitions_into_layers(diff_paths) if table.daily else [diff_paths]
        )
        return _overlay(table, [self._scan(table, sorted(layer)) for layer in layers])

    def read_last_append(self, table: TableSpec) -> DataFrame:
        """Read the most recent append. May include older rows, for example after compaction."""
        return self._scan(table, self._layers(table)[0][-1:])

    def read_matching(
        self, table: TableSpec, df: DataFrame, join_key: Sequence[str] = ()
    ) -> DataFrame:
        """Read stored rows matching `df` on the primary key, or on immutable `join_key` columns."""
        if not self.holds(table):
            return self.read(table)
        key_filter = build_key_filter(df, join_key or table.key)
        layers = [key_filter(self._scan(table, layer)) for layer in self._layers(table)]
        return _overlay(table, layers)

    def _layers(self, table: TableSpec) -> list[list[str]]:
        return self.layout.get(table.name, [[]])

    def _scan(
        self,
        table: TableSpec,
        paths: list[str],
        key_days: Collection[date | None] | None = None,
    ) -> DataFrame:
        if not paths:
            null_exprs = (
                f"cast(null as {dtype}) as {name}"
                for name, dtype in table.columns.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        if table.daily:
            reader = self.spark.read.schema(table.ddl)
            df = reader.option("basePath", f"{self.root}/{table.name}").parquet(*paths)
            return df.selectExpr(*table.columns)
        # Files registered with `adopt` are unpartitioned or under another warehouse's root.
        dfs = []
        for base_path, group in groupby(
            paths, lambda path: path.rpartition(_PARTITIONED_WRITE_MARKER)[0]
        ):
            if not base_path:
                dfs.append(self.spark.read.schema(table.ddl).parquet(*group))
                continue
            reader = self.spark.read.schema(f"{table.ddl}, dt date").option(
                "basePath", base_path
            )
            dfs.append(
                reader.parquet(*group)
                .filter(_build_date_predicate(key_days))
                .drop("dt")
            )
        return union_by_name(*dfs)


class Transaction(Release):
    """An uncommitted release. It reads its own writes, which are not yet visible to other readers.

    Methods that write a DataFrame return it as read back from the newly written files.
    """

    def __init__(self, base: Release):
        super().__init__(base.spark, base.root, base.number, dict(base.layout))
        self.base = base
        self.used: set[str] = set()

    def adopt(self, table: TableSpec, source: str | Release) -> None:
        """Register Parquet files from a path or another release as the table's contents.

        The files are referenced in place, not copied or modified.
        """
        if table.daily:
            raise ValueError(f"{table.name} is stored by day; write it with replace")
        if isinstance(source, Release):
            self._set(table, source._layers(table))
        else:
            self._set(table, [[files.qualify_path(self.spark, source)]])

    def replace(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with `df`."""
        paths = self._write(table, df)
        self._set(table, [paths])
        return self._scan(table, paths)

    def append(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Append rows. Their keys must not already exist in the table."""
        paths = self._write(table, df)
        base, *deltas = self._layers(table)
        self._set(table, [base + paths, *deltas])
        if not table.daily and len(base + paths) > MAX_FOLDERS:
            self.compact(table, self._smallest_newest(base + paths))
        return self._scan(table, paths)

    def upsert(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Insert or replace rows by primary key. `df` must have one row per key."""
        if not self.holds(table):
            return self.replace(table, df)
        paths = self._write(table, df)
        self._set(table, [*self._layers(table), paths])
        if len(self._layers(table)) > MAX_LAYERS:
            self._merge_layers(table)
        return self._scan(table, paths)

    def replace_days(
        self, table: TableSpec, df: DataFrame, start: date, end: date
    ) -> DataFrame:
        """Overwrite a daily table's partitions from `start` to `end`, inclusive.

        Partitions in the range with no rows in `df` are dropped. Those outside it are unchanged.
        """
        paths = self._write(table, df)
        if out_of_range := [
            dt for dt in map(_parse_partition_date, paths) if not start <= dt <= end
        ]:
            raise ValueError(f"rows of {out_of_range[0]} lie outside {start} to {end}")
        retained_paths = [
            path
            for path in self.folders(table)
            if not start <= _parse_partition_date(path) <= end
        ]
        self._set(table, _group_partitions_into_layers(retained_paths + paths))
        return self._scan(table, paths)

    def amend_days(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Upsert into a daily table by adding a delta layer to the affected partitions only.

        Existing files are not rewritten. Overwriting a partition resets its layers; see `can_amend`.
        """
        paths = self._write(table, df)
        self._set(table, _group_partitions_into_layers(self.folders(table) + paths))
        return self._scan(table, paths)

    def compact(self, table: TableSpec, newest: int | None = None) -> None:
        """Rewrite the table, or only its last `newest` appends, into evenly sized files."""
        partition_cols = ["dt"] if table.daily else []

        def rebalance(df: DataFrame) -> DataFrame:
            # Tables partitioned by `key_day` are already rebalanced on every write.
            return df if table.key_day else df.hint("rebalance", *partition_cols)

        if newest and not table.daily:
            base, *deltas = self._layers(table)
            compacted_paths = self._write(
                table, rebalance(self._scan(table, base[-newest:]))
            )
            self._set(table, [base[:-newest] + compacted_paths, *deltas])
        else:
            self.replace(table, rebalance(self.read(table)))

    def _smallest_newest(self, paths: list[str]) -> int:
        """Count trailing directories to compact, stopping at one larger than all newer ones combined."""
        count = 2
        total_bytes = files.get_size_in_bytes(self.spark, paths[-2:])
        for path in reversed(paths[1:-2]):
            if (dir_bytes := files.get_size_in_bytes(self.spark, [path])) > total_bytes:
                break
            count = count + 1
            total_bytes = total_bytes + dir_bytes
        return count

    def _merge_layers(self, table: TableSpec) -> None:
        base, *deltas = self._layers(table)
        delta_bytes = files.get_size_in_bytes(self.spark, chain(*deltas))
        if delta_bytes > MAX_LAYER_RATIO * files.get_size_in_bytes(self.spark, base):
            self.compact(table)
        else:
            merged_df = _overlay(table, [self._scan(table, layer) for layer in deltas])
            self._set(table, [base, self._write(table, merged_df)])

    def _layers(self, table: TableSpec) -> list[list[str]]:
        self.used.add(table.name)
        return super()._layers(table)

    def _set(self, table: TableSpec, layers: list[list[str]]) -> None:
        self.used.add(table.name)
        self.layout[table.name] = layers

    def _write(self, table: TableSpec, df: DataFrame) -> list[str]:
        df = table.conform(df)
        partition_cols = ["dt"] if table.daily or table.key_day else []
        path = f"{self.root}/{table.name}{_PARTITIONED_WRITE_MARKER if table.key_day else '/write=w'}{uuid4().hex}"
        if table.key_day:
            df = df.withColumn("dt", F.expr(table.key_day)).hint("rebalance", "dt")
        if table.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sorted_by)
        write_parquet(df, path, *partition_cols)
        if not partition_cols:
            return [path]
        partitions = [
            name
            for name in files.list_names(self.spark, path)
            if name.startswith("dt=")
        ]
        if table.daily:
            return [f"{path}/{name}" for name in partitions]
        return [path] if partitions else []


class Warehouse:
    """Versioned tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self._releases = f"{self.root}/_releases"
        self._last_seen = 0

    def release(self) -> Release:
        """Return the latest release. Reuse it for consistent reads across tables."""
        number = self._last_seen or max(self._release_numbers(), default=0)
        while files.exists(self.spark, self._release_folder(number + 1)):
            number += 1
        self._last_seen = number
        return self._load(number) if number else Release(self.spark, self.root, 0, {})

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table from the latest release."""
        return self.release().read(table)

    def replace(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, commit, and return the stored rows."""
        return self.apply(lambda txn: txn.replace(table, df))

    @contextmanager
    def update(self, base: Release | None = None) -> Iterator[Transaction]:
        """Open a transaction and commit its writes as one release, unless the block raises.

        The commit fails if any table the transaction read or wrote has changed since `base`
        (default: the latest release). Read from a `Release` instead to allow concurrent changes.
        """
        txn = Transaction(base or self.release())
        yield txn
        if txn.layout != txn.base.layout:
            self._publish(txn)

    def apply(self, operation: Callable[[Transaction], T]) -> T:
        """Run and commit a short transaction, retrying on concurrent update conflicts."""
        for _ in range(MAX_ATTEMPTS - 1):
            with suppress(ConcurrentUpdateError), self.update() as txn:
                return operation(txn)
        with self.update() as txn:
            return operation(txn)

    def obsolete_folders(self, keep_releases: int = 10) -> list[str]:
        """List data directories unreferenced by the last `keep_releases` releases, for cleanup.

        Call only when no job is running: uncommitted writes are listed too.
        """
        referenced_paths = {
            path
            for number in self._release_numbers()[-keep_releases:]
            for layers in self._load(number).layout.values()
            for layer in layers
            for path in layer
        }
        referenced_parents = {path.rpartition("/dt=")[0] for path in referenced_paths}

        def find_unreferenced(parent: str, prefix: str) -> Iterator[str]:
            for name in files.list_names(self.spark, parent):
                path = f"{parent}/{name}"
                if path in referenced_parents:
                    yield from find_unreferenced(path, "dt=")
                elif name.startswith(prefix) and path not in referenced_paths:
                    yield path

        tables = files.list_names(self.spark, self.root)
        return [
            path
            for name in tables
            for path in find_unreferenced(f"{self.root}/{name}", "write=")
        ]

    def _publish(self, txn: Transaction) -> None:
        """Commit as the next release. Transactions on disjoint tables do not conflict."""
        changes = {name: txn.layout[name] for name in txn.used & txn.layout.keys()}
        while True:
            latest = self.release()
            for name in sorted(txn.used):
                if latest.layout.get(name) != txn.base.layout.get(name):
                    raise ConcurrentUpdateError(f"{name} was changed by another job")
            layout = latest.layout | changes
            staging_dir = f"{self._releases}/draft-{uuid4().hex}"
            files.write_text(
                self.spark, f"{staging_dir}/release.json", json.dumps(layout, indent=1)
            )
            # Renaming onto an existing release leaves it intact, so read back to verify the commit.
            files.rename(
                self.spark, staging_dir, self._release_folder(latest.number + 1)
            )
            if self._load(latest.number + 1).layout == layout:
                return

    def _release_numbers(self) -> list[int]:
        names = files.list_names(self.spark, self._releases)
        return [int(name) for name in names if name.isdigit()]

    def _release_folder(self, number: int) -> str:
        return f"{self._releases}/{number:012d}"

    def _load(self, number: int) -> Release:
        manifest_json = files.read_text(
            self.spark, f"{self._release_folder(number)}/release.json"
        )
        return Release(self.spark, self.root, number, json.loads(manifest_json))


def _overlay(table: TableSpec, layers: Sequence[DataFrame]) -> DataFrame:
    """Merge layers, keeping the row from the latest layer per key. Avoids sorting the base layer."""
    base_df, *deltas = layers
    if not deltas:
        return base_df
    delta_df = union_by_name(
        *(df.withColumn("_layer", F.lit(i)) for i, df in enumerate(deltas))
    )
    unchanged_df = base_df.join(delta_df, list(table.key), "left_anti")
    return union_by_name(
        latest_per_key(delta_df, table.key, ["_layer"]).drop("_layer"), unchanged_df
    )


def _group_partitions_into_layers(paths: Sequence[str]) -> list[list[str]]:
    """Group partition paths, given oldest first per date, into layers with at most one per date."""
    layers: list[list[str]] = [[]]
    layer_counts: Counter[date] = Counter()
    for path in paths:
        dt = _parse_partition_date(path)
        if layer_counts[dt] == len(layers):
            layers.append([])
        layers[layer_counts[dt]].append(path)
        layer_counts[dt] += 1
    return layers


def _parse_partition_date(path: str) -> date:
    return date.fromisoformat(path.rpartition("/dt=")[2])


def _build_date_predicate(dates: Collection[date | None] | None) -> str:
    if dates is None:
        return "true"
    date_literals = ", ".join(f"date '{dt}'" for dt in dates if dt) or "null"
    return f"dt in ({date_literals})" + " or dt is null" * (None in dates)

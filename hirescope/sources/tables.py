"""Read the input tables for the named datasets."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hirescope.sources.schemas import TABLES, TableSpec
from hirescope.sources.scratch import create_scratch_dir
from hirescope.sources.warehouse import Release, Warehouse


@dataclass(frozen=True)
class TableReader:
    """Read-only access to a warehouse or a directory of plain NAME.parquet tables."""

    spark: SparkSession
    folder: str

    @cached_property
    def release(self) -> Release:
        """A snapshot of the tables, pinned on first access."""
        latest = Warehouse(self.spark, self.folder).release()
        if latest.number:
            return latest
        layout = {name: [[f"{latest.root}/{name}.parquet"]] for name in TABLES}
        return Release(self.spark, latest.root, 0, layout)

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table with its declared schema. Columns missing from the files are null."""
        return self.release.read(table)

    def stores(self, table: TableSpec) -> bool:
        """Return whether the directory is a warehouse that contains the table."""
        return bool(self.release.number) and self.release.holds(table)

    def working_copy(self, *tables: TableSpec) -> Warehouse:
        """Shallow-clone the tables into a new scratch warehouse without copying data files."""
        warehouse = Warehouse(self.spark, create_scratch_dir(self.spark, "warehouse"))
        with warehouse.update() as txn:
            for table in tables:
                txn.adopt(table, self.release)
        return warehouse

"""Batch and streaming sources for files that arrive in landing directories."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hirescope.sources.files import input_files
from hirescope.sources.schemas import TableSpec
from hirescope.sources.scratch import create_scratch_dir
from hirescope.sources.tables import TableReader

Reader = DataFrameReader | DataStreamReader

# Fail on malformed JSON lines; skipping one would silently drop a page.
_READ_OPTIONS = {"json": {"mode": "FAILFAST"}, "parquet": {}}
# The default JSON timestamp format truncates to milliseconds.
_WRITE_OPTIONS = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"},
    "parquet": {},
}
_MIN_ROWS_PER_FILE = 2000


@dataclass(frozen=True)
class LandingSource:
    """A landing directory of JSON Lines or Parquet files for a single table."""

    spark: SparkSession
    table: TableSpec
    folder: str
    file_format: str = "json"

    def read(self) -> DataFrame:
        """Read all files currently in the landing directory."""
        return self._declare(self.spark.read).load(self.folder)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream files as they arrive, oldest first."""
        return self._declare(_stream_reader(self.spark, files_per_batch)).load(
            self.folder
        )

    def deliver(self, df: DataFrame, rows_per_file: int = 0) -> None:
        """Append rows to the landing directory as new files."""
        options = {
            "maxRecordsPerFile": rows_per_file,
            **_WRITE_OPTIONS[self.file_format],
        }
        self.table.conform(df).write.save(
            self.folder, self.file_format, "append", **options
        )

    def _declare(self, reader: Reader) -> Reader:
        options = _READ_OPTIONS[self.file_format]
        return reader.format(self.file_format).schema(self.table.ddl).options(**options)


@dataclass(frozen=True)
class ResponseFileSource:
    """Raw API response bodies, stored one per file at `RUN_ID/PAGE_ID.json`.

    Each file is read as a row of the pages table, with its modification time as `fetched_at`.
    """

    spark: SparkSession
    folder: str
    source_system: str

    def read(self) -> DataFrame:
        """Read all pages currently in the landing directory."""
        return self._pages(self.spark.read)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream pages as they arrive, oldest first."""
        return self._pages(_stream_reader(self.spark, files_per_batch))

    def _pages(self, reader: Reader) -> DataFrame:
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        page_id = F.regexp_extract(path, r"/([0-9]+)\.json\z", 1).try_cast("bigint")
        filename_error = F.raise_error(
            F.concat(F.lit("not named PAGE_ID.json: "), path)
        )
        return reader.text(
            self.folder, wholetext=True, recursiveFileLookup=True
        ).select(
            F.coalesce(page_id, filename_error).alias("page_id"),
            F.split_part(path, F.lit("/"), F.lit(-2)).alias("run_id"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.lit(self.source_system).alias("source_system"),
            F.lit("").alias("endpoint"),
            F.lit("{}").alias("request_params"),
            path.alias("request_url"),
            F.lit(200).alias("http_status"),
            F.col("value").alias("body"),
        )


def land_archive(
    reader: TableReader,
    table: TableSpec,
    file_format: str = "json",
    rows_per_file: int = 0,
) -> LandingSource:
    """Copy a full archived table, unchanged, to a landing directory in scratch storage."""
    landing = LandingSource(
        reader.spark, table, create_scratch_dir(reader.spark, "landing"), file_format
    )
    landing.deliver(reader.read(table), rows_per_file)
    return landing


def replay_as_stream(
    reader: TableReader, table: TableSpec, file_format: str, batches: int
) -> DataFrame:
    """Replay an archived table as a stream of approximately `batches` micro-batches.

    Each micro-batch should have enough files to use all cores. A Parquet table with enough files
    is streamed in place; any other table is first copied to a landing directory.
    """
    df = reader.read(table)
    directories = reader.release.folders(table)
    target_num_files = batches * reader.spark.sparkContext.defaultParallelism
    if (
        file_format == "parquet"
        and len(directories) == 1
        and len(input_files(df)) > target_num_files
    ):
        landing = LandingSource(reader.spark, table, directories[0], file_format)
    else:
        num_rows = df.count()
        num_files = batches * max(
            1, min(target_num_files, num_rows // _MIN_ROWS_PER_FILE) // batches
        )
        landing = land_archive(reader, table, file_format, ceil(num_rows / num_files))
    return landing.stream(ceil(len(input_files(landing.read())) / batches))


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )

"""Write a stream to the warehouse, publishing one release per micro-batch.

Spark checkpointing guarantees at-least-once delivery of each batch. Every sink in this package
is idempotent, which gives exactly-once semantics.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hirescope.session import session_settings
from hirescope.sources.scratch import scratch_scope
from hirescope.sources.warehouse import Transaction, Warehouse

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query in update mode, resuming from the checkpoint for `name`.

    With a trigger `interval` such as '1 minute', the query runs until stopped. Without one, it
    processes all available data and terminates.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            warehouse.apply(lambda update: apply_batch(update, batch_df))

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(publish_batch)
    )
    spark = stream.sparkSession
    defaults = {
        # Late rows are never dropped, so streaming state is unbounded. Use RocksDB to keep it on disk.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    with session_settings(
        spark, {key: spark.conf.get(key, value) for key, value in defaults.items()}
    ):
        return writer.start()


def pre_deduplicate_partitions(df: DataFrame) -> DataFrame:
    """Partially deduplicate each partition by dropping duplicates within each Arrow batch.

    Streaming `dropDuplicates` has no map-side aggregation, so all copies of a heavily duplicated
    row would otherwise be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())

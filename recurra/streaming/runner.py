"""Shared streaming utilities: the file source, trigger options, and exactly-once writes to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from recurra.session import default_settings, is_local_mode
from recurra.sources.schemas import RAW_SCHEMAS, to_ddl
from recurra.sources.stored_tables import StoredTable
from recurra.sources.tables import get_export_path

# State is never evicted, so default to RocksDB to keep it on executor disk, not the heap. Session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark ignores new files that are more than a week older than the latest file.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and rate limit options for a file stream.

    Attributes:
        files_per_batch: maximum number of files per export in each micro-batch.
        poll_interval: processing-time trigger interval, such as `"1 minute"`, to keep the job running.
            By default the job stops after processing all available files.
    """

    files_per_batch: int = 1000
    poll_interval: str | None = None


def read_export_stream(
    spark: SparkSession, data_dir: str, name: str, pace: TriggerOptions
) -> DataFrame:
    """Stream an export with its declared schema. The path is a glob, so it can match a directory or a single file."""
    reader = spark.readStream.schema(to_ddl(RAW_SCHEMAS[name]))
    reader = reader.options(
        maxFilesPerTrigger=pace.files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(get_export_path(data_dir, f"{{{name}}}"))


def write_stream_to_table(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, str], None],
    pace: TriggerOptions,
    stateful: bool = False,
) -> None:
    """Call `process_batch` for each uncommitted micro-batch, passing a batch name that sorts in batch order.

    `process_batch` must commit to `table` under that name as its last step. After a restart Spark replays the last
    batch, which is skipped if it is already committed.

    The state of a `stateful` stream only advances if the whole batch is evaluated. `process_batch` can't guarantee
    that, because a join with an empty table is optimized away, so stateful batches are first cached with a noop write.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id:012d}"
        try:
            if stateful:
                batch_df.persist().write.format("noop").mode("append").save()
            if not table.has(batch_name):
                process_batch(batch_df, batch_name)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)
    _run_query(stream_df.sparkSession, writer, f"{table.path}/checkpoint", pace)


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    pace: TriggerOptions,
) -> None:
    """Run a streaming query until it terminates, checkpointing its offsets and state to `checkpoint_dir`.

    The number of state store partitions is fixed on the first run by `spark.sql.shuffle.partitions`.
    In local mode it defaults to one per core unless the session sets it.
    """
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    trigger = (
        {"processingTime": pace.poll_interval}
        if pace.poll_interval
        else {"availableNow": True}
    )
    with default_settings(spark, defaults):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()

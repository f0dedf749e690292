"""Discovery of export files that an incremental job has not yet ingested."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.sources.files import list_file_metadata, escape_glob
from recurra.sources.schemas import RAW_SCHEMAS, to_ddl
from recurra.sources.stored_tables import StoredTable
from recurra.sources.tables import get_export_path

logger = logging.getLogger(__name__)

_LEDGER_SCHEMA = "path string, length bigint, modified bigint, arrival bigint, starts_over boolean, note string"


@dataclass(frozen=True)
class FileBatch:
    """The `rows` of the files discovered in one run, with a `name` and `note` that are stable across retries.

    `starts_over` marks a full reload: an ingested file was modified or deleted, so `rows` covers the entire export.
    """

    name: str
    rows: DataFrame
    starts_over: bool
    note: str


def discover_file_batches(
    spark: SparkSession, data_dir: str, export: str, ledger_dir: str, note: str = ""
) -> Iterator[FileBatch]:
    """Yield the last recorded batch, which an interrupted run may not have finished, then a batch of any new files.

    Files are recorded in the ledger before they are yielded. The caller must finish each batch before requesting
    the next, and commit under the batch name so that replays are idempotent.
    """
    ledger = StoredTable(spark, ledger_dir, _LEDGER_SCHEMA)
    current_files = list_file_metadata(spark, get_export_path(data_dir, export))

    def build_ledger_entries(files: DataFrame, starts_over: bool) -> DataFrame:
        batch_id = F.lit(ledger.commits()).cast("long")
        return files.withColumns(
            {
                "arrival": batch_id,
                "starts_over": F.lit(starts_over),
                "note": F.lit(note),
            }
        )

    def read_latest_batch() -> FileBatch:
        batch_id = ledger.commits() - 1
        files = ledger.read().where(F.col("arrival") == batch_id).collect()
        rows = spark.read.schema(to_ddl(RAW_SCHEMAS[export])).parquet(
            *(escape_glob(file.path) for file in files)
        )
        starts_over, batch_note = (
            (files[0].starts_over, files[0].note) if files else (True, note)
        )
        return FileBatch(f"arrival-{batch_id}", rows, starts_over, batch_note)

    if not ledger.commits():
        ledger.append(build_ledger_entries(current_files, starts_over=False))
    elif (
        not ledger.read()
        .join(current_files, current_files.columns, "left_anti")
        .isEmpty()
    ):
        logger.warning(
            "Files of %s were changed or removed after they were loaded; reading all of it again.",
            export,
        )
        ledger.replace(build_ledger_entries(current_files, starts_over=True))
    elif not (
        new_files := current_files.join(ledger.read(), "path", "left_anti")
    ).isEmpty():
        yield read_latest_batch()
        ledger.append(build_ledger_entries(new_files, starts_over=False))
    yield read_latest_batch()

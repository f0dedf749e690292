"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Result = TypeVar("Result")


def build_session(app_name: str = "recurra") -> SparkSession:
    """Build the Spark session for the CLI. The master and resources are configured through `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must be accessible to every executor.

    The directory is configured with `spark.checkpoint.dir`. The setting is optional only in local
    mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="recurra-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path in shared storage for a one-off run."""
    return output_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, so that it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Like `materialize`, but write a Parquet table that remains in shared storage.

    A checkpoint inherits the size estimate of its upstream joins. A Parquet table's actual size is known,
    so a small one is broadcast and estimates don't compound across loop iterations.
    """
    path = resolve_output_dir(df.sparkSession, None, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first error in submission order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

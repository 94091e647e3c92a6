"""SparkSession setup, the shared working folder, and configuration used by the operators."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from docloom.sources.files import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
TASK_ROWS_CONF = "spark.docloom.taskRows"
DEFAULT_TASK_ROWS = 200_000
BUCKETS_CONF = "spark.docloom.buckets"
MAX_CONCURRENT_JOBS = 8
ARROW_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
VECTOR_BATCH_ROWS = 1024

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

log = logging.getLogger(__name__)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any caller-provided session."""
    builder = SparkSession.builder.appName("docloom").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a task may process for one key before the key is split across tasks."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets for a new stored table. Defaults to one per cluster core."""
    return int(spark.conf.get(BUCKETS_CONF, str(spark.sparkContext.defaultParallelism)))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate tables and default outputs. It must be accessible to all executors."""
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise a unique path under the shared folder."""
    if path:
        return path
    folder = f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    log.info("no output folder was given; writing to %s", folder)
    return folder


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared folder and read it back.

    The data survives executor loss and is deleted when the application exits. The optimizer also gets accurate size
    statistics, so it can broadcast a small result in a join instead of shuffling the other side based on an estimate.
    """
    spark = rows.sparkSession
    path = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    rows.write.options(**parquet_options).parquet(path)
    Folder(spark, path).remove_on_exit()
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist on exit. Suits micro-batches, where ``materialize`` would leave files."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def vector_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the session's Arrow batch size to ``VECTOR_BATCH_ROWS`` rows.

    A Python worker holds one batch in memory while reading the next, and at Spark's default size each takes 15 MB for
    384-dimensional vectors. Only the context that lowered the setting restores it, so contexts may nest or overlap.
    """
    original_batch_size = spark.conf.get(ARROW_BATCH_ROWS_CONF)
    if 0 < int(original_batch_size) <= VECTOR_BATCH_ROWS:
        yield
        return
    spark.conf.set(ARROW_BATCH_ROWS_CONF, VECTOR_BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_ROWS_CONF, original_batch_size)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run ``action`` on each item in a thread pool so that small Spark jobs can share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

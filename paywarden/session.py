"""Helpers for Spark session setup, shared scratch storage and running independent jobs concurrently."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_THREADS = 9

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, spark_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master, memory and shuffle partition count are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (spark_conf or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate tables, which must be accessible to all executors.

    It is configured by ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="paywarden-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_run_id() -> str:
    """Generate a default run ID from the current UTC time, so IDs sort chronologically."""
    return f"run_{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions, such as a single compressed file, before expensive per-row work.

    A scan that already uses at least half the cores is returned unchanged to avoid shuffling a large table.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid launching Python tasks."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item on up to ``MAX_THREADS`` threads so the resulting Spark jobs share the cluster.

    A model fit is a long sequence of short jobs that leaves most cores idle when it runs alone.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


class JobLimiter:
    """Limits concurrent jobs by count (``max_jobs``) and combined size (``total``). An oversized job runs alone."""

    def __init__(self, max_jobs: int, total: float):
        self._jobs, self._total = max_jobs, total
        self._held: list[float] = []
        self._changed = threading.Condition()

    @contextmanager
    def holding(self, *sizes: float) -> Iterator[None]:
        """Block until there is capacity for jobs of the given sizes, then reserve it until the context exits."""
        with self._changed:
            self._changed.wait_for(
                lambda: not self._held or self.covers(*self._held, *sizes)
            )
            self._held += sizes
        try:
            yield
        finally:
            with self._changed:
                for size in sizes:
                    self._held.remove(size)
                self._changed.notify_all()

    def covers(self, *sizes: float) -> bool:
        """Return whether jobs of the given sizes fit within the count and combined size limits."""
        return len(sizes) <= self._jobs and sum(sizes) <= self._total


def compute_once[Result](func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe memoized getter. The first caller computes the result while other callers block."""
    lock, cached_func = threading.Lock(), cache(func)

    def get_result() -> Result:
        with lock:
            return cached_func()

    return get_result

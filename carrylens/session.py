"""Spark session utilities and the shared directory for intermediate results."""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
_MAX_CONCURRENT_JOBS = 8

# Reference count and original value for each (session, setting) overridden by ``using_setting``.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str] = {}
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that displays timestamps in UTC. No job depends on the time zone."""
    builder = SparkSession.builder.appName("carrylens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder shared by the cluster"
            )
        shared_dir = tempfile.mkdtemp(prefix="carrylens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{get_shared_dir(spark)}/carrylens/{name}-{uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, *, eager: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed.

    Set ``eager`` when concurrent jobs share the cache, or each of them would compute it.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def using_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting that Spark only exposes at session level.

    The original value is restored when the last block using the setting exits, across all threads.
    """
    setting_key = (spark, name)
    with _settings_lock:
        if not _setting_ref_counts[setting_key]:
            _original_settings[setting_key] = spark.conf.get(name)
            spark.conf.set(name, value)
        _setting_ref_counts[setting_key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts[setting_key] -= 1
            if not _setting_ref_counts[setting_key]:
                del _setting_ref_counts[setting_key]
                spark.conf.set(name, _original_settings.pop(setting_key))


def millisecond_parquet(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager under which Parquet timestamps are written as UTC milliseconds."""
    return using_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MILLIS"
    )


def run_concurrently[Result](
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle.

    Waits for all jobs, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

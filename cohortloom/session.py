"""Spark session creation and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 20
SPLIT_BYTES = 16 << 20
OPEN_PARTITIONS = 8

# These settings do not affect results, so the jobs can run in any session.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # A full build compiles several hundred classes, many of which are reused across stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile methods above this size, which a stage with many flags can reach.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Coded responses compress to a few bytes per row, so a megabyte of Parquet is a lot of work.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "512k",
}


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. If ``master`` is unset, use spark-submit's."""
    builder = SparkSession.builder.appName("cohortloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONF, **(conf or {})}).getOrCreate()
    for key, value in DEFAULT_SQL_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Bound the memory used by each scan task regardless of table size, in any session.

    Coded records take about forty times more space in a sort or a hash table than in Parquet.
    Within this context a task therefore reads at most ``SPLIT_BYTES``, and tables with few
    partitions use concurrent output writers instead of being sorted first.
    """
    split_key = "spark.sql.files.maxPartitionBytes"
    writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    conf = {}
    if parse_bytes(spark.conf.get(split_key)) > SPLIT_BYTES:
        conf[split_key] = str(SPLIT_BYTES)
    if spark.conf.get(writers_key, None) is None:
        conf[writers_key] = str(OPEN_PARTITIONS)
    with configured(spark, conf):
        yield


def in_bounded_tasks(job: Callable[..., T]) -> Callable[..., T]:
    """Decorate a job to run within ``bounded_tasks``. Its first argument must be the session."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> T:
        with bounded_tasks(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each job gets its own copy of the caller's job group, tags and context variables.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def once(job: Callable[[], T]) -> Callable[[], T]:
    """Memoise a job across threads: it runs once, and all callers share its result or exception."""
    lock, future = Lock(), Future()

    def wrapper() -> T:
        with lock:
            if not future.done():
                try:
                    future.set_result(job())
                except Exception as error:
                    future.set_exception(error)
        return future.result()

    return wrapper

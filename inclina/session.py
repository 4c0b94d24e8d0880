"""Spark session setup and helpers for checkpointing, partitioning and concurrency."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar
from urllib.parse import unquote, urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Key = TypeVar("Key")
Result = TypeVar("Result")


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library's jobs. Any other session also works."""
    builder = SparkSession.builder.appName("inclina").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.cleaner.periodicGC.interval": "5min",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode, it defaults to a temporary
    directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="inclina-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if f"{urlsplit(shared_dir).path.rstrip('/')}/" not in unquote(
        sc.getCheckpointDir() or ""
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it has at most ``max_rows`` rows.

    Adaptive query execution would detect the size too, but only after shuffling both join sides.
    """
    return broadcast(df) if df.count() <= max_rows else df


def get_num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at the default parallelism in local mode."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if _is_local_mode(spark)
        else configured
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition rows evenly before a transformation with a high per-row cost.

    Spark sizes tasks by input bytes, which underestimates a transformation that expands thirty
    values into more than a thousand.
    """
    return df.repartition(get_num_shuffle_partitions(df.sparkSession))


@contextmanager
def case_sensitive(spark: SparkSession, needed: bool = True) -> Iterator[None]:
    """Temporarily enable case-sensitive column resolution if ``needed`` is true."""
    conf_key = "spark.sql.caseSensitive"
    with ExitStack() as stack:
        if needed:
            stack.callback(spark.conf.set, conf_key, spark.conf.get(conf_key))
            spark.conf.set(conf_key, "true")
        yield


def run_concurrently(
    spark: SparkSession, steps: Mapping[Key, Callable[[], Result]], max_workers: int = 4
) -> dict[Key, Result]:
    """Run independent steps in a thread pool, overlapping their jobs to reduce idle time."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"

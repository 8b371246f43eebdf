"""SparkSession setup, shared scratch storage and common execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES_CONF = "spark.tapetone.maxBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_MAX_CONCURRENT_JOBS = 4

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Every load builds and compiles the same plans. These settings reuse generated code across
    # batches and streams, and avoid several JVM calls per column expression.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tapetone",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing comes from ``settings`` or cluster defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapetone-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def add_column_with_pushdown_barrier(
    rows: DataFrame, name: str, expr: Column
) -> DataFrame:
    """Add an expensive column, such as parsed text, without it being re-evaluated downstream.

    Spark inlines a projected expression into every pushed-down filter and into the loop of a
    later explode. Wrapping it in a generator prevents this, while filters on other columns are
    still pushed down to the scan.
    """
    return rows.withColumn(name, F.explode_outer(F.array(expr)))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the JSON-serialized size of ``rows`` is within the broadcast threshold."""
    max_bytes = int(
        rows.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    return (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its measured size is within the threshold.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df


def semi_join_null_safe(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to ``keys_df`` on all of its columns, using null-safe equality.

    A small key set is broadcast so that unmatched rows are dropped during the scan.
    """
    aliased_keys_df = keys_df.toDF(*(f"wanted_{name}" for name in keys_df.columns))
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"wanted_{name}")) for name in keys_df.columns
    ]
    return rows.join(broadcast_if_small(aliased_keys_df), join_conditions, "left_semi")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

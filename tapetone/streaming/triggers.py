"""Helpers to start streaming queries with periodic or one-off triggers and await termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Default trigger intervals for ingesting each feed and refreshing the derived tables.
PRICE_INTERVAL = timedelta(minutes=15)
NEWS_INTERVAL = timedelta(minutes=60)
REFRESH_INTERVAL = timedelta(seconds=300)

# Pass instead of an interval to process all available data and then stop.
TRIGGER_ONCE = None

# Daily aggregates are never evicted, so store their state on disk rather than on the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    checkpoint: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Pass new or updated rows to ``write_batch``, on startup and then at each trigger interval."""
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    if interval is TRIGGER_ONCE:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
        )
    with _temporary_conf_defaults(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return writer.foreachBatch(lambda batch_df, _: write_batch(batch_df)).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings the user has not set, so a query copies them on startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

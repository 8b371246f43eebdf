"""Execution helpers for the corpus operators: Arrow tasks, intermediate tables and skew joins."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapetone.session import new_scratch_path
from tapetone.sources.folders import HadoopPath

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]
Materializer = Callable[[DataFrame], DataFrame]

BATCH_BYTES = 4 << 20
DOCUMENT_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 256
_RESULTS_PER_BATCH = 4096


def document_key() -> Column:
    """Build the join ``key`` that links results to documents, even with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("key")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This is enough on one machine. On a cluster, install the package or pass it in ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_partitions(
    rows: DataFrame,
    transform: Callable[[Batches], Iterable[Columns]],
    schema: str,
    sized_by: str | None = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``transform``, which yields arrays keyed by column name, to each partition's batches.

    Each batch holds about ``batch_bytes`` of the ``sized_by`` column, so task memory depends on
    that limit and the largest value rather than on the row count.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for result in transform(
            _split_batches_by_bytes(batches, sized_by, batch_bytes)
            if sized_by
            else batches
        ):
            yield pa.RecordBatch.from_pydict(dict(result), arrow_schema)
        # Python workers are reused, and the next task may need this memory for something else.
        pa.default_memory_pool().release_unused()

    add_package_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **batch_options,
) -> DataFrame:
    """Apply ``transform`` to one batch at a time using ``map_partitions``."""
    return map_partitions(
        rows, lambda batches: map(transform, batches), schema, **batch_options
    )


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add or replace the ``schema`` columns by applying ``compute`` to valid UTF-8 text batches."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = _split_batches_by_bytes(
            iter([pa.record_batch({"text": texts})]), "text", BATCH_BYTES
        )
        outputs = [
            pa.RecordBatch.from_pydict(dict(compute(batch["text"])), arrow_schema)
            for batch in batches
        ]
        return pa.concat_arrays([output.to_struct_array() for output in outputs])

    add_package_to_worker_path(docs.sparkSession)
    results = F.arrow_udf(compute_columns, struct_type)(F.make_valid_utf8("text"))
    return docs.withColumns({name: results[name] for name in struct_type.names})


def _split_batches_by_bytes(
    batches: Batches, column: str, target_bytes: int
) -> Batches:
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
        )
        for start, count in zip(
            starts, np.diff(starts, append=len(sizes)), strict=True
        ):
            yield batch.slice(start, count)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once into a table in the shared directory, which survives executor loss."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    scratch_dir = HadoopPath(spark, new_scratch_path(spark, purpose))
    paths: list[str] = []

    def materialize_temp(rows: DataFrame) -> DataFrame:
        paths.append(f"{scratch_dir.path}/{len(paths)}")
        return _write_and_reload(rows, paths[-1])

    try:
        yield materialize_temp
    finally:
        scratch_dir.discard()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, freeing upstream shuffle files immediately."""
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(rows.schema).parquet(path)


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner-join ``rows`` to ``groups``, salting hot keys to handle skew.

    ``groups`` has one row per ``key``, with the group size in ``members``. Rows in the 10,000
    largest groups are salted by the ``spread_by`` column, and only those keys are broadcast. No
    other group can hold more than 1/10,000 of the rows.
    """
    left, right = salt_join_sides(rows, groups, key, spread_by)
    return left.join(right, [key, "salt"]).drop("salt")


def salt_join_sides(
    rows: DataFrame, groups: DataFrame, key: str, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of ``join_groups`` with their ``salt``, for reuse in repeated joins."""
    max_salts = 4 * shuffle_partitions(rows.sparkSession)
    num_salts = F.least(F.ceil(F.col("members") / _ROWS_PER_SALT), F.lit(max_salts))
    large_groups = groups.where(F.col("members") > _ROWS_PER_SALT).orderBy(
        F.desc("members"), key
    )
    hot_keys = F.broadcast(
        large_groups.limit(_MAX_HOT_KEYS).select(key, num_salts.alias("salts"))
    )
    num_buckets = F.coalesce("salts", F.lit(1))
    left = rows.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), num_buckets)
    )
    right = groups.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), num_buckets - 1))
    )
    return left.drop("salts"), right.drop("salts")


def map_groups(
    rows: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    transform: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group, sorted by ``order_by``, through ``transform``, which yields output rows.

    Unlike ``applyInArrow``, this has no per-group overhead and never buffers an entire group.
    """
    column_names = StructType.fromDDL(schema).names

    def process_groups(batches: Batches) -> Iterator[Columns]:
        records = chain.from_iterable(batch.to_pylist() for batch in batches)
        results = chain.from_iterable(
            transform(group) for _, group in groupby(records, itemgetter(key))
        )
        while chunk := list(islice(results, _RESULTS_PER_BATCH)):
            yield dict(
                zip(column_names, map(list, zip(*chunk, strict=True)), strict=True)
            )

    grouped = rows.repartition(key).sortWithinPartitions(key, *order_by)
    return map_partitions(grouped, process_groups, schema, sized_by=None)


def sample_labelled_rows(
    rows: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Sample up to ``max_ids`` labelled ids by hash and return their rows with a 0/1 ``label``.

    Null labels are skipped, and an id with both labels counts as 1. Only the ids and their labels
    are shuffled, not ``rows``.
    """
    valid_labels = labels.where(
        F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(F.col(label_col).cast("int")).alias("label")
    )
    return rows.join(
        F.broadcast(labels_by_id.orderBy(F.xxhash64("doc_id")).limit(max_ids)), "doc_id"
    )

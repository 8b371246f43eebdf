"""Merge-on-read result tables that upsert by key, appending only the changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapetone.functions.times import month_start
from tapetone.session import semi_join_null_safe
from tapetone.sources.folders import VERSION_PREFIX, HadoopPath, format_folder_name
from tapetone.sources.results import (
    BATCH_PREFIX,
    write_table_metadata,
    get_latest_per_key,
    read_result,
)
from tapetone.sources.tables import conform_to_schema, create_empty_df, read_table

_METADATA_FILE = "_notes.json"


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A single-writer result table with idempotent upserts.

    ``partitions`` maps partition column names to expressions. Each must depend only on the key and
    have low cardinality, such as a date. Once there are more than ``fold_after`` batches, a full
    rewrite compacts them into a new version.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partitions: dict[str, Column] = field(default_factory=dict)
    fold_after: int = 288

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._root.last_number(VERSION_PREFIX) > 0

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return read_result(self.spark, self.path)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, which holds all or some of the key columns.

        Partitions are pruned when the full key is given.
        """
        if not self.exists():
            return self.read()
        read_schema = StructType([*self.schema])
        for name in ("batch", *self.partitions):
            read_schema.add(name, "string")
        version_dir = self._root.newest()
        df = read_table(self.spark, version_dir.path, read_schema)
        if set(keys_df.columns) == set(self.key):
            for name, expr in self.partitions.items():
                partition_values = (
                    keys_df.select(expr.cast("string")).distinct().collect()
                )
                df = df.filter(F.col(name).isin([row[0] for row in partition_values]))
        latest_df = get_latest_per_key(
            semi_join_null_safe(df, keys_df),
            self.key,
            version_dir.last_number(BATCH_PREFIX),
        )
        return latest_df.select(*self.schema.names)

    def notes(self) -> dict:
        """Return the metadata stored with the latest batch."""
        return (
            (self._root.newest().newest(BATCH_PREFIX) / _METADATA_FILE).read_json()
            if self.exists()
            else {}
        )

    def replace(self, df: DataFrame, metadata: dict | None = None) -> None:
        """Replace the table's contents by committing ``df`` as a new version."""
        with self._root.publishing() as version_dir:
            write_table_metadata(version_dir, self.schema, self.key)
            self._write(df, version_dir / format_folder_name(BATCH_PREFIX, 1), metadata)

    def upsert(self, df: DataFrame, metadata: dict | None = None) -> None:
        """Upsert ``df``, replacing all existing rows with a matching key."""
        if not self.exists():
            self.replace(df, metadata)
            return
        version_dir = self._root.newest()
        with version_dir.publishing(BATCH_PREFIX) as batch_dir:
            self._write(df, batch_dir, metadata)
        if version_dir.last_number(BATCH_PREFIX) > self.fold_after:
            self.replace(self.read(), metadata)

    @property
    def _root(self) -> HadoopPath:
        return HadoopPath(self.spark, self.path)

    def _write(
        self, df: DataFrame, batch_dir: HadoopPath, metadata: dict | None
    ) -> None:
        """Write a batch, rebalancing so small partitions get one file and skewed ones are split."""
        partition_columns = list(self.partitions)
        df = (
            conform_to_schema(df, self.schema)
            .withColumns(self.partitions)
            .hint("rebalance", *partition_columns)
        )
        sorted_df = df.sortWithinPartitions(*partition_columns, *self.key)
        sorted_df.write.parquet(batch_dir.path, partitionBy=partition_columns)
        (batch_dir / _METADATA_FILE).write_json(metadata or {})


def open_monthly_table(
    spark: SparkSession, path: str, schema: StructType
) -> KeyedTable:
    """Open a table keyed by ticker and date.

    It is partitioned by month because a load touches all tickers but only a few dates.
    """
    month = month_start(F.col("date"))
    return KeyedTable(spark, path, schema, ["ticker", "date"], {"month": month})


def open_ticker_table(spark: SparkSession, path: str, schema: StructType) -> KeyedTable:
    """Open a table keyed by ticker, with a few rows per ticker that are replaced together."""
    return KeyedTable(spark, path, schema, ["ticker"])

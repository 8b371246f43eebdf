"""Quarantine storage for rejected records, with their rejection reason and raw content."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetone import schemas
from tapetone.session import cached
from tapetone.sources.folders import HadoopPath
from tapetone.sources.tables import conform_to_schema, create_empty_df, read_table


@dataclass(frozen=True)
class Quarantine:
    """Rejected records for one feed, in a separate directory so feeds can load concurrently."""

    spark: SparkSession
    root: str
    feed: str

    @property
    def path(self) -> str:
        return f"{self.root}/{self.feed}"

    def read(self) -> DataFrame:
        """Return all quarantined records for this feed."""
        if not HadoopPath(self.spark, self.path).exists():
            return create_empty_df(self.spark, schemas.QUARANTINE)
        return read_table(self.spark, self.path, schemas.QUARANTINE)

    def add(self, rejected_df: DataFrame) -> None:
        """Append rejected records, skipping any that are already quarantined.

        ``reason`` and ``raw`` are required; ``record_id``, ``ticker`` and ``file`` are optional.
        The ``record_id`` and ``file`` ranges are pushed down to the scan of existing records.
        """
        df = conform_to_schema(
            rejected_df.withColumn("feed", F.lit(self.feed)), schemas.QUARANTINE
        )
        with cached(
            df.withColumn("fingerprint", F.sha2(F.to_json(F.struct("*")), 256))
        ) as df:
            if HadoopPath(self.spark, self.path).exists():
                df = df.join(
                    self._near(df).select("fingerprint"), "fingerprint", "left_anti"
                )
            if not df.isEmpty():
                df.select(*schemas.QUARANTINE.names).write.mode("append").parquet(
                    self.path
                )

    def _near(self, df: DataFrame) -> DataFrame:
        range_columns = ("record_id", "file")
        existing_df = self.read()
        ranges = df.agg(
            *(F.struct(F.min(name), F.max(name)) for name in range_columns)
        ).first()
        for name, (min_value, max_value) in zip(range_columns, ranges, strict=True):
            existing_df = existing_df.filter(
                F.col(name).isNull() | F.col(name).between(min_value, max_value)
            )
        return existing_df

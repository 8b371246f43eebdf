"""Helpers for reading Parquet tables and building DataFrames with explicit schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapetone import schemas
from tapetone.sources.folders import HadoopPath

# By default, a file stream ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"

_SCHEMAS = {
    "watchlists": schemas.WATCHLISTS,
    "price_bars": schemas.PRICE_BARS,
    "news_responses": schemas.NEWS_RESPONSES,
    "news_articles": schemas.NEWS_ARTICLES,
    "stock_prices": schemas.STOCK_PRICES,
    "news_sentiment": schemas.NEWS_SENTIMENT,
    "lexicon": schemas.LEXICON,
    "lexicon_extras": schemas.LEXICON,
    "emoji_descriptions": schemas.EMOJI_DESCRIPTIONS,
    "informal_headlines": schemas.INFORMAL_HEADLINES,
    "model_columns": schemas.MODEL_COLUMNS,
    "forest_trees": schemas.FOREST_TREES,
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with the given schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_folders(
    spark: SparkSession, root: str, subdirs: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet subdirectories of ``root`` as one DataFrame, empty if none are given."""
    if not subdirs:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(
        *(f"{root}/{subdir}" for subdir in subdirs)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read a directory or a single file as a stream, regardless of file age."""
    if HadoopPath(spark, path).is_file():
        parent_dir, _, file_name = HadoopPath(spark, path).absolute().rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(maxFileAge=_MAX_FILE_AGE, **options).load(path)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, filling missing columns with null."""
    existing_columns = set(df.columns)
    exprs = {
        name: F.col(name) if name in existing_columns else F.lit(None)
        for name in schema.names
    }
    return df.select(*(exprs[f.name].cast(f.dataType).alias(f.name) for f in schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def create_literal_df(
    spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame, such as model metrics, via Arrow so no Python worker is needed."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
    return spark.createDataFrame(arrow_table, schema)


@dataclass(frozen=True)
class DataFolder:
    """A directory that stores each input table as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), _SCHEMAS[name])

    def optional(self, name: str) -> DataFrame | None:
        """Read the named table, or return None if it does not exist."""
        return self[name] if HadoopPath(self.spark, self.path(name)).exists() else None

    def stream(self, name: str) -> DataFrame:
        """Read the named table as a file stream."""
        return stream_files(self.spark, self.path(name), _SCHEMAS[name])

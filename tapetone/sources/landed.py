"""Readers for the Parquet, CSV and JSON feeds that collectors write to the landing zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tapetone import schemas
from tapetone.functions.numbers import all_not_null
from tapetone.session import checkpoint_to_shared_dir, add_column_with_pushdown_barrier
from tapetone.sources.quarantine import Quarantine
from tapetone.sources.tables import stream_files

FILE_FORMATS = ("parquet", "csv", "json")

_TEXT_LINE_SCHEMA = StructType().add("value", "string")
_CORRUPT_RECORD_COLUMN = "_corrupt_record"

_CSV_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "escape": '"',
    # Python writes NaN as "nan"; "NaN" is still parsed as a number.
    "nanValue": "nan",
    # With the default nullValue, a quoted empty string would also be parsed as null.
    "nullValue": "\x00",
}
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
}


@dataclass(frozen=True)
class Feed:
    """A landing directory and the schema of its records.

    JSON and CSV files contain one record per line. CSV columns follow the schema order, and the
    header is optional. Both formats are read as text and parsed line by line, so a malformed
    line keeps its raw text and file name, cannot corrupt adjacent records, and is detected
    regardless of column pruning.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"file format must be one of {FILE_FORMATS}: {self.file_format}"
            )

    @classmethod
    def of_bars(
        cls, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> Feed:
        """Create the price feed: a full trading session of five-minute bars per poll."""
        return cls(spark, path, schemas.PRICE_BARS, file_format)

    @classmethod
    def of_responses(
        cls, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> Feed:
        """Create the news feed: one raw response per search request."""
        return cls(spark, path, schemas.NEWS_RESPONSES, file_format)

    def read(self, quarantine: Quarantine, with_blanks: bool = False) -> DataFrame:
        """Read all files in the landing directory and parse them with ``records``."""
        reader = self.spark.read.format(self._scan_format).schema(self._scan_schema)
        return self.records(
            self._with_file(reader.load(self.path)), quarantine, with_blanks
        )

    def stream(self) -> DataFrame:
        """Stream the landing directory. Use ``records`` to parse each micro-batch."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return self._with_file(
            stream_files(
                self.spark, self.path, self._scan_schema, self._scan_format, **options
            )
        )

    def records(
        self, raw_df: DataFrame, quarantine: Quarantine, with_blanks: bool = False
    ) -> DataFrame:
        """Parse raw input once, quarantine malformed lines and return the valid records.

        If ``with_blanks`` is set, a malformed line whose required fields can be parsed is also
        returned, as a placeholder record with all other fields null.
        """
        if self.file_format == "parquet":
            return raw_df.select(*self.schema.names)
        if self.file_format == "csv":
            header_pattern = ",".join(f'"?{name}"?' for name in self.schema.names)
            raw_df = raw_df.filter(~F.col("value").rlike(rf"\A{header_pattern}\z"))
        parsed_df = add_column_with_pushdown_barrier(
            raw_df, "record", self._parse(F.col("value"))
        )
        has_required_fields = all_not_null(
            f"record.{name}" for name in schemas.get_required_columns(self.schema)
        )
        is_valid = (
            has_required_fields & F.col("record")[_CORRUPT_RECORD_COLUMN].isNull()
        )
        error_details = F.when(
            ~is_valid, F.struct(F.col("value").alias("raw"), "file")
        ).alias("evidence")
        parsed_df = checkpoint_to_shared_dir(parsed_df.select("record", error_details))
        quarantine.add(
            parsed_df.filter(~is_valid).select(
                "evidence.*", F.lit("bad_line").alias("reason")
            )
        )

        def extract_field(field: StructField) -> Column:
            parsed_value = F.col("record")[field.name]
            return (
                F.when(is_valid, parsed_value) if field.nullable else parsed_value
            ).alias(field.name)

        return parsed_df.filter(
            has_required_fields if with_blanks else is_valid
        ).select(*map(extract_field, self.schema))

    @property
    def _scan_format(self) -> str:
        return "parquet" if self.file_format == "parquet" else "text"

    @property
    def _scan_schema(self) -> StructType:
        return self.schema if self.file_format == "parquet" else _TEXT_LINE_SCHEMA

    def _with_file(self, raw_df: DataFrame) -> DataFrame:
        if self.file_format == "parquet":
            return raw_df
        return raw_df.withColumn("file", F.col("_metadata.file_path"))

    def _parse(self, line: Column) -> Column:
        schema = f"{self.schema.toNullable().toDDL()}, {_CORRUPT_RECORD_COLUMN} string"
        if self.file_format == "csv":
            return F.from_csv(line, schema, _CSV_OPTIONS)
        return F.from_json(line, schema, _JSON_OPTIONS)

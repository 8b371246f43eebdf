"""Append-only source-of-truth tables for prices and news.

Both are stored as plain Parquet::

    stock_prices/version-0000001/_table.json                   schema and historical data path
    stock_prices/version-0000001/load-0000001/part-*.parquet   one directory per load

Loads are validated before commit, so a failed, rejected or empty load adds no directory.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapetone import schemas
from tapetone.functions.numbers import all_not_null
from tapetone.operators.ranking import add_global_row_number
from tapetone.sources.folders import VERSION_PREFIX, HadoopPath, format_folder_name
from tapetone.sources.quarantine import Quarantine
from tapetone.sources.tables import (
    conform_to_schema,
    read_folders,
    read_table,
    stream_files,
)

_LOAD_PREFIX = "load"
_TABLE_METADATA_FILE = "_table.json"
_LOAD_SUMMARY_FILE = "_load.json"

# A load with no recorded origin range may contain any origin id, so it must never be pruned.
_UNBOUNDED_ORIGIN_RANGE = {
    "top_origin": 2**63 - 1,
    "first_origin": -(2**63),
    "last_origin": 2**63 - 1,
}


class ConstraintError(ValueError):
    """Raised when rows violate a not-null or unique id constraint."""


class TableOffset(NamedTuple):
    """A position in a stored table: its version and the number of loads committed to it."""

    version: str = ""
    loads: int = 0


class _LoadSummary(NamedTuple):
    """A load's row count and origin range, plus the table's id and origin high-water marks."""

    top_id: int
    top_origin: int | None = None
    rows: int = 0
    first_origin: int | None = None
    last_origin: int | None = None


@dataclass(frozen=True)
class AppendOnlyTable:
    """A single-writer, append-only table with not-null constraints and a unique ``id``."""

    spark: SparkSession
    path: str
    schema: StructType
    origin: StructType

    def create(self, history_path: str | None = None) -> None:
        """Create the table if it does not exist.

        ``history_path`` points to existing Parquet data that satisfies the same constraints.
        It is referenced in place as the table's initial rows and is never copied or modified.
        """
        if self._root.last_number(VERSION_PREFIX):
            return
        max_id = 0
        if history_path:
            history_path = HadoopPath(self.spark, history_path).absolute()
            max_id = (
                read_table(self.spark, history_path, self.schema)
                .agg(F.max("id"))
                .first()[0]
                or 0
            )
        with self._root.publishing() as version_dir:
            self._describe(version_dir, history_path, max_id)

    def version(self) -> str:
        """Return the current version name, which changes only on a rewrite."""
        return self._root.newest().name

    def stored_schema(self) -> StructType:
        """Return the schema recorded in the table metadata."""
        return StructType.fromJson(_read_table_metadata(self._root.newest())["schema"])

    def read(self) -> DataFrame:
        """Return a snapshot of all rows that is unaffected by later loads."""
        return self.read_with_origin().select(*self.schema.names)

    def read_with_origin(self) -> DataFrame:
        """Return all rows with their origin columns (source poll or response), null if unknown."""
        return self.read_between(None, self.bookmark())

    def stream(self) -> DataFrame:
        """Stream all existing rows and any later loads to the current version."""
        version_dir = self._root.newest()
        loads_df = stream_files(
            self.spark, version_dir.path, self.schema, recursiveFileLookup=True
        )
        history_path = _read_table_metadata(version_dir)["history"]
        if not history_path:
            return loads_df
        return (
            stream_files(self.spark, history_path, self.schema)
            .select(*self.schema.names)
            .union(loads_df)
        )

    def bookmark(self) -> TableOffset:
        """Return the table's current offset, for use with ``read_between``."""
        version_dir = self._root.newest()
        return TableOffset(version_dir.name, version_dir.last_number(_LOAD_PREFIX))

    def read_between(self, start: TableOffset | None, end: TableOffset) -> DataFrame:
        """Return the rows added after ``start`` and up to ``end``, within a single version.

        If ``start`` is None, read from the beginning, including historical data.
        """
        version_dir = self._root / end.version
        loads_df = self._read_loads(
            version_dir, range(start.loads + 1 if start else 1, end.loads + 1)
        )
        history_path = None if start else _read_table_metadata(version_dir)["history"]
        return (
            read_table(self.spark, history_path, self._file_schema).union(loads_df)
            if history_path
            else loads_df
        )

    def not_yet_loaded(self, df: DataFrame, origin_columns: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` that match no previously loaded row on ``origin_columns``.

        Each load records its range of poll or response ids, so only loads whose range overlaps
        that of ``df`` are scanned.
        """
        version_dir = self._root.newest()
        origin_column = self.origin.names[0]
        if not version_dir.last_number(_LOAD_PREFIX):
            return df
        min_origin, max_origin = df.agg(
            F.min(origin_column), F.max(origin_column)
        ).first()
        load_numbers = (
            []
            if min_origin is None
            else _find_overlapping_loads(version_dir, min_origin, max_origin)
        )
        loaded_df = self._read_loads(version_dir, load_numbers).filter(
            F.col(origin_column).between(min_origin, max_origin)
        )
        return df.join(
            loaded_df.select(*origin_columns), list(origin_columns), "left_anti"
        )

    def append(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Append ``df`` with sequential ids in ``order_by`` order and return the written rows."""
        start = self.bookmark()
        with self._next_load() as (version_dir, load_dir):
            previous_summary = _read_load_summary(
                version_dir, version_dir.last_number(_LOAD_PREFIX)
            )
            numbered_df = add_global_row_number(df, list(order_by), "id")
            self._write_load(
                numbered_df.withColumn("id", F.col("id") + previous_summary.top_id),
                load_dir,
                previous_summary,
            )
        return self.read_between(start, self.bookmark())

    def insert(self, df: DataFrame) -> None:
        """Insert ``df`` with its existing ids, raising ``ConstraintError`` on duplicate ids."""
        with self._next_load() as (version_dir, load_dir):
            written_df = self._write_load(
                df,
                load_dir,
                _read_load_summary(version_dir, version_dir.last_number(_LOAD_PREFIX)),
            )
            ids_df = written_df.select("id").union(self.read().select("id"))
            if (
                duplicate_count := ids_df.groupBy("id")
                .count()
                .filter(F.col("count") > 1)
                .count()
            ):
                raise ConstraintError(
                    f"{duplicate_count} ids would occur twice in {self.path}"
                )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``transform``, which must preserve ids, to all rows and commit a new version.

        Returns the written rows including ``extra_columns``, which are hidden from other readers.
        The previous version stays on disk for in-flight readers and for rollback.
        """
        start = self.bookmark()
        first_load_name = format_folder_name(_LOAD_PREFIX, 1)
        previous_summary = _read_load_summary(self._root / start.version, start.loads)
        with self._root.publishing() as version_dir:
            self._describe(version_dir, None, 0)
            transformed_df = transform(self.read_between(None, start))
            schema = self._write_load(
                transformed_df,
                version_dir / first_load_name,
                previous_summary,
                extra_columns,
            ).schema
            if self.bookmark() != start:
                raise RuntimeError(
                    f"{self.path} took a load during its rewrite; run it again"
                )
        return read_table(
            self.spark, f"{self.path}/{version_dir.name}/{first_load_name}", schema
        )

    @contextmanager
    def _next_load(self) -> Iterator[tuple[HadoopPath, HadoopPath]]:
        """Yield the current version directory and the staging directory for its next load."""
        version_dir = self._root.newest()
        with version_dir.publishing(_LOAD_PREFIX) as load_dir:
            yield version_dir, load_dir
            if self.version() != version_dir.name:
                raise RuntimeError(
                    f"{self.path} was rewritten during a load; run it again"
                )
            if not (load_dir / _LOAD_SUMMARY_FILE).read_json()["rows"]:
                load_dir.discard()

    def _read_loads(
        self, version_dir: HadoopPath, load_numbers: Iterable[int]
    ) -> DataFrame:
        load_names = [
            format_folder_name(_LOAD_PREFIX, number) for number in load_numbers
        ]
        return read_folders(self.spark, version_dir.path, load_names, self._file_schema)

    def _write_load(
        self,
        df: DataFrame,
        load_dir: HadoopPath,
        previous_summary: _LoadSummary,
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        schema = StructType(
            [*self._file_schema, *(df.schema[name] for name in extra_columns)]
        )
        conform_to_schema(df, schema).write.parquet(load_dir.path)
        written_df = read_table(self.spark, load_dir.path, schema)
        origin_column = self.origin.names[0]
        required_columns = schemas.get_required_columns(self.schema)
        # Two narrow scans: one reads the ids, and the not-null check uses Parquet's null counts.
        violations_df = written_df.filter(~all_not_null(required_columns)).select(
            F.lit(True).alias("lacking")
        )
        combined_df = written_df.select("id", origin_column).unionByName(
            violations_df, allowMissingColumns=True
        )
        origin_bounds = F.min(origin_column), F.max(origin_column)
        stats_df = combined_df.agg(
            F.count("id"), F.max("id"), *origin_bounds, F.count("lacking")
        )
        row_count, max_id, min_origin, max_origin, violation_count = stats_df.first()
        if violation_count:
            raise ConstraintError(
                f"{violation_count} rows for {self.path} lack one of {required_columns}"
            )
        table_max_origin = max(
            {previous_summary.top_origin, max_origin} - {None}, default=None
        )
        summary = _LoadSummary(
            max(previous_summary.top_id, max_id or 0),
            table_max_origin,
            row_count,
            min_origin,
            max_origin,
        )
        (load_dir / _LOAD_SUMMARY_FILE).write_json(summary._asdict())
        return written_df

    def _describe(
        self, version_dir: HadoopPath, history_path: str | None, max_id: int
    ) -> None:
        metadata = {
            "schema": self.schema.jsonValue(),
            "history": history_path,
            "top_id": max_id,
        }
        (version_dir / _TABLE_METADATA_FILE).write_json(metadata)

    @property
    def _root(self) -> HadoopPath:
        return HadoopPath(self.spark, self.path)

    @property
    def _file_schema(self) -> StructType:
        return StructType([*self.schema, *self.origin])


@dataclass(frozen=True)
class Store:
    """A storage location for the price and news tables, their quarantine and load reports."""

    spark: SparkSession
    location: str

    @property
    def prices(self) -> AppendOnlyTable:
        path = f"{self.location}/stock_prices"
        return AppendOnlyTable(
            self.spark, path, schemas.STOCK_PRICES, schemas.PRICE_ORIGIN
        )

    @property
    def news(self) -> AppendOnlyTable:
        path = f"{self.location}/news_sentiment"
        return AppendOnlyTable(
            self.spark, path, schemas.NEWS_SENTIMENT, schemas.NEWS_ORIGIN
        )

    @property
    def tables(self) -> dict[str, AppendOnlyTable]:
        return {"stock_prices": self.prices, "news_sentiment": self.news}

    def quarantine(self, feed: str) -> Quarantine:
        """Return the quarantine for a feed's rejected records."""
        return Quarantine(self.spark, f"{self.location}/quarantine", feed)

    def report_path(self, name: str) -> str:
        """Return the path of the result table for the named load report."""
        return f"{self.location}/reports/{name}"


def _read_table_metadata(version_dir: HadoopPath) -> dict:
    return (version_dir / _TABLE_METADATA_FILE).read_json()


def _read_load_summary(version_dir: HadoopPath, load_number: int) -> _LoadSummary:
    """Read a load's recorded statistics without scanning its data. Load 0 is historical data."""
    if not load_number:
        return _LoadSummary(_read_table_metadata(version_dir)["top_id"])
    return _LoadSummary(
        **_UNBOUNDED_ORIGIN_RANGE
        | (
            version_dir
            / format_folder_name(_LOAD_PREFIX, load_number)
            / _LOAD_SUMMARY_FILE
        ).read_json()
    )


def _find_overlapping_loads(
    version_dir: HadoopPath, min_origin: int, max_origin: int
) -> Iterator[int]:
    """Yield the numbers of loads whose origin range overlaps the given range, newest first.

    Stops once the origin high-water mark is below ``min_origin``, as no older load can overlap.
    """
    for load_number in range(version_dir.last_number(_LOAD_PREFIX), 0, -1):
        summary = _read_load_summary(version_dir, load_number)
        if summary.top_origin is None or summary.top_origin < min_origin:
            return
        load_min = summary.first_origin
        load_max = summary.last_origin
        if load_max is not None and load_min <= max_origin and min_origin <= load_max:
            yield load_number

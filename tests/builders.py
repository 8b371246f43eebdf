"""Builders for small input tables. All tickers, prices and headlines in the tests are synthetic."""

import json
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapetone import schemas
from tapetone.sources.keyed import KeyedTable

NAN = float("nan")

LEXICON_ENTRIES = {
    "strong": ("tone", 2.0),
    "weak": ("tone", -2.0),
    "naïve": ("tone", -1.1),
    "well-run": ("tone", 1.7),
    "fair": ("tone", 0.1),
    "very": ("booster", 0.293),
    "barely": ("booster", -0.293),
    "not": ("negator", 0.0),
    "never": ("negator", 0.0),
    "without": ("negator", 0.0),
}


def make_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_landing_file(landing_dir: Path, schema: StructType, rows: list[tuple]) -> str:
    """Atomically add a Parquet file to a directory by writing a hidden file and renaming it."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), landing_dir / "_landing")
    (landing_dir / "_landing").rename(landing_dir / f"{uuid.uuid4().hex}.parquet")
    return str(landing_dir)


def track_computed_rows(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns, sorted nulls first, as tuples or as scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def read_last_batch(table: KeyedTable) -> DataFrame:
    """Read the rows from the most recent batch written to a table."""
    return table.spark.read.parquet(
        str(max(Path(table.path).glob("version-*/batch=*")))
    )


def make_price(
    id,
    timestamp,
    close=10.0,
    *,
    ticker="AAA",
    open=10.0,
    high=12.0,
    low=8.0,
    volume=100,
):
    return id, ticker, timestamp, open, high, low, close, volume


def make_article(
    id, published_at, score=0.5, label="positive", *, ticker="AAA", headline="h"
):
    return (
        id,
        ticker,
        headline,
        "wire",
        published_at,
        score,
        label,
        "2025-06-01 00:00:00",
    )


def make_bar(
    poll_id, bar_no, bar_ts, *, ticker="AAA", close=10.0, volume=100.0, polled_at=None
):
    bar_start = datetime.fromisoformat(bar_ts)
    poll_time = datetime.fromisoformat(polled_at) if polled_at else bar_start
    return poll_id, ticker, poll_time, bar_no, bar_start, 10.0, 12.0, 8.0, close, volume


def make_response(
    response_id, *titles, ticker="AAA", status=200, published_at="2025-01-06T12:00:00Z"
):
    articles = [
        {"title": t, "source": {"name": "wire"}, "publishedAt": published_at}
        for t in titles
    ]
    return (
        response_id,
        ticker,
        status,
        json.dumps({"articles": articles}),
        "2025-06-01 00:00:00",
    )


def watchlists(spark: SparkSession, *ticker_lists: str) -> DataFrame:
    return make_df(spark, schemas.WATCHLISTS, list(enumerate(ticker_lists)))


def lexicon(spark: SparkSession, valences: dict[str, float] | None = None) -> DataFrame:
    entries = LEXICON_ENTRIES | {
        token: ("tone", valence) for token, valence in (valences or {}).items()
    }
    return make_df(
        spark, schemas.LEXICON, [(token, *entry) for token, entry in entries.items()]
    )

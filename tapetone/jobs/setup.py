"""Jobs that create and profile the stored tables, in files or in a SQL database."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone import schemas
from tapetone.session import run_concurrently
from tapetone.sources.database import Database
from tapetone.sources.stored import Store, AppendOnlyTable
from tapetone.sources.tables import read_table

# Table name -> (schema, numeric column to summarise, text column to summarise).
_DATABASE_TABLES = {
    "stock_prices": (schemas.STOCK_PRICES, "close", "timestamp"),
    "news_sentiment": (schemas.NEWS_SENTIMENT, "sentiment_score", "headline"),
}


def create_tables(
    store: Store,
    price_history: str | None = None,
    news_history: str | None = None,
    copy: bool = False,
) -> None:
    """Create both stored tables if they do not exist, seeding them with any historical data.

    By default the history is read in place without validation. With ``copy``, it is validated
    against the constraints and copied in. Non-empty tables are left unchanged.
    """

    def initialize_table(table: AppendOnlyTable, history_path: str | None) -> None:
        table.create(None if copy else history_path)
        if copy and history_path and table.read().isEmpty():
            table.insert(read_table(store.spark, history_path, table.schema))

    run_concurrently(
        store.spark,
        partial(initialize_table, store.prices, price_history),
        partial(initialize_table, store.news, news_history),
    )


def describe_tables(store: Store) -> DataFrame:
    """Return each stored column's position, type, nullability, row count and null count."""
    return reduce(
        DataFrame.union,
        (_describe(name, table) for name, table in store.tables.items()),
    )


def append_to_database(database: Database, prices: DataFrame, news: DataFrame) -> None:
    """Append prices and news to a SQL database, creating the tables if they do not exist."""
    append_tasks = []
    for name, df in {"stock_prices": prices, "news_sentiment": news}.items():
        schema, _, _ = _DATABASE_TABLES[name]
        database.create_table(name, schema)
        append_tasks.append(partial(database.append, name, df.select(*schema.names)))
    run_concurrently(database.spark, *append_tasks)


def export_database(database: Database, store: Store) -> None:
    """Copy the stored tables into a SQL database. The target tables must be empty or absent."""
    for name, table in store.tables.items():
        database.create_table(name, table.schema)
        if not database.scan(name, table.schema).isEmpty():
            raise ValueError(
                f"the database's {name} has rows; an export would store them twice"
            )
    append_to_database(database, store.prices.read(), store.news.read())


def import_database(database: Database, store: Store) -> None:
    """Load a SQL database into the stored tables, preserving ids. The store must be empty."""
    create_tables(store)
    if non_empty := [
        name for name, table in store.tables.items() if not table.read().isEmpty()
    ]:
        raise ValueError(f"the store has rows in {non_empty}; import into an empty one")
    for name, table in store.tables.items():
        table.insert(database.scan(name, table.schema))


def describe_database(database: Database) -> DataFrame:
    """Return summary statistics per table and ticker, for reconciling a database copy."""
    summaries = (
        database.scan(name, schema)
        .groupBy(F.lit(name).alias("table_name"), "ticker")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count(numeric_column).alias("value_count"),
            F.max(numeric_column).alias("max_value"),
            F.sum(F.octet_length(text_column)).alias("text_bytes"),
        )
        for name, (schema, numeric_column, text_column) in _DATABASE_TABLES.items()
    )
    return reduce(DataFrame.union, summaries)


def _describe(name: str, table: AppendOnlyTable) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(not field.nullable).alias("required"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(field.name).isNull()).alias("null_count"),
        )
        for ordinal, field in enumerate(table.stored_schema(), start=1)
    ]
    return (
        table.read()
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )

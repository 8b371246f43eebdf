"""Input tables and output locations for a named query."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tapetone.jobs.setup import create_tables
from tapetone.models.saved_forest import SavedForest
from tapetone.operators.features import feature_table
from tapetone.session import new_scratch_path
from tapetone.sources.landed import Feed
from tapetone.sources.stored import Store
from tapetone.sources.tables import DataFolder


class Workspace:
    """Context for a single run over a directory of input tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = DataFolder(spark, data_dir)

    @property
    def prices(self) -> DataFrame:
        return self.tables["stock_prices"]

    @property
    def news(self) -> DataFrame:
        return self.tables["news_sentiment"]

    @property
    def bars(self) -> DataFrame:
        return self.tables["price_bars"]

    @property
    def responses(self) -> DataFrame:
        return self.tables["news_responses"]

    @property
    def watchlists(self) -> DataFrame:
        return self.tables["watchlists"]

    @property
    def lexicon(self) -> DataFrame:
        return self.tables["lexicon"]

    @property
    def features(self) -> DataFrame:
        return feature_table(self.prices, self.news)

    @property
    def price_feed(self) -> Feed:
        return Feed.of_bars(self.spark, self.tables.path("price_bars"))

    @property
    def news_feed(self) -> Feed:
        return Feed.of_responses(self.spark, self.tables.path("news_responses"))

    @cached_property
    def forest(self) -> SavedForest:
        return SavedForest.load(self.spark, self.tables.root)

    def output(self, name: str) -> str:
        """Return an output path unique to this run."""
        return f"{self._folder}/{name}"

    def store(self, *seed_tables: str) -> Store:
        """Return this run's store, seeding ``seed_tables`` from the inputs. Others start empty."""
        store = Store(self.spark, self.output("store"))
        history_paths = {name: self.tables.path(name) for name in seed_tables}
        create_tables(
            store,
            history_paths.get("stock_prices"),
            history_paths.get("news_sentiment"),
        )
        return store

    @cached_property
    def _folder(self) -> str:
        return new_scratch_path(self.spark, "query")

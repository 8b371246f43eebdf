"""Random forest training for next-day price direction.

MLlib densifies the one-hot ticker indicators, at a cost of rows times tickers. Above a size
threshold, ``SparseForest`` trains the trees instead, using the same inputs and settings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapetone.models.inputs import INDICATOR_PREFIX, has_all_features, with_direction
from tapetone.models.saved_forest import SavedForest
from tapetone.models.sparse_forest import SparseForest
from tapetone.operators.daily import DAY_KEY
from tapetone.operators.features import MODEL_FEATURES
from tapetone.operators.ranking import add_global_row_number
from tapetone.schemas import FOREST_TREES, MODEL_COLUMNS
from tapetone.session import run_concurrently
from tapetone.sources.folders import HadoopPath
from tapetone.sources.tables import DataFolder, create_empty_df, create_literal_df

# Declare both classes so the positive-class probability exists even if all labels are 0.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# MLlib stores four bytes per row and input, so this caps each task's data at 256 MB.
_MAX_TASK_CELLS = 64_000_000
_MIN_TASK_ROWS = 1_000

# Maximum rows times tickers to train with MLlib; larger inputs use SparseForest.
_MAX_INDICATOR_CELLS = 10_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Each tree is fitted on ``row_share`` of the rows, sampled without replacement, and considers
    ``input_share`` of the inputs at each split. A leaf must hold at least ``min_leaf_rows`` rows.

    If set, ``max_rows`` caps the number of labelled training rows, which are sampled by hash.
    """

    num_trees: int = 30
    max_depth: int = 4
    max_bins: int = 32
    min_leaf_rows: int = 5
    row_share: float = 0.7
    input_share: float = 0.5
    seed: int = 7
    features: tuple[str, ...] = MODEL_FEATURES
    ticker_indicators: bool = True
    max_rows: int | None = None


DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class DirectionForest:
    """A fitted random forest. With an empty training set, it has no model and predicts null."""

    spark: SparkSession
    settings: ForestSettings
    trained_rows: int
    tickers: list[str]
    model: RandomForestClassificationModel | SparseForest | None

    @classmethod
    def fit(
        cls, training: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
    ) -> DirectionForest:
        """Fit a forest that predicts ``label`` from the features and the one-hot encoded ticker."""
        return cls.fit_grid(
            training, [(settings.num_trees, settings.max_depth)], settings
        )[0]

    @classmethod
    def fit_grid(
        cls,
        training: DataFrame,
        grid: Sequence[tuple[int, int]],
        settings: ForestSettings,
    ) -> list[DirectionForest]:
        """Fit a forest per ``(num_trees, max_depth)`` pair, equivalent to fitting each alone."""
        variants = [
            replace(settings, num_trees=trees, max_depth=depth) for trees, depth in grid
        ]
        if settings.max_rows is not None:
            hashed_df = training.withColumn(
                "draw", F.xxhash64(F.lit(settings.seed), *DAY_KEY)
            )
            training = add_global_row_number(hashed_df, "draw", "draw").filter(
                F.col("draw") <= settings.max_rows
            )
        spark = training.sparkSession
        num_rows = training.count()
        if num_rows == 0:
            return [cls(spark, variant, 0, [], None) for variant in variants]
        tickers = _ticker_vocabulary(training) if settings.ticker_indicators else []
        if num_rows * len(tickers) > _MAX_INDICATOR_CELLS:
            models = SparseForest.fit_grid(training, num_rows, grid, settings)
        else:
            fit_jobs = (
                partial(
                    _fit_with_ticker_indicators, training, num_rows, tickers, variant
                )
                for variant in variants
            )
            models = run_concurrently(spark, *fit_jobs)
        fitted = zip(variants, models, strict=True)
        return [
            cls(spark, variant, num_rows, tickers, model) for variant, model in fitted
        ]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DirectionForest:
        """Load the latest model version from ``folder``."""
        version = HadoopPath(spark, folder).newest()
        metadata = (version / "forest.json").read_json()
        defaults = asdict(DEFAULT_SETTINGS)
        values = {
            name: metadata["settings"].get(name, defaults[name]) for name in defaults
        }
        settings = ForestSettings(**values | {"features": tuple(values["features"])})
        num_rows = metadata["trained_rows"]
        if (version / "sparse").exists():
            model = SparseForest.load(version / "sparse")
        else:
            model = (
                RandomForestClassificationModel.load(f"{version.path}/mllib")
                if num_rows
                else None
            )
        return cls(spark, settings, num_rows, metadata["tickers"], model)

    def save(self, folder: str, for_serving: bool = False) -> None:
        """Save the model as a new version in ``folder``, with its settings, inputs and tickers.

        ``for_serving`` also writes the two tables that ``SavedForest`` reads.
        """
        metadata = {
            "settings": asdict(self.settings),
            "trained_rows": self.trained_rows,
            "input_names": self.input_names,
            "tickers": self.tickers,
        }
        with HadoopPath(self.spark, folder).publishing() as version:
            (version / "forest.json").write_json(metadata)
            if isinstance(self.model, SparseForest):
                self.model.save(version / "sparse")
            elif self.model:
                self.model.save(f"{version.path}/mllib")
            if for_serving:
                self._write_tables(DataFolder(self.spark, version.path))

    @property
    def input_names(self) -> list[str]:
        return [
            *self.settings.features,
            *(INDICATOR_PREFIX + ticker for ticker in self.tickers),
        ]

    def with_probability(self, features: DataFrame, name: str = "p_up") -> DataFrame:
        """Add the probability of a price increase, or null if any feature is missing."""
        if not self.model:
            return features.withColumn(name, F.lit(None).cast("double"))
        if isinstance(self.model, SparseForest):
            return SavedForest(self.model.trees, self._columns()).with_probability(
                features, name
            )
        p_up = F.when(has_all_features(), vector_to_array(F.col("probability"))[1])
        assembled_df = with_input_vector(features, self.settings.features, self.tickers)
        return self.model.transform(assembled_df).select(
            *features.columns, p_up.alias(name)
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``p_up`` and the predicted direction."""
        return with_direction(self.with_probability(features))

    def importances(self) -> dict[str, float]:
        """Return impurity-based feature importances, with indicators summed under ``ticker``."""
        feature_names = self.settings.features
        if not self.model:
            return dict.fromkeys([*feature_names, "ticker"], 0.0)
        if isinstance(self.model, SparseForest):
            importances = [
                self.model.shares.get(name, 0.0) for name in self.input_names
            ]
        else:
            importances = self.model.featureImportances.toArray().tolist()
        return dict(zip(feature_names, importances)) | {
            "ticker": math.fsum(importances[len(feature_names) :])
        }

    def _columns(self) -> DataFrame:
        slots = [(name, slot) for slot, name in enumerate(self.input_names)]
        return create_literal_df(self.spark, MODEL_COLUMNS.toDDL(), slots)

    def _write_tables(self, output_folder: DataFolder) -> None:
        columns_df = self._columns()
        trees_df = create_empty_df(self.spark, FOREST_TREES)
        if isinstance(self.model, SparseForest):
            trees_df = self.model.trees
        elif self.model:
            trees_df = _group_nodes_by_tree(
                self.spark.read.parquet(f"{output_folder.root}/mllib/data"), columns_df
            )
        trees_df.write.parquet(output_folder.path("forest_trees"))
        columns_df.write.parquet(output_folder.path("model_columns"))


def with_input_vector(
    rows: DataFrame, features: Sequence[str], tickers: list[str]
) -> DataFrame:
    """Add a vector of the features and the one-hot ticker; unknown tickers encode as all zeros."""
    stages, input_cols = [], list(features)
    if tickers:
        stages = [
            StringIndexerModel.from_labels(
                tickers, "ticker", "ticker_no", handleInvalid="keep"
            ),
            OneHotEncoder(inputCol="ticker_no", outputCol="indicators", dropLast=True),
        ]
        input_cols.append("indicators")
    stages.append(
        VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        )
    )
    assembled_df = Pipeline(stages=stages).fit(rows).transform(rows)
    # MLlib rejects categorical features on a single row. With one ticker the indicator is
    # constant, so it can be treated as numeric.
    return (
        assembled_df.withMetadata("features", {}) if len(tickers) == 1 else assembled_df
    )


def _fit_with_ticker_indicators(
    training: DataFrame, rows: int, tickers: list[str], settings: ForestSettings
) -> RandomForestClassificationModel:
    classifier = RandomForestClassifier(
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        bootstrap=False,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.input_share)),
        seed=settings.seed,
    )
    num_inputs = len(settings.features) + len(tickers)
    examples_df = _repartition_deterministically(
        training, rows, num_inputs
    ).withMetadata("label", _BINARY_LABEL_METADATA)
    return classifier.fit(with_input_vector(examples_df, settings.features, tickers))


def _repartition_deterministically(
    training: DataFrame, rows: int, num_inputs: int
) -> DataFrame:
    """Hash-partition the rows evenly and sort within each partition.

    Trees sample rows by position, so a retried task must see the same rows in the same order.
    """
    parallelism = training.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, rows // _MIN_TASK_ROWS),
        math.ceil(rows * num_inputs / _MAX_TASK_CELLS),
    )
    return training.repartition(num_partitions, *DAY_KEY).sortWithinPartitions(*DAY_KEY)


def _ticker_vocabulary(training: DataFrame) -> list[str]:
    return sorted(row.ticker for row in training.select("ticker").distinct().collect())


def _group_nodes_by_tree(nodes: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Aggregate node rows into one row per tree, whose size is bounded by the tree depth.

    MLlib stores an indicator split as the category that goes left. This is converted to a 0.5
    threshold, swapping the children if the category is 1. Trees that sampled no rows are dropped.
    """
    left_value = F.get("split.leftCategoriesOrThreshold", 0)
    is_categorical = F.col("split.numCategories") > 0
    swap_children = is_categorical & (left_value == 1)
    left = F.col("leftChild")
    right = F.col("rightChild")
    label_counts = F.col("impurityStats")
    fields = {
        "left_child": F.when(swap_children, right).otherwise(left),
        "right_child": F.when(swap_children, left).otherwise(right),
        "split_feature": F.coalesce("feature_name", F.lit("")),
        "threshold": F.when(is_categorical, 0.5).otherwise(
            F.coalesce(left_value, F.lit(0.0))
        ),
        "up_share": label_counts[1] / (label_counts[0] + label_counts[1]),
    }
    node = F.struct("id", *(value.alias(name) for name, value in fields.items()))
    return (
        nodes.select(F.col("treeID").cast("long").alias("tree_id"), "nodeData.*")
        .filter(label_counts[0] + label_counts[1] > 0)
        .join(columns_df, F.col("split.featureIndex") == F.col("slot"), "left")
        .groupBy("tree_id")
        .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        .select("tree_id", *(f"nodes.{name}" for name in fields))
    )

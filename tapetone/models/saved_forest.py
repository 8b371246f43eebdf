"""Inference for a random forest stored as two tables.

``model_columns`` lists the inputs, and ``forest_trees`` has one row per tree with its nodes as
parallel arrays. The format is library-agnostic, so a forest trained anywhere can be served.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tapetone.models.inputs import (
    INDICATOR_PREFIX,
    input_names,
    input_values,
    has_all_features,
    with_direction,
)
from tapetone.session import checkpoint_to_shared_dir
from tapetone.sources.folders import VERSION_PREFIX, HadoopPath
from tapetone.sources.tables import DataFolder

log = logging.getLogger(__name__)

# About 50 MB per worker. Larger forests are scored sequentially in slices of this size.
MAX_BROADCAST_NODES = 250_000


class SavedForest:
    """Scores feature rows by broadcasting the trees, which avoids a shuffle."""

    def __init__(
        self,
        trees: DataFrame,
        model_columns: DataFrame,
        max_nodes: int = MAX_BROADCAST_NODES,
    ):
        self.trees = trees
        self.input_names = input_names(model_columns)
        tree_sizes = sorted(trees.select("tree_id", F.size("left_child")).collect())
        self._tree_count = len(tree_sizes)
        self._slices = _split_tree_id_ranges(tree_sizes, max_nodes) or [(0, 0)]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SavedForest:
        """Load both tables from a directory, or from its latest version if it is versioned."""
        root = HadoopPath(spark, model_dir)
        tables = DataFolder(
            spark, root.newest().path if root.last_number(VERSION_PREFIX) else model_dir
        )
        return cls(tables["forest_trees"], tables["model_columns"])

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``p_up``, the mean leaf probability across trees, and the predicted direction.

        Rows with a missing feature get null predictions, as do all rows if the forest is empty.
        """
        return with_direction(self.with_probability(features))

    def with_probability(
        self, features: DataFrame, output_col: str = "p_up"
    ) -> DataFrame:
        """Add only the probability of an upward move."""
        scored_df = features.withColumn(output_col, self._first_slice)
        for id_range in self._slices[1:]:
            running_sum = F.col(output_col) + self._leaf_sum(*id_range)
            scored_df = checkpoint_to_shared_dir(
                scored_df.withColumn(output_col, running_sum)
            )
        return scored_df.withColumn(
            output_col, F.try_divide(output_col, F.lit(self._tree_count))
        )

    @cached_property
    def _first_slice(self) -> Column:
        return self._leaf_sum(*self._slices[0])

    def _leaf_sum(self, first_id: int, last_id: int) -> Column:
        """Sum each row's leaf probabilities over the trees in an inclusive id range."""
        trees = sorted(
            self.trees.filter(F.col("tree_id").between(first_id, last_id)).collect()
        )
        split_features = {name for tree in trees for name in tree.split_feature if name}
        if unknown_features := sorted(split_features - set(self.input_names)):
            log.warning(
                "The forest splits on inputs that its columns do not list: %s",
                unknown_features,
            )
        indicators = sorted(
            name for name in split_features if name.startswith(INDICATOR_PREFIX)
        )
        numeric_features = sorted(split_features.difference(indicators))
        slots = {name: slot for slot, name in enumerate(numeric_features + indicators)}
        tickers = [name.removeprefix(INDICATOR_PREFIX) for name in indicators]
        model = tickers, [_nodes(tree, slots) for tree in trees]
        score_udf = _build_tree_scorer(
            self.trees.sparkSession.sparkContext.broadcast(model), len(numeric_features)
        )
        return score_udf(
            F.when(has_all_features(), input_values(numeric_features)), F.col("ticker")
        )


def _nodes(tree: Row, slots: dict[str, int]) -> list[tuple]:
    """Convert a tree row to a list of node tuples, replacing input names with slot indices."""
    split_slots = map(slots.get, tree.split_feature)
    node_arrays = (
        tree.left_child,
        tree.right_child,
        split_slots,
        tree.threshold,
        tree.up_share,
    )
    return list(zip(*node_arrays, strict=True))


def _build_tree_scorer(
    model: Broadcast, num_features: int
) -> Callable[[Column, Column], Column]:
    """Build a vectorised UDF that maps numeric features and ticker to summed leaf probabilities.

    Slots from ``num_features`` onwards are ticker indicators; each row stores only its ticker's
    slot. The UDF references nothing in this package, so executors do not need it installed.
    """

    def leaf_sum(inputs, ticker):
        known_tickers, trees = model.value
        valid_inputs = inputs.drop_null()
        columns = (
            valid_inputs.flatten()
            .to_numpy()
            .reshape(len(valid_inputs), num_features)
            .T.copy()
        )
        ticker_indices = pc.index_in(ticker, pa.array(known_tickers, ticker.type))
        ticker_slot = (
            num_features
            + ticker_indices.filter(inputs.is_valid()).fill_null(-1).to_numpy()
        )
        valid_sums = np.zeros(len(valid_inputs))
        for nodes in trees:
            stack = [(0, np.arange(len(valid_inputs)))]
            while stack:
                node_id, rows = stack.pop()
                left, right, slot, threshold, up_share = nodes[node_id]
                if left < 0:
                    valid_sums[rows] += up_share
                elif len(rows):
                    values = (
                        columns[slot].take(rows)
                        if slot < num_features
                        else ticker_slot[rows] == slot
                    )
                    goes_left = values <= threshold
                    stack.append((left, rows.compress(goes_left)))
                    stack.append((right, rows.compress(~goes_left)))
        null_mask = inputs.is_null().to_numpy(zero_copy_only=False)
        sums = np.zeros(len(inputs))
        sums[~null_mask] = valid_sums
        return pa.array(sums, mask=null_mask)

    return F.arrow_udf(leaf_sum, "double")


def _split_tree_id_ranges(
    tree_sizes: list[tuple[int, int]], max_nodes: int
) -> list[tuple[int, int]]:
    """Group sorted (tree id, node count) pairs into id ranges that fit within ``max_nodes``."""
    ranges, node_count = [], 0
    for tree_id, size in tree_sizes:
        if ranges and node_count + size <= max_nodes:
            ranges[-1], node_count = (ranges[-1][0], tree_id), node_count + size
        else:
            ranges.append((tree_id, tree_id))
            node_count = size
    return ranges

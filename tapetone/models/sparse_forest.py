"""Random forest training on numeric features and any number of one-hot ticker indicators.

Each row has exactly one indicator set, so the ticker column encodes them all and the cost depends
only on the row count. All trees are grown together, with one Spark job per level. Rows are
partitioned by ticker, so each task can evaluate its ticker splits locally. Only each node's best
indicator and its label histograms are shuffled, and only the selected splits are collected.
Each partition is binned once into a block of a few megabytes, and each level reads only the blocks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapetone.models import splits
from tapetone.models.inputs import INDICATOR_PREFIX
from tapetone.operators.daily import DAY_KEY
from tapetone.schemas import FOREST_TREES
from tapetone.session import checkpoint_to_shared_dir, run_concurrently
from tapetone.sources.folders import HadoopPath
from tapetone.sources.tables import read_table, create_literal_df

if TYPE_CHECKING:
    from tapetone.models.forest import ForestSettings

cloudpickle.register_pickle_by_value(splits)

_MIN_TASK_ROWS, _MAX_TASK_ROWS = 1_000, 200_000
_QUANTILE_RESOLUTION = 10_000

# Histograms use 2 KB per node in each task. Levels with more nodes are split across several jobs.
_NODES_PER_JOB, _NODES_PER_GROUP = 16_384, 64

_BLOCKS_SCHEMA = "tickers array<string>, arrays binary"
_COUNTS_SCHEMA = "node long, counts binary, ticker string, rows long, rises long"
_SPLITS_SCHEMA = (
    "node long, gain double, slot long, cut long, ticker string, rows long, rises long"
)


@dataclass
class _Node:
    """Tree node. Bins up to ``cut``, or other tickers, go to ``left``; the rest to ``left + 1``."""

    tree: int
    depth: int
    rows: int
    rises: int
    gain: float = 0.0
    slot: int = 0
    cut: int = 0
    ticker: str = ""
    left: int = -1


@dataclass(frozen=True)
class SparseForest:
    """Fitted trees in the ``SavedForest`` format, with impurity-based feature importances."""

    trees: DataFrame
    shares: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, rows: int, settings: ForestSettings
    ) -> SparseForest:
        """Fit a forest to ``label`` on the full training set, whose row count is ``rows``."""
        return cls.fit_grid(
            train_df, rows, [(settings.num_trees, settings.max_depth)], settings
        )[0]

    @classmethod
    def fit_grid(
        cls,
        train_df: DataFrame,
        rows: int,
        grid: Sequence[tuple[int, int]],
        settings: ForestSettings,
    ) -> list[SparseForest]:
        """Fit one forest per (tree count, depth) pair, binning the rows only once.

        Splits do not depend on deeper levels, so forests with equal tree counts share upper levels.
        """
        spark = train_df.sparkSession
        examples = _partition_by_ticker(train_df, rows, settings)
        edges = _bin_edges(examples, rows, settings)
        blocks = checkpoint_to_shared_dir(
            _per_task(examples, partial(splits.packed, edges), _BLOCKS_SCHEMA)
        )
        max_depths = dict(sorted(grid))
        configs = (
            replace(settings, num_trees=n, max_depth=depth)
            for n, depth in max_depths.items()
        )
        fit_jobs = (partial(_grow_trees, blocks, edges, config) for config in configs)
        nodes_by_num_trees = dict(
            zip(max_depths, run_concurrently(spark, *fit_jobs), strict=True)
        )

        def build_forest(nodes: list[_Node]) -> SparseForest:
            trees = create_literal_df(
                spark, FOREST_TREES.toDDL(), _build_tree_rows(nodes, edges)
            )
            return cls(trees, _compute_feature_importances(nodes, edges))

        return [
            build_forest(_prune_to_depth(nodes_by_num_trees[n], depth))
            for n, depth in grid
        ]

    @classmethod
    def load(cls, model_dir: HadoopPath) -> SparseForest:
        """Load a forest written by ``save``."""
        trees = read_table(model_dir.spark, (model_dir / "trees").path, FOREST_TREES)
        return cls(trees, (model_dir / "shares.json").read_json())

    def save(self, model_dir: HadoopPath) -> None:
        """Write the forest to a new directory."""
        self.trees.write.parquet((model_dir / "trees").path)
        (model_dir / "shares.json").write_json(self.shares)


def _partition_by_ticker(
    train_df: DataFrame, rows: int, settings: ForestSettings
) -> DataFrame:
    """Repartition the training rows by ticker. Skew is bounded, as a ticker has one row per day.

    Rows and indicators are sampled by hash, so task retries are deterministic.
    """
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, rows // _MIN_TASK_ROWS), math.ceil(rows / _MAX_TASK_ROWS)
    )
    examples = train_df.select(
        "ticker",
        *(F.col(name).cast("double") for name in settings.features),
        F.col("label").cast("int"),
        F.xxhash64(F.lit(settings.seed), F.lit("row"), *DAY_KEY).alias("draw"),
        F.xxhash64(F.lit(settings.seed), "ticker").alias("ticker_draw"),
    )
    partitioned_df = examples.repartition(num_partitions, "ticker")
    return checkpoint_to_shared_dir(
        partitioned_df.sortWithinPartitions("ticker", "draw")
    )


def _bin_edges(
    examples: DataFrame, rows: int, settings: ForestSettings
) -> dict[str, np.ndarray]:
    """Compute each feature's bin edges as midpoints between values near its quantiles."""
    if not settings.features:
        return {}
    step = max(rows // max(_QUANTILE_RESOLUTION, settings.max_bins**2), 1)
    schema_ddl = ", ".join(f"`{name}` double" for name in settings.features)
    samples = _per_task(
        examples, partial(splits.rank_marks, settings.features, step), schema_ddl
    )
    samples, edges = samples.toArrow(), {}
    for name in settings.features:
        values, counts = np.unique(samples[name].to_numpy(), return_counts=True)
        lower_idx = np.arange(len(values) - 1)
        if len(values) > settings.max_bins:
            ranks = np.arange(1, settings.max_bins) * len(samples) / settings.max_bins
            lower_idx = np.unique(
                np.searchsorted(counts.cumsum(), ranks).clip(max=len(values) - 2)
            )
        midpoints = values[lower_idx] / 2 + values[lower_idx + 1] / 2
        edges[name] = midpoints[np.isfinite(midpoints)]
    return edges


def _grow_trees(
    blocks: DataFrame, edges: dict, settings: ForestSettings
) -> list[_Node]:
    """Grow all trees breadth-first and return their nodes in level order."""
    nodes = _build_root_nodes(blocks, settings)
    num_processed = 0
    while num_processed < len(nodes):
        batch = range(num_processed, min(len(nodes), num_processed + _NODES_PER_JOB))
        impure_ids = (
            node_id
            for node_id in batch
            if 0 < nodes[node_id].rises < nodes[node_id].rows
        )
        if splittable_ids := [
            node_id
            for node_id in impure_ids
            if nodes[node_id].depth < settings.max_depth
        ]:
            _split(blocks, nodes, splittable_ids, edges, settings)
        num_processed = batch.stop
    return nodes


def _prune_to_depth(nodes: list[_Node], depth: int) -> list[_Node]:
    """Drop nodes deeper than ``depth`` and turn the nodes at that depth into leaves."""
    retained = (node for node in nodes if node.depth <= depth)
    return [
        replace(node, left=-1) if node.depth == depth else node for node in retained
    ]


def _build_root_nodes(blocks: DataFrame, settings: ForestSettings) -> list[_Node]:
    count_fn = partial(splits.root_counts, settings.num_trees, settings.row_share)
    counts_df = _per_task(blocks, count_fn, "tree long, rows long, rises long")
    totals = sorted(counts_df.groupBy("tree").sum("rows", "rises").collect())
    return [_Node(tree_id, 0, rows, rises) for tree_id, rows, rises in totals]


def _split(
    blocks: DataFrame,
    nodes: list[_Node],
    wanted: list[int],
    edges: dict,
    rules: ForestSettings,
) -> None:
    """Apply the best split to each node in ``wanted`` and append its children to ``nodes``."""
    search = splits.SplitSearch(
        pa.Table.from_pylist([vars(node) for node in nodes]),
        np.array(wanted),
        edges,
        rules.max_bins,
        rules.min_leaf_rows,
        rules.row_share,
        rules.input_share,
        rules.seed,
    )
    schema = to_arrow_schema(StructType.fromDDL(_SPLITS_SCHEMA))

    def select_splits(partial_counts):
        best_splits = [
            dict(zip(schema.names, split, strict=True))
            for split in search.choose(partial_counts)
        ]
        return pa.Table.from_pylist(best_splits, schema)

    counts_df = _per_task(blocks, search.count, _COUNTS_SCHEMA)
    groups = counts_df.withColumn(
        "group", F.floor(F.col("node") / _NODES_PER_GROUP)
    ).groupBy("group")
    for node_id, *split, rows, rises in sorted(
        groups.applyInArrow(select_splits, _SPLITS_SCHEMA).collect()
    ):
        node = nodes[node_id]
        node.gain, node.slot, node.cut, node.ticker = split
        node.left = len(nodes)
        nodes.append(
            _Node(node.tree, node.depth + 1, node.rows - rows, node.rises - rises)
        )
        nodes.append(_Node(node.tree, node.depth + 1, rows, rises))


def _per_task(
    examples: DataFrame, compute: Callable[[pa.Table], Iterator[dict]], columns: str
) -> DataFrame:
    """Apply ``compute``, which yields dicts of column arrays, to each non-empty partition."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_partition(batches):
        if batches := list(batches):
            for result in compute(pa.Table.from_batches(batches)):
                yield pa.RecordBatch.from_pydict(result, schema)

    return examples.mapInArrow(process_partition, columns)


def _get_split_condition(node: _Node, edges: dict) -> tuple[str, float]:
    """Return a node's split feature and threshold. The feature name is empty for a leaf."""
    if node.left < 0:
        return "", 0.0
    if node.slot == len(edges):
        return INDICATOR_PREFIX + node.ticker, 0.5
    name = list(edges)[node.slot]
    return name, float(edges[name][node.cut])


def _build_tree_rows(nodes: list[_Node], edges: dict) -> list[tuple]:
    """Build one row of parallel node arrays per tree, skipping trees that sampled no rows."""
    trees, local_indices = {}, []
    for node in nodes:
        local_indices.append(len(trees.setdefault(node.tree, [])))
        trees[node.tree].append(node)

    def to_record(node: _Node) -> tuple:
        children = (
            local_indices[node.left : node.left + 2] if node.left >= 0 else (-1, -1)
        )
        return *children, *_get_split_condition(node, edges), node.rises / node.rows

    return [
        (tree_id, *zip(*map(to_record, tree)))
        for tree_id, tree in trees.items()
        if tree[0].rows
    ]


def _compute_feature_importances(nodes: list[_Node], edges: dict) -> dict[str, float]:
    """Compute each input's fraction of a tree's total gain, averaged over trees with a split."""
    split_nodes = [node for node in nodes if node.left >= 0]
    tree_gains = Counter()
    importances = Counter()
    for node in split_nodes:
        tree_gains[node.tree] += node.gain
    for node in split_nodes:
        importances[_get_split_condition(node, edges)[0]] += (
            node.gain / tree_gains[node.tree] / len(tree_gains)
        )
    return dict(importances)

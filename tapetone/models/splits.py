"""Executor-side code for sparse forest training: label histograms and split selection.

This module imports nothing else from the package, so executors do not need the package installed.
"""

from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class BinnedBlock(NamedTuple):
    """All rows for a set of tickers. ``codes`` holds each feature's bins, then ticker indices."""

    tickers: pa.Array
    ticker_draws: np.ndarray
    codes: np.ndarray
    labels: np.ndarray
    draws: np.ndarray


class SplitSearch(NamedTuple):
    """Split search state: the current nodes, the ids to split (``wanted``) and hyperparameters.

    A slot is a feature's index in ``edges``; slot ``len(edges)`` denotes any ticker indicator.
    """

    nodes: pa.Table
    wanted: np.ndarray
    edges: dict[str, np.ndarray]
    bins: int
    min_leaf_rows: int
    row_share: float
    input_share: float
    seed: int

    def count(self, blocks: pa.Table) -> Iterator[dict]:
        """Yield per-feature label histograms and the best ticker split for each block and node."""
        for block in _deserialize_blocks(blocks):
            *feature_codes, ticker_codes = (
                2 * block.codes.astype(np.int32) + block.labels
            )
            for nodes, row_idx, positions in self._reached(block):
                offsets, size = positions * (2 * self.bins), len(nodes) * 2 * self.bins
                counts = [
                    np.bincount(offsets + codes.take(row_idx), minlength=size)
                    for codes in feature_codes
                ]
                counts = np.array(counts, np.int32).reshape(
                    -1, len(nodes), 2 * self.bins
                )
                best = self._best_tickers(
                    nodes, positions, ticker_codes.take(row_idx), block.ticker_draws
                )
                yield {
                    "node": nodes,
                    "counts": [
                        histogram.tobytes()
                        for histogram in counts.swapaxes(0, 1).copy()
                    ],
                    "ticker": block.tickers.take(best[0]),
                    "rows": best[1],
                    "rises": best[2],
                }

    def choose(self, partial_counts: pa.Table) -> Iterator[tuple]:
        """Yield each node's best split with its right child's counts, if the gain is positive."""
        partial_counts = partial_counts.sort_by(
            [("node", "ascending"), ("ticker", "ascending")]
        )
        node_ids, rows, rises = (
            partial_counts[name].to_numpy() for name in ("node", "rows", "rises")
        )
        num_features = len(self.edges)
        ticker_gains = self._gain(node_ids, rows, rises)
        counts = np.frombuffer(b"".join(partial_counts["counts"].to_pylist()), np.int32)
        counts = counts.reshape(len(node_ids), num_features, self.bins, 2)
        feature_hashes = _splitmix64(np.arange(num_features), self.seed)
        for node, start, size in zip(
            *np.unique(node_ids, return_index=True, return_counts=True)
        ):
            idx = start + ticker_gains[start : start + size].argmax()
            best = (
                ticker_gains[idx],
                num_features,
                0,
                partial_counts["ticker"][idx].as_py(),
                rows[idx],
                rises[idx],
            )
            left_counts = counts[start : start + size].sum(axis=0).cumsum(axis=1)
            right_counts = left_counts[:, -1:] - left_counts
            gains = self._gain(node, right_counts.sum(axis=2), right_counts[..., 1])
            gains[~_sample_mask(feature_hashes, node, self.input_share)] = 0
            if num_features and gains.max() >= best[0]:
                slot, cut = divmod(gains.argmax(), self.bins)
                best = (
                    gains.max(),
                    slot,
                    cut,
                    "",
                    right_counts[slot, cut].sum(),
                    right_counts[slot, cut, 1],
                )
            if best[0] > 0:
                yield node, *best

    def _reached(self, block: BinnedBlock) -> Iterator[tuple]:
        """Route each tree's sampled rows to the nodes being split.

        Yields, per tree, the node ids, the rows that reach them and each row's index into the ids.
        """
        tree, depth, slot, cut, left = (
            self.nodes[name].to_numpy()
            for name in ("tree", "depth", "slot", "cut", "left")
        )
        # Codes in [low, high] go right. A leaf has an empty range and is its own left child.
        ticker_idx = (
            pc.index_in(self.nodes["ticker"], block.tickers).fill_null(-1).to_numpy()
        )
        is_ticker_split = slot == len(self.edges)
        offset = slot * len(block.labels)
        low = np.where(is_ticker_split, ticker_idx, cut + 1)
        high = np.where(left < 0, -1, np.where(is_ticker_split, ticker_idx, self.bins))
        left = np.where(left < 0, np.arange(len(left)), left)
        positions = np.full(len(left), -1)
        for root in np.unique(tree[self.wanted]):
            nodes = self.wanted[tree[self.wanted] == root]
            positions[nodes] = np.arange(len(nodes))
            row_idx = np.flatnonzero(_sample_mask(block.draws, root, self.row_share))
            current = np.full(len(row_idx), root)
            for _ in range(depth[nodes].max()):
                code = block.codes.take(offset[current] + row_idx)
                current = left[current] + (
                    (low[current] <= code) & (code <= high[current])
                )
            in_target_node = positions[current] >= 0
            yield nodes, row_idx[in_target_node], positions[current[in_target_node]]

    def _best_tickers(self, nodes, places, ticker_codes, draws) -> np.ndarray:
        """Return the index, row count and positive count of each node's best sampled ticker.

        ``ticker_codes`` packs each row's ticker index with its label in the lowest bit.
        """
        keys = np.sort(places * (2 * len(draws)) + ticker_codes)
        starts = np.flatnonzero(np.diff(keys >> 1, prepend=-1))
        rows = np.diff(starts, append=len(keys))
        # Filter early: in deep nodes, few tickers meet the minimum leaf size.
        eligible = np.flatnonzero(rows >= self.min_leaf_rows)
        starts = starts[eligible]
        rows = rows[eligible]
        cumulative_rises = np.r_[0, (keys & 1).cumsum()]
        rises = cumulative_rises[starts + rows] - cumulative_rises[starts]
        places, tickers = np.divmod(keys[starts] >> 1, len(draws))
        is_sampled = _sample_mask(draws[tickers], nodes[places], self.input_share)
        gains = self._gain(nodes[places], rows, rises) * is_sampled
        max_gains = np.zeros(len(nodes))
        np.maximum.at(max_gains, places, gains)
        best_idx = np.flatnonzero((gains == max_gains[places]) & (gains > 0))
        best_idx = best_idx[np.unique(places[best_idx], return_index=True)[1]]
        best = np.zeros((3, len(nodes)), np.int64)
        best[:, places[best_idx]] = tickers[best_idx], rows[best_idx], rises[best_idx]
        return best

    def _gain(self, nodes, rows: np.ndarray, rises: np.ndarray) -> np.ndarray:
        """Compute the row-weighted Gini impurity decrease from splitting off these rows."""
        parent_rows, parent_rises = (
            self.nodes[name].to_numpy()[nodes] for name in ("rows", "rises")
        )
        cross_diff = (rises * parent_rows - parent_rises * rows).astype(float)
        denominator = rows.astype(float) * (parent_rows - rows) * parent_rows
        meets_min_leaf = np.minimum(rows, parent_rows - rows) >= self.min_leaf_rows
        return meets_min_leaf * 2 * cross_diff**2 / np.maximum(denominator, 1)


def rank_marks(features: tuple[str, ...], step: int, rows: pa.Table) -> Iterator[dict]:
    """Yield every ``step``-th sorted value of each feature as a quantile summary."""
    offset = rows["draw"][0].as_py() % step
    yield {name: np.sort(rows[name].to_numpy())[offset::step] for name in features}


def packed(edges: dict[str, np.ndarray], rows: pa.Table) -> Iterator[dict]:
    """Bin ``rows`` and serialise them as one block.

    The input must contain every row for its tickers, so that per-ticker counts are complete.
    """
    tickers = rows["ticker"].combine_chunks().dictionary_encode()
    binned = [
        np.searchsorted(thresholds, rows[name].to_numpy())
        for name, thresholds in edges.items()
    ]
    codes = np.stack([*binned, tickers.indices.to_numpy()])
    ticker_hashes = np.zeros(len(tickers.dictionary), np.int64)
    buffer = BytesIO()
    ticker_hashes[codes[-1]] = rows["ticker_draw"].to_numpy()
    np.savez(
        buffer,
        ticker_draws=ticker_hashes,
        codes=codes.astype(np.min_scalar_type(codes.max())),
        labels=rows["label"].to_numpy().astype(np.int8),
        draws=rows["draw"].to_numpy(),
    )
    yield {"tickers": [tickers.dictionary.to_pylist()], "arrays": [buffer.getvalue()]}


def root_counts(trees: int, row_share: float, blocks: pa.Table) -> Iterator[dict]:
    """Yield the sampled row count and positive label count for each block and tree."""
    for block in _deserialize_blocks(blocks):
        for tree_id in range(trees):
            sampled_labels = block.labels[_sample_mask(block.draws, tree_id, row_share)]
            yield {
                "tree": [tree_id],
                "rows": [len(sampled_labels)],
                "rises": [sampled_labels.sum()],
            }


def _deserialize_blocks(blocks: pa.Table) -> Iterator[BinnedBlock]:
    for tickers, arrays in zip(blocks["tickers"], blocks["arrays"], strict=True):
        yield BinnedBlock(tickers.values, **np.load(BytesIO(arrays.as_py())))


def _sample_mask(draws: np.ndarray, salt, fraction: float) -> np.ndarray:
    """Deterministically sample about ``fraction`` of the hashes, independently for each salt."""
    return _splitmix64(draws, salt) >> np.uint64(11) < np.uint64(fraction * 2**53)


def _splitmix64(draws: np.ndarray, index) -> np.ndarray:
    """Return the SplitMix64 output at position ``index`` for each seed in ``draws``."""
    steps = np.atleast_1d(index + 1).astype(np.uint64)
    state = draws.astype(np.uint64) + steps * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> np.uint64(31)

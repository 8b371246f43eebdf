"""Build one shard's suffix array and LCP array by induced sorting in external memory.

The method follows Nong, Zhang and Chan (SA-IS, 2009) and Bingmann, Fischer and Osipov (eSAIS,
2013). A suffix is L-type if it is greater than the next suffix and S-type otherwise. An LMS
(leftmost S-type) position, or *valley*, is an S-type position preceded by an L-type one. Once the
LMS suffixes are sorted, an ascending pass induces the order of the L-type suffixes, and a
descending pass that of the S-type suffixes. The LMS suffixes are sorted by naming the LMS
substrings and recursively sorting the reduced text.

Each pass is driven by a priority queue of ``(key, position, lcp)`` tuples, where ``lcp`` is the
length of the longest common prefix. The key packs the suffix's bucket (its first symbol and
whether it is a seed of the pass), followed by the rank of the suffix that induced it. Tuples are
processed in batches, so all work is vectorised.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tapetone.llm import arrays
from tapetone.llm.external import SpillManager, PriorityQueue, PagedArray

MAX_SYMBOLS = 1 << 30

# Batches of sorted suffixes: their positions, and the LCP of each with the previous suffix.
Suffixes = Iterable[tuple[np.ndarray, np.ndarray]]

_RANK_BITS = 32
_MAX_RANK = (1 << _RANK_BITS) - 1
_NONE = -1


class _SuffixBatch(NamedTuple):
    """Suffixes in scan order. ``target`` is the bucket of the suffix that each one induces."""

    position: np.ndarray
    common: np.ndarray
    bucket: np.ndarray
    target: np.ndarray


class InducedSorter:
    """Sorts the suffixes of a text that ends in a unique 0 sentinel.

    Symbols must be less than ``alphabet_size``. The order is exact, but LCP values are capped at
    ``max_lcp``.
    """

    def __init__(
        self,
        spill_manager: SpillManager,
        text: PagedArray,
        alphabet_size: int,
        max_lcp: int,
    ):
        if len(text) > MAX_SYMBOLS:
            raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
        self._disk = spill_manager
        self._text = text
        self._alphabet = alphabet_size
        self._limit = max_lcp

    def descending(self) -> Suffixes:
        """Return all suffixes in descending lexicographic order."""
        batches = self._induced(self._sorted_valleys(), with_prefixes=True)
        return ((batch.position, batch.common) for batch in batches)

    def _by_first_symbol(self) -> Suffixes:
        queue = PriorityQueue(self._disk)
        for start, symbols in self._text.batches():
            queue.push(-symbols.astype(np.int64), start + np.arange(len(symbols)))
        return ((positions, np.zeros_like(positions)) for _, positions in queue.drain())

    def _sorted_valleys(self) -> Suffixes:
        lms_positions = PagedArray(self._disk, self._valleys())
        names, n_names = self._names(lms_positions)
        # Each name covers at least two symbols, so the recursion needs only half the LCP limit.
        reduced = InducedSorter(self._disk, names, n_names, (self._limit + 1) // 2)
        prev_position = len(self._text) - 1
        suffixes = (
            reduced._by_first_symbol()
            if n_names == len(names)
            else reduced.descending()
        )
        for lms_indices, reduced_lcp in suffixes:
            positions = lms_positions.take(lms_indices)
            known_lcp = lms_positions.take(lms_indices + reduced_lcp) - positions
            prev_positions = _lag(positions, prev_position)
            yield positions, self._compared(
                positions, prev_positions, known_lcp, self._limit
            )
            prev_position = positions[-1]

    def _valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS positions in text order, including the sentinel."""
        starts = values = np.empty(0, np.int64)
        for start, symbols in self._text.batches():
            starts = np.r_[starts[-2:], start + np.arange(len(symbols))]
            values = np.r_[values[-2:], symbols]
            run_offsets = arrays.run_starts(values)
            starts = starts[run_offsets]
            values = values[run_offsets]
            yield starts[1:-1][
                (values[1:-1] < values[:-2]) & (values[1:-1] < values[2:])
            ]
        yield starts[-1:]

    def _names(self, lms_positions: PagedArray) -> tuple[PagedArray, int]:
        """Return the name (dense rank) of each LMS substring and the number of distinct names."""
        sentinel = len(self._text) - 1
        seeds = (
            (positions, np.zeros_like(positions))
            for _, positions in lms_positions.batches()
        )
        queue, n_names, prev_position, prev_length = (
            PriorityQueue(self._disk),
            0,
            sentinel,
            0,
        )
        for batch in self._induced(seeds, with_prefixes=False):
            is_lms = (
                (batch.bucket & 1 == 0) & (batch.target == _NONE) & (batch.position > 0)
            )
            positions = batch.position[is_lms | (batch.position == sentinel)]
            if not len(positions):
                continue
            lms_indices = lms_positions.count_below(positions)
            lengths = lms_positions.take(lms_indices + 1) - positions + 1
            lcp = self._compared(
                positions, _lag(positions, prev_position), 0 * lengths, lengths
            )
            is_new = (lcp < lengths) | (lengths != _lag(lengths, prev_length))
            desc_ranks = n_names + np.cumsum(is_new)
            queue.push(lms_indices, desc_ranks)
            n_names, prev_position, prev_length = (
                int(desc_ranks[-1]),
                positions[-1],
                lengths[-1],
            )
        names = (
            (n_names - desc_ranks).astype(np.int32) for _, desc_ranks in queue.drain()
        )
        return PagedArray(self._disk, names), n_names

    def _induced(
        self, lms_suffixes: Suffixes, with_prefixes: bool
    ) -> Iterator[_SuffixBatch]:
        """Run both passes to induce all suffixes from the LMS suffixes, in descending order.

        ``lms_suffixes`` must also be in descending order for the result to be fully sorted.
        """

        def induce_l_type() -> Suffixes:
            for batch in self._sweep(lms_suffixes, True, with_prefixes):
                keep_mask = (batch.bucket & 1 == 0) | (
                    batch.position == len(self._text) - 1
                )
                yield batch.position[keep_mask], batch.common[keep_mask]

        return self._sweep(induce_l_type(), False, with_prefixes)

    def _sweep(
        self, seeds: Suffixes, ascending: bool, with_prefixes: bool
    ) -> Iterator[_SuffixBatch]:
        """Merge ``seeds``, given in reverse scan order, with all the suffixes they induce."""
        queue, rank = PriorityQueue(self._disk), _MAX_RANK
        for positions, lcp in _shift_lcp_to_next(seeds):
            buckets = self._buckets(positions, ascending) | 1
            keys = buckets << _RANK_BITS | rank - np.arange(len(positions))
            queue.push(keys[::-1], positions[::-1], lcp[::-1])
            rank -= len(positions)

        rank, prev_position, prev_bucket = 0, 0, -2
        for tuples in queue.drain():
            while (batch := self._completed(tuples, ascending)) is None:
                tuples, deferred = np.array_split(tuples, 2, axis=1)
                queue.push(*deferred)
            sources = np.flatnonzero(batch.target >= batch.bucket[-1])
            keys = np.sort(batch.target[sources] << _RANK_BITS | sources)
            sources = keys & _MAX_RANK
            lcp = np.full(len(keys), _NONE)
            if with_prefixes:
                self._fill_prefixes(batch, prev_position, prev_bucket)
                # Adjacent suffixes in a bucket have the LCP of their inducing suffixes plus one.
                pairs = np.flatnonzero(np.diff(keys >> _RANK_BITS) == 0)
                source_lcp = _range_minima(
                    batch.common, sources[pairs] + 1, sources[pairs + 1] + 1
                )
                lcp[pairs + 1] = np.minimum(source_lcp + 1, self._limit)
            queue.push(keys + rank, batch.position[sources] - 1, lcp)
            rank += len(batch.position)
            prev_position = batch.position[-1]
            prev_bucket = batch.bucket[-1]
            yield batch

    def _buckets(self, positions: np.ndarray, ascending: bool) -> np.ndarray:
        symbols = self._text.take(positions).astype(np.int64)
        return (symbols if ascending else self._alphabet - symbols) << 1

    def _completed(self, tuples: np.ndarray, ascending: bool) -> _SuffixBatch | None:
        """Add the induced suffixes that sort within a batch; return None if they exceed memory."""
        keys, positions, lcp = tuples
        buckets = keys >> _RANK_BITS
        last_bucket = buckets[-1]
        layers = []
        parents = []
        size = 0
        while len(positions):
            prev_buckets = self._buckets(positions - 1, ascending)
            targets = np.where(
                (prev_buckets >= buckets) & (positions > 0), prev_buckets, _NONE
            )
            layers.append(_SuffixBatch(positions, lcp, buckets, targets))
            in_batch = np.flatnonzero((targets != _NONE) & (targets < last_bucket))
            parents.append(size + in_batch)
            size += len(positions)
            if size > len(keys) + self._disk.memory:
                return None
            positions = positions[in_batch] - 1
            buckets = targets[in_batch]
            lcp = np.full(len(in_batch), _NONE)
        if len(layers) == 1:
            return layers[0]
        batch = _SuffixBatch(*map(np.concatenate, zip(*layers, strict=True)))
        order = _chain_order(batch.bucket, np.concatenate(parents))
        return _SuffixBatch(*(column[order] for column in batch))

    def _fill_prefixes(
        self, batch: _SuffixBatch, prev_position: int, prev_bucket: int
    ) -> None:
        """Fill in the few LCP values that could not be induced by comparing the text directly."""
        prev_buckets = _lag(batch.bucket, prev_bucket)
        batch.common[batch.bucket != prev_buckets] = _NONE
        batch.common[batch.bucket >> 1 != prev_buckets >> 1] = 0
        missing = np.flatnonzero(batch.common == _NONE)
        pairs = batch.position[missing], _lag(batch.position, prev_position)[missing]
        batch.common[missing] = self._compared(
            *pairs, np.ones_like(missing), self._limit
        )

    def _compared(
        self,
        left: np.ndarray,
        right: np.ndarray,
        known_lcp: np.ndarray,
        max_lcp: int | np.ndarray,
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair, starting at ``known_lcp``, up to ``max_lcp``."""
        lcp = known_lcp.copy()
        max_lcp = np.broadcast_to(max_lcp, len(known_lcp))
        active, width = np.flatnonzero((lcp < max_lcp) & (left != right)), 1
        while len(active):
            offsets = lcp[active] + np.arange(width)[:, None]
            equal = np.equal(
                *(self._text.take(side[active] + offsets) for side in (left, right))
            )
            all_equal = equal.all(axis=0)
            lcp[active[~all_equal]] += equal[:, ~all_equal].argmin(axis=0)
            active = active[all_equal]
            lcp[active] += width
            active = active[lcp[active] < max_lcp[active]]
            width = min(2 * width, 1 + self._disk.batch // (len(active) + 1))
        return np.minimum(lcp, max_lcp)


def _lag(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift ``values`` right by one, inserting ``fill_value`` at the start."""
    return np.concatenate([[fill_value], values[:-1]])


def _shift_lcp_to_next(suffixes: Suffixes) -> Suffixes:
    """Pair each suffix with its LCP with the next suffix instead of the previous one."""
    carry = np.empty(0, np.int64)
    for positions, lcp in suffixes:
        if len(positions):
            yield np.concatenate([carry, positions[:-1]]), lcp[1 - len(carry) :]
            carry = positions[-1:]
    yield carry, np.zeros_like(carry)


def _chain_order(buckets: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Return the sort order of presorted suffixes followed by those induced from ``parents``.

    Within a bucket, induced suffixes come last, in the order of their parents. Chains of any
    length are resolved together by pointer doubling.
    """
    n_sorted = len(buckets) - len(parents)
    roots = parents[parents < n_sorted]
    nodes = np.r_[roots, n_sorted : len(buckets)]
    ancestors = np.searchsorted(nodes, np.r_[roots, parents])
    keys = buckets[nodes] << _RANK_BITS | np.minimum(nodes, n_sorted)
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        if len(unique_keys) == len(keys):
            break
        keys = ranks << _RANK_BITS | ranks[ancestors]
        ancestors = ancestors[ancestors]
    sorted_nodes = np.empty_like(nodes)
    sorted_nodes[ranks] = nodes
    induced = sorted_nodes[sorted_nodes >= n_sorted]
    insertion_points = np.searchsorted(
        buckets[:n_sorted], buckets[induced], side="right"
    )
    return np.insert(np.arange(n_sorted), insertion_points, induced)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end]`` for each range, using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        count = len(values) - (1 << level) + 1
        prev_row = table[level - 1]
        np.minimum(
            prev_row[:count], prev_row[half : half + count], out=table[level, :count]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    )

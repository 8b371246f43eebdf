"""Pack tokenised documents into training sequences using minimum bin slack bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of
bounded size, each with the same length distribution as the corpus. Within a group, sequences are
filled one at a time: a bitset subset-sum over the remaining lengths finds the combination with the
largest total that fits, and that combination is removed from the pool.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone.llm import arrays
from tapetone.llm.runtime import Batches, Columns, map_partitions
from tapetone.llm.tokenizing import ENCODING_BATCH_BYTES, Tokenization

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenization: Tokenization,
    capacity: int = 2048,
    group_documents: int = 50_000,
    group_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenise each ``text`` and pack all tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, ``start`` in the document,
    ``length``, ``ids`` as little-endian uint32, ``sequence_id``, and ``offset`` in that sequence
    (contiguous from 0). Each group holds about ``group_documents`` documents or ``group_bytes`` of
    text, whichever is smaller; larger groups pack slightly tighter but need more memory.

    A null or empty text yields one piece containing only the EOS token. Duplicate rows and null ids
    are packed normally, extra columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    n_docs, total_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_groups = max(
        1,
        math.ceil(n_docs / group_documents),
        math.ceil((total_bytes or 0) / group_bytes),
    )

    hashed_texts = texts.withColumn("mark", F.xxhash64("doc_id", "text"))
    split_fn = partial(_split_into_pieces, tokenization, capacity)
    pieces = map_partitions(
        hashed_texts,
        split_fn,
        f"{_PIECE_SCHEMA}, mark long, copy long",
        batch_bytes=ENCODING_BATCH_BYTES,
    )
    group_id = F.pmod(F.xxhash64("mark", "copy", "piece"), F.lit(n_groups))
    grouped = pieces.withColumn("group", group_id).drop("copy").groupBy("group")
    return grouped.applyInArrow(
        lambda table: _pack_group(table, capacity),
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows of ``sequence_id, n_tokens, doc_ids, offsets, ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def minimum_slack_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack positive ``lengths`` into bins, filling each as fully as the remaining lengths allow.

    Among combinations that fill a bin exactly, prefer one containing the longest item, which saves
    the short items for later bins.
    """
    pool = _LengthPool(lengths)
    bins: list[list[int]] = []
    for longest in pool.lengths[::-1]:
        while pool.counts[longest]:
            combination = [longest, *pool.fullest(capacity - longest, without=longest)]
            if sum(combination) < capacity:
                break
            bins += pool.remove(combination)
    while pool.lengths:
        bins += pool.remove(pool.fullest(capacity))
    return bins


class _LengthPool:
    """A multiset of the lengths not yet assigned to a bin."""

    def __init__(self, lengths: list[int]):
        self.counts = Counter(lengths)
        self.lengths = sorted(self.counts)

    def fullest(self, max_sum: int, without: int = 0) -> list[int]:
        """Return the combination with the largest sum up to ``max_sum``, excluding one item of length ``without``."""
        # Bit s of ``reachable`` is set if some subset of the items seen so far sums to s.
        reachable, mask, steps = 1, (2 << max_sum) - 1, []
        for idx in reversed(range(bisect_right(self.lengths, max_sum))):
            length = self.lengths[idx]
            for _ in range(
                min(self.counts[length] - (length == without), max_sum // length)
            ):
                steps.append((length, reachable))
                reachable |= (reachable << length) & mask
            if reachable >> max_sum:
                break
        total = reachable.bit_length() - 1
        combination = []
        for length, prev_reachable in reversed(steps):
            if not (prev_reachable >> total) & 1:
                combination.append(length)
                total -= length
        return combination

    def remove(self, combination: list[int]) -> list[list[int]]:
        """Remove a combination as many times as possible, since it stays optimal, and return those bins."""
        required_counts = Counter(combination)
        n_bins = min(
            self.counts[length] // count for length, count in required_counts.items()
        )
        for length, count in required_counts.items():
            self.counts[length] -= count * n_bins
            if not self.counts[length]:
                self.lengths.remove(length)
        return [combination] * n_bins


def _split_into_pieces(
    tokenization: Tokenization, capacity: int, batches: Batches
) -> Iterator[Columns]:
    """Tokenise and split documents, salting duplicate rows so that they spread across all groups."""
    seen_counts: Counter[int] = Counter()
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        salts = []
        for row_hash in batch["mark"].to_numpy().tolist():
            salts.append(
                seen_counts[row_hash] and (partition_id << 32) + seen_counts[row_hash]
            )
            seen_counts[row_hash] += 1
        ids, bounds = tokenization.encode(batch["text"])
        piece_counts = -(-np.diff(bounds) // capacity)
        doc_idx = arrays.owners(arrays.sizes_to_bounds(piece_counts))
        piece_idx = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_bounds = np.append(bounds[doc_idx] + piece_idx * capacity, bounds[-1])
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": piece_idx * capacity,
            "length": np.diff(piece_bounds),
            "ids": arrays.to_binary(ids, piece_bounds),
            "mark": batch["mark"].take(doc_idx),
            "copy": np.array(salts, np.int64)[doc_idx],
        }


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    lengths, row_hashes, piece_idx = (
        group[name].to_numpy() for name in ("length", "mark", "piece")
    )
    bins = minimum_slack_bins(lengths.tolist(), capacity)
    slot_lengths = np.concatenate(bins)
    bin_bounds = arrays.sizes_to_bounds(np.array([len(contents) for contents in bins]))
    slot_bins = arrays.owners(bin_bounds)
    slot_offsets = arrays.sizes_to_bounds(slot_lengths)

    # Pieces of equal length are interchangeable, so assign them to slots in a deterministic order.
    slots = np.empty(len(lengths), np.int64)
    slots[np.lexsort((piece_idx, row_hashes, lengths))] = np.argsort(
        slot_lengths, kind="stable"
    )
    sequence_ids = (group["group"][0].as_py() << 32) + slot_bins[slots]
    offsets = slot_offsets[slots] - slot_offsets[bin_bounds[slot_bins[slots]]]
    pieces = group.drop_columns(["mark", "group"])
    return pieces.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )

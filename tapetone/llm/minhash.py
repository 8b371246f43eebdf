"""Shingle sets and MinHash sketches, using one-permutation hashing with optimal densification.

The densification is from Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing" (2017).
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapetone.llm import arrays
from tapetone.llm.words import Words, window_hashes

# For a true near-duplicate pair, sketch agreement falls this many standard deviations below its
# expected value once in 100,000 times.
_TOLERANCE_STDDEVS = 4.6


@dataclass(frozen=True)
class MinHash:
    """Detects near-duplicates: texts whose shingle Jaccard similarity is at least ``min_percent``.

    A sketch has ``bands`` times ``rows`` bins. With the defaults, the false negative rate (no
    shared LSH band) is 1 in 17,000 at exactly 80% similarity and 1 in four million at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    rows: int = 6

    @property
    def bins(self) -> int:
        return self.bands * self.rows

    @property
    def least_agreement(self) -> float:
        """High-confidence lower bound on the number of matching bins for a near-duplicate pair."""
        threshold = self.min_percent / 100
        stddev = math.sqrt(self.bins * threshold * (1 - threshold))
        return self.bins * threshold - _TOLERANCE_STDDEVS * stddev

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with bounds.

        Only ASCII letters are lower-cased. A text with fewer than ``shingle_words`` words yields
        a single shingle of all its words, or none if it has no words.
        """
        words = Words.of(pc.ascii_lower(texts))
        width = self.shingle_words
        starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
        padded = np.zeros(len(words.codes) + (width - 1) * len(texts), np.uint64)
        padded[arrays.concat_ranges(starts, words.counts)] = words.hashes[words.codes]
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        hashes = arrays.mix64(
            window_hashes(padded, width)[arrays.concat_ranges(starts, counts)]
        )

        bounds = arrays.sizes_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        unique_indices = arrays.run_starts(hashes, arrays.owners(bounds))
        return hashes[unique_indices], np.searchsorted(unique_indices, bounds)

    def sketches(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one sketch per set, with a one-byte fingerprint of each bin's minimum hash."""
        bins = ((hashes >> np.uint64(32)).astype(np.int64) * self.bins) >> 32
        cells = arrays.owners(bounds) * self.bins + bins
        starts = arrays.run_starts(cells)
        min_hashes = np.zeros((len(bounds) - 1, self.bins), np.uint64)
        filled = np.zeros(min_hashes.shape, bool)
        min_hashes.flat[cells[starts]], filled.flat[cells[starts]] = (
            hashes[starts],
            True,
        )

        # Densify: each empty bin copies the first filled bin in its own pseudorandom probe order.
        salts = arrays.mix64(
            np.arange(1, self.bins**2 + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        set_ids, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        for probe in np.argsort(salts.reshape(self.bins, self.bins), axis=0):
            source_bins = probe[empty_bins]
            hit = filled[set_ids, source_bins]
            min_hashes[set_ids[hit], empty_bins[hit]] = min_hashes[
                set_ids[hit], source_bins[hit]
            ]
            set_ids = set_ids[~hit]
            empty_bins = empty_bins[~hit]
        return arrays.mix64(min_hashes + salts[: self.bins]).astype(np.uint8)

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= self.min_percent * (len(left) + len(right) - overlap)

"""Content-defined anchors (minimizers) for grouping identical byte windows across texts.

A window's anchor is its minimizer: the minimum hash among its fixed-length substrings. Identical
windows have the same anchor, and adjacent windows usually share one, so a text has few anchors.
"""

from functools import cache

import numpy as np

from tapetone.llm import arrays

# Runs of windows with the same anchor are merged only within a text block of this size.
BLOCK_BYTES = 4096

_CHUNK_SIZE = 1 << 15
_POSITION_BITS = np.uint64(24)
_HASH_BASE = 0xD1342543DE82EF95


def find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, window_size: int, num_candidates: int
) -> dict:
    """Find runs of consecutive windows that share an anchor in a batch of concatenated texts.

    Each window selects its anchor from ``num_candidates`` substrings. For each run, returns the
    text index (``owner``), the ``anchor``, the range of window start offsets (``start`` to
    ``end``, exclusive), and the number of anchor occurrences its windows selected (``places``).
    """
    ends = np.maximum(bounds[1:] - window_size + 1, bounds[:-1])
    changes, anchors = _find_anchor_changes(data, window_size, num_candidates)
    breakpoints = np.unique(np.r_[changes, bounds, ends])
    text_ids = np.searchsorted(bounds, breakpoints[:-1], side="right") - 1
    valid = np.flatnonzero(breakpoints[:-1] < ends[text_ids])
    text_ids = text_ids[valid]
    anchors = anchors[np.searchsorted(changes, breakpoints[valid], side="right") - 1]
    starts = breakpoints[valid] - bounds[text_ids]
    ends = breakpoints[valid + 1] - bounds[text_ids]

    run_starts = arrays.run_starts(text_ids, anchors, starts // BLOCK_BYTES)
    occurrence_counts = np.diff(run_starts, append=len(text_ids))
    return {
        "owner": text_ids[run_starts],
        "anchor": anchors[run_starts],
        "start": starts[run_starts],
        "end": ends[run_starts + occurrence_counts - 1],
        "places": occurrence_counts,
    }


def _find_anchor_changes(
    data: np.ndarray, window_size: int, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer position changes, and the new hash at each."""
    chunk_results = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        hashes = _rolling_hashes(
            data[offset : offset + _CHUNK_SIZE + window_size - 1],
            window_size - num_candidates + 1,
        )
        minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        changes = arrays.run_starts(minima)
        positions = (minima[changes] % (np.uint64(1) << _POSITION_BITS)).astype(
            np.int64
        )
        chunk_results.append(
            np.stack(
                [offset + changes, offset + positions, hashes[positions].view(np.int64)]
            )
        )
    changes, positions, anchors = np.hstack(chunk_results)
    run_starts = arrays.run_starts(positions)
    return changes[run_starts], anchors[run_starts]


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial rolling hash of every substring of the given length."""
    powers, inverse_powers = _hash_base_powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers[
        : len(data) - length + 1
    ]


@cache
def _hash_base_powers(count: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)

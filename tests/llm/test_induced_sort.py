import os
import tracemalloc

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from tapetone.llm.external import SpillManager, PriorityQueue, PagedArray
from tapetone.llm.induced_sort import InducedSorter

_RNG = np.random.default_rng(0)
TEXTS = {
    "empty": [],
    "one run": [1] * 150,
    "rising": list(range(1, 40)),
    "falling": list(range(40, 0, -1)),
    "periodic": [2, 1, 3] * 50,
    "runs": np.repeat(_RNG.integers(1, 4, 30), _RNG.integers(1, 12, 30)).tolist(),
    "copies": _RNG.integers(1, 5, 70).tolist() * 3,
    "random": _RNG.integers(1, 3, 200).tolist(),
}


@pytest.mark.parametrize("name", TEXTS)
@pytest.mark.parametrize(
    ("memory", "limit"), [(16, 999), (128, 5), (640, 999), (10_000, 20)]
)
def test_suffix_array_and_lcp_match_naive_sort(tmp_path, name, memory, limit):
    text = [*TEXTS[name], 0]
    with SpillManager(str(tmp_path), memory) as spill_manager:
        sorter = InducedSorter(
            spill_manager,
            PagedArray(spill_manager, [np.array(text)]),
            max(text) + 1,
            limit,
        )
        positions, lcp = map(np.concatenate, zip(*sorter.descending(), strict=True))
    expected_order = sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected_order, expected_order[1:])
    ]
    assert positions.tolist() == expected_order
    assert lcp.tolist() == [0, *(min(length, limit) for length in expected_lcp)]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("mounted", [True, False])
def test_priority_queue_spills_to_disk_with_bounded_memory(
    tmp_path, monkeypatch, mounted
):
    if not mounted:
        filesystem = SubTreeFileSystem(str(tmp_path.parent), LocalFileSystem())
        monkeypatch.setattr(SpillManager, "_place", (filesystem, tmp_path.name))
    num_items, num_drained = 1_000_003, 0
    tracemalloc.start()
    with SpillManager(str(tmp_path), memory=32_768) as spill_manager:
        queue = PriorityQueue(spill_manager)
        for start in range(0, num_items, 5000):
            keys = np.arange(start, min(start + 5000, num_items)) * 7 % num_items
            queue.push(keys, -keys)
        for keys, values in queue.drain():
            assert (keys == num_drained + np.arange(len(keys))).all() and (
                values == -keys
            ).all()
            num_drained += len(keys)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert num_drained == num_items and spill_manager.files_written > 20
    assert peak_bytes < 16 * num_items / 3

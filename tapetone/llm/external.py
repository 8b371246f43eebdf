"""External-memory array and priority queue that spill to disk above a task's memory limit."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from tapetone.llm.arrays import run_starts

_BATCHES_IN_MEMORY = 32
_FENCES_PER_BATCH = 256
_VALUES_PER_TUPLE = 6


class SpillManager:
    """Manages one task's spill files in a new subdirectory of ``spill_dir``, deleted on exit.

    A ``PriorityQueue`` keeps at most ``memory`` tuples in memory, and a ``PagedArray`` the
    equivalent number of bytes.
    """

    def __init__(self, spill_dir: str, memory: int):
        self.memory = memory
        self.batch = max(memory // _BATCHES_IN_MEMORY, 1)
        self.files_written = 0
        self._uri = f"{spill_dir}/spill-{uuid.uuid4().hex}"

    def __enter__(self) -> SpillManager:
        return self

    def __exit__(self, *_) -> None:
        if self.files_written:
            fs, root = self._place
            fs.delete_dir(root)

    def park(self, values: np.ndarray) -> _SpilledArray:
        fs, root = self._place
        self.files_written += 1
        path = f"{root}/{self.files_written}"
        with fs.open_output_stream(path, compression=None) as stream:
            stream.write(np.ascontiguousarray(values))
        return _SpilledArray(
            fs, path, np.dtype((values.dtype, values.shape[1:])), len(values)
        )

    @cached_property
    def _place(self) -> tuple[FileSystem, str]:
        fs, root = FileSystem.from_uri(self._uri)
        fs.create_dir(root)
        return fs, root


@dataclass(frozen=True)
class _SpilledArray:
    """A file-backed array that can be sliced like an in-memory one.

    On a local file system the file is memory-mapped, so only the data that is accessed is read.
    """

    files: FileSystem
    path: str
    row: np.dtype
    size: int

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, key: slice) -> np.ndarray:
        if isinstance(self.files, LocalFileSystem):
            return self._mapped[key]
        start, end, _ = key.indices(self.size)
        with self.files.open_input_file(self.path) as file:
            content = file.read_at(
                (end - start) * self.row.itemsize, start * self.row.itemsize
            )
        return np.frombuffer(content, self.row)

    @cached_property
    def _mapped(self) -> np.ndarray:
        with pa.memory_map(self.path) as file:
            return np.frombuffer(file.read_buffer(), self.row)


class PagedArray:
    """A read-only paged array that spills every page except the last to disk."""

    def __init__(self, spill_manager: SpillManager, chunks: Iterable[np.ndarray]):
        self._page_size = _VALUES_PER_TUPLE * spill_manager.memory
        self._batch = spill_manager.batch
        self._pages: list[np.ndarray | _SpilledArray] = []
        buffer, buffer_size = [np.empty(0, np.uint8)], 0
        for chunk in chunks:
            buffer.append(chunk)
            buffer_size += len(chunk)
            while buffer_size > self._page_size:
                page, remainder = np.split(np.concatenate(buffer), [self._page_size])
                self._pages.append(spill_manager.park(page))
                buffer, buffer_size = [remainder], len(remainder)
        self._pages.append(np.concatenate(buffer))

    def __len__(self) -> int:
        return (len(self._pages) - 1) * self._page_size + len(self._pages[-1])

    def batches(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(start offset, values)`` batches in array order."""
        for page_id, page in enumerate(self._pages):
            for start in range(0, len(page), self._batch):
                yield page_id * self._page_size + start, page[
                    start : start + self._batch
                ]

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, clipped to the valid range, reading each page once."""
        if len(self._pages) == 1:
            return self._pages[0].take(indices, mode="clip")
        page_ids, offsets = np.divmod(
            indices.ravel().clip(0, len(self) - 1), self._page_size
        )
        values = np.empty(indices.size, self._pages[-1].dtype)
        order = np.argsort(page_ids)
        for group in np.split(order, run_starts(page_ids[order]))[1:]:
            page_offsets = offsets[group]
            chunk = self._pages[page_ids[group[0]]][
                page_offsets.min() : page_offsets.max() + 1
            ]
            values[group] = chunk[page_offsets - page_offsets.min()]
        return values.reshape(indices.shape)

    def count_below(self, values: np.ndarray) -> np.ndarray:
        """Count the entries less than each value. The array must be sorted in ascending order."""
        return sum(np.searchsorted(page[:], values) for page in self._pages)


@dataclass
class _SortedRun:
    """A sorted run of tuples, with a sparse key index (``fences``) and a read offset (``used``)."""

    tuples: np.ndarray | _SpilledArray
    fences: np.ndarray
    used: int = 0


class PriorityQueue:
    """A batched min-priority queue of int64 tuples, keyed by their unique first value.

    Each push adds a sorted run. When the in-memory runs exceed the memory limit, they are merged
    into one run and spilled to disk, leaving only its fence keys in memory.
    """

    def __init__(self, spill_manager: SpillManager):
        self._disk = spill_manager
        self._stride = max(spill_manager.batch // _FENCES_PER_BATCH, 1)
        self._runs: list[_SortedRun] = []

    def push(self, *columns: np.ndarray) -> None:
        if len(columns[0]):
            self._add_run(_sort_by_key(np.stack(columns, axis=1, dtype=np.int64)))
        memory_runs = [run for run in self._runs if isinstance(run.tuples, np.ndarray)]
        if sum(len(run.tuples) for run in memory_runs) > self._disk.memory:
            self._runs = [
                run for run in self._runs if isinstance(run.tuples, _SpilledArray)
            ]
            merged = np.concatenate([run.tuples[run.used :] for run in memory_runs])
            memory_runs.clear()
            self._add_run(
                _sort_by_key(merged), on_disk=2 * len(merged) > self._disk.memory
            )

    def drain(self) -> Iterator[np.ndarray]:
        """Pop the smallest tuples in columnar batches, including any pushed during iteration."""
        n_fences = self._disk.batch // self._stride
        while self._runs:
            unread_fences = [
                run.fences[run.used // self._stride :] for run in self._runs
            ]
            keys = np.concatenate([fences[:n_fences] for fences in unread_fences])
            bound = (
                np.sort(keys)[n_fences - 1]
                if len(keys) >= n_fences
                else np.iinfo(np.int64).max
            )
            chunks = [self._take(run, bound) for run in self._runs]
            self._runs = [run for run in self._runs if run.used < len(run.tuples)]
            yield np.ascontiguousarray(_sort_by_key(np.concatenate(chunks)).T)

    def _add_run(self, tuples: np.ndarray, on_disk: bool = False) -> None:
        fences = tuples[self._stride - 1 :: self._stride, 0].copy()
        self._runs.append(
            _SortedRun(self._disk.park(tuples) if on_disk else tuples, fences)
        )

    def _take(self, run: _SortedRun, max_key: int) -> np.ndarray:
        chunk = run.tuples[
            run.used : (run.fences.searchsorted(max_key) + 1) * self._stride
        ]
        chunk = chunk[: chunk[:, 0].searchsorted(max_key, side="right")]
        run.used += len(chunk)
        if run.used == len(run.tuples) and isinstance(run.tuples, _SpilledArray):
            run.tuples.files.delete_file(run.tuples.path)
        return chunk


def _sort_by_key(tuples: np.ndarray) -> np.ndarray:
    keys = tuples[:, 0]
    if (keys[:-1] <= keys[1:]).all():
        return tuples
    return tuples.take(keys.argsort(kind="stable"), axis=0)

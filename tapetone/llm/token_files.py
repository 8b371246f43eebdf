"""Compressed token id files with fast random access to individual documents.

Each document is stored as a separate Zstandard frame. All frames share one dictionary, trained on
serialised id arrays, so that short documents also compress well. The output directory contains:

* ``dictionary.zstd``  the compression dictionary.
* ``shard-*.tokens``   a header with the token id width and the dictionary's SHA-256, the frames
  in ascending ``doc_id`` order, an index with one entry per frame, and the entry count.
* ``manifest``         a Parquet table of the shards, with their id ranges and starting offsets.

Each task attempt writes its own file and Spark commits the manifest last. Readers only use shards
listed in the manifest, so failed or retried tasks cannot corrupt the output.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapetone.llm import arrays
from tapetone.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    shuffle_partitions,
)
from tapetone.llm.tokenizing import ENCODING_BATCH_BYTES, ID_TYPE, Tokenization
from tapetone.sources.folders import HadoopPath

_DICTIONARY = "dictionary.zstd"
_MANIFEST = "manifest"
_MAGIC = b"TOKENS01"
_HEADER = struct.Struct("<8sB32s")
_FOOTER = struct.Struct("<Q")
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("no_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_SHARD_SCHEMA = "number int, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_SAMPLE_BYTES = 4096
_TOKENS_PER_READ = 2_000_000


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenization: Tokenization,
    dictionary_bytes: int = 64 << 10,
    dictionary_samples: int = 2000,
    level: int = 3,
) -> TokenFiles:
    """Tokenize each ``text`` in full and write the ids to a new ``folder``, sorted by ``doc_id``.

    The dictionary is trained on the first 4 KB of up to ``dictionary_samples`` documents, sampled
    by hash. It affects only the file size, never the decoded contents.

    Null or empty text is stored as just the end id. Every row is written: null ids sort last, and
    rows with the same id are ordered by a hash of their text. Other columns are ignored, and empty
    input produces a directory with no shards.
    """
    spark = docs.sparkSession
    folder = HadoopPath(spark, folder).absolute()
    fs, root = FileSystem.from_uri(folder)
    if fs.get_file_info(root).type != FileType.NotFound:
        raise FileExistsError(f"{folder} exists already")

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    width = 2 if tokenization.largest_id < 1 << 16 else 4
    samples = _collect_dictionary_samples(
        texts, tokenization, width, dictionary_samples
    )
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/{_DICTIONARY}", compression=None) as stream:
        stream.write(_train_dictionary(samples, dictionary_bytes, level))

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_shard = partial(_write_shard, folder, tokenization, width, level)
    shards = map_partitions(
        sorted_texts, write_shard, _SHARD_SCHEMA, batch_bytes=ENCODING_BATCH_BYTES
    )
    # The manifest has one row per partition, so an unpartitioned window is safe here.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("number"))
    shards.withColumn("start", cumulative_tokens - F.col("n_tokens")).write.parquet(
        f"{folder}/{_MANIFEST}"
    )
    return TokenFiles(spark, folder)


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory written by ``write_token_files``."""

    spark: SparkSession
    folder: str

    @property
    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{_MANIFEST}")

    def read(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for every document.

        ``start`` is the total token count of all preceding documents, and ``ids`` holds
        little-endian unsigned 32-bit integers.
        """
        shards = self.manifest.repartition(shuffle_partitions(self.spark))
        return map_partitions(
            shards, partial(_read_shards, self._uri), _DOCUMENT_SCHEMA, sized_by=None
        )

    def lookup(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first matching document, reading one index and one frame."""
        in_range = F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        for (file_name,) in (
            self.manifest.filter(in_range).orderBy("number").select("file").take(1)
        ):
            with _ShardReader(self._uri, file_name) as shard:
                positions = np.flatnonzero(
                    (shard.index["doc_id"] == doc_id) & ~shard.index["no_id"]
                )
                if len(positions):
                    return shard.ids(shard.index[positions[:1]])
        raise KeyError(doc_id)

    @property
    def _uri(self) -> str:
        return HadoopPath(self.spark, self.folder).absolute()


def _collect_dictionary_samples(
    texts: DataFrame, tokenization: Tokenization, width: int, max_samples: int
) -> list[bytes]:
    def serialise(batch: pa.RecordBatch) -> Columns:
        ids, bounds = tokenization.encode(batch["text"])
        return {"sample": arrays.to_binary(ids.astype(f"<u{width}"), bounds)}

    sampled_ids = (
        texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_samples)
    )
    sampled_texts = texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    prefixes = sampled_texts.groupBy("doc_id").agg(
        F.min(F.substring("text", 1, _SAMPLE_BYTES)).alias("text")
    )
    serialised = map_batches(prefixes, serialise, "sample binary")
    return sorted(bytes(row.sample) for row in serialised.collect())


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the samples as a raw dictionary.
        return b"".join(samples)[:size]


def _load_dictionary(
    fs: FileSystem, root: str
) -> tuple[zstandard.ZstdCompressionDict, bytes]:
    with fs.open_input_file(f"{root}/{_DICTIONARY}") as file:
        content = file.read()
    return zstandard.ZstdCompressionDict(content), hashlib.sha256(content).digest()


def _write_shard(
    folder: str, tokenization: Tokenization, width: int, level: int, batches: Batches
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    task_context = TaskContext.get()
    name = (
        f"shard-{task_context.partitionId():06d}-{task_context.taskAttemptId()}.tokens"
    )
    fs, root = FileSystem.from_uri(folder)
    dictionary, digest = _load_dictionary(fs, root)
    compressor = zstandard.ZstdCompressor(
        level, dictionary, write_checksum=True, write_dict_id=False
    )

    index_chunks = []
    with fs.open_output_stream(f"{root}/{name}", compression=None) as stream:
        stream.write(_HEADER.pack(_MAGIC, width, digest))
        for batch in chain([first_batch], batches):
            ids, bounds = tokenization.encode(batch["text"])
            downcast_ids = ids.astype(f"<u{width}")
            frames = [
                compressor.compress(downcast_ids[start:end].tobytes())
                for start, end in pairwise(bounds)
            ]
            entries = np.zeros(len(frames), _INDEX_ENTRY_DTYPE)
            entries["doc_id"] = batch["doc_id"].fill_null(0)
            entries["no_id"] = batch["doc_id"].is_null()
            entries["size"] = [len(frame) for frame in frames]
            entries["offset"] = (
                stream.tell() + arrays.sizes_to_bounds(entries["size"])[:-1]
            )
            entries["n_tokens"] = np.diff(bounds)
            stream.write(b"".join(frames))
            index_chunks.append(entries)
        index = np.concatenate(index_chunks)
        stream.write(index.tobytes() + _FOOTER.pack(len(index)))

    doc_ids = index["doc_id"][~index["no_id"]].tolist() or [None]
    yield {
        "number": [task_context.partitionId()],
        "file": [name],
        "first_doc_id": doc_ids[:1],
        "last_doc_id": doc_ids[-1:],
        "n_docs": [len(index)],
        "n_tokens": [int(index["n_tokens"].sum())],
    }


def _read_shards(folder: str, batches: Batches) -> Iterator[Columns]:
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _ShardReader(folder, manifest_row["file"]) as shard:
            bounds = arrays.sizes_to_bounds(shard.index["n_tokens"])
            chunk_starts = arrays.run_starts(bounds[:-1] // _TOKENS_PER_READ)
            for start, end in pairwise([*chunk_starts, len(shard.index)]):
                entries, chunk_bounds = shard.index[start:end], bounds[start : end + 1]
                yield {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=entries["no_id"].copy()
                    ),
                    "start": manifest_row["start"] + chunk_bounds[:-1],
                    "n_tokens": np.diff(chunk_bounds),
                    "ids": arrays.to_binary(
                        shard.ids(entries), chunk_bounds - chunk_bounds[0]
                    ),
                }


class _ShardReader:
    """Reader for one shard file. Validates the header against the directory's dictionary."""

    def __init__(self, folder: str, name: str):
        fs, root = FileSystem.from_uri(folder)
        dictionary, digest = _load_dictionary(fs, root)
        self._decompressor = zstandard.ZstdDecompressor(dictionary)
        self._file = fs.open_input_file(f"{root}/{name}")
        magic, self._width, header_digest = _HEADER.unpack(
            self._file.read(_HEADER.size)
        )
        if (magic, header_digest) != (_MAGIC, digest):
            self._file.close()
            raise ValueError(
                f"{name} is no token shard written with this folder's dictionary"
            )
        index_end = self._file.size() - _FOOTER.size
        (num_entries,) = _FOOTER.unpack(self._file.read_at(_FOOTER.size, index_end))
        index_size = num_entries * _INDEX_ENTRY_DTYPE.itemsize
        self.index = np.frombuffer(
            self._file.read_at(index_size, index_end - index_size), _INDEX_ENTRY_DTYPE
        )

    def __enter__(self) -> _ShardReader:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def ids(self, entries: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids of consecutive index entries."""
        bounds = arrays.sizes_to_bounds(entries["size"])
        frames = memoryview(self._file.read_at(bounds[-1], entries["offset"][0]))
        decompressed = b"".join(
            self._decompressor.decompress(frames[start:end])
            for start, end in pairwise(bounds)
        )
        return np.frombuffer(decompressed, f"<u{self._width}").astype(ID_TYPE)

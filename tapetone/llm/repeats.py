"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

Building one global suffix array would shuffle many times the size of the corpus. Instead, the
corpus is sharded so that all occurrences of any byte window land in the same shard:

1. Each window gets a content-defined anchor. If the anchor is unique, the window cannot repeat.
2. Windows that share an anchor are routed to the shard of one of its occurrences. Adjacent anchors
   usually map to the same shard, so a copied passage stays contiguous. Identical passages are
   deduplicated before sorting.
3. Each shard's suffix array is built by induced sorting in bounded memory. A window is repeated if
   its suffix has a long enough common prefix with an adjacent one, or its passage had duplicates.

A passage quoted in many documents, each with different context, would skew one shard. Oversized
shards are therefore split into parts that are sorted separately. One occurrence of each window per
part is then processed recursively with longer anchors to find the repeats across parts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetone.llm import arrays
from tapetone.llm.anchors import BLOCK_BYTES, find_anchor_runs
from tapetone.llm.external import SpillManager, PriorityQueue, PagedArray
from tapetone.llm.induced_sort import InducedSorter
from tapetone.llm.runtime import (
    Batches,
    Columns,
    document_key,
    join_groups,
    map_batches,
    map_partitions,
    materialize,
    working_tables,
)
from tapetone.session import broadcast_if_small, get_shared_dir
from tapetone.sources.folders import HadoopPath

# Anchors that occur more often than this get a dedicated shard, bounding the other shards' size.
_COMMON_ANCHOR_THRESHOLD = 64
_NARROWING_FACTOR = 16

# A shard's text has one symbol per byte, a separator after each passage, and an end sentinel.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2

# Maximum length of a UTF-8 character, and the value range of its continuation bytes.
_MAX_UTF8_CHAR_BYTES = 4
_UTF8_CONTINUATION_RANGE = b"\x80", b"\xbf"


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for repeat detection. Only ``min_bytes``, the minimum repeat length, affects output.

    Shards larger than ``shard_bytes`` are split. Queues with more than ``memory_tuples`` entries
    spill to the shared directory, so a shard can be far larger than task memory.
    """

    min_bytes: int = 400
    shard_bytes: int = 2 << 20
    memory_tuples: int = 1 << 20


def with_repeated_spans(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges of ``text`` covered by repeated substrings.

    A substring is repeated if it is ``min_bytes`` long and also occurs at another position, in the
    same document or another, overlapping or not. All occurrences are marked, including the first.
    Each span has a zero-based ``start`` and an exclusive ``end``.

    Null, empty and short texts have no spans. Duplicate rows count as repeats of each other, and a
    null ``doc_id`` is treated like any other id. Other columns pass through, but an existing
    ``spans`` column is replaced. Empty input produces empty output.
    """
    texts = docs.select(document_key(), F.col("text").cast("binary").alias("data"))
    with working_tables(docs.sparkSession, "repeats") as materialize_temp:
        windows = _find_repeated_windows(
            texts, settings, (2 * settings.min_bytes + 2) // 3, materialize_temp
        )
        byte_ranges = _merge_ranges(
            windows.withColumn("end", F.col("end") + settings.min_bytes - 1)
        )
        spans = F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
        spans_by_doc = materialize(
            byte_ranges.groupBy("key").agg(spans), "repeated-spans"
        )
    joined = docs.select(document_key(), F.struct("*").alias("row")).join(
        spans_by_doc, "key", "left"
    )
    row = F.col("row").withField("spans", F.coalesce("spans", F.array()))
    return joined.select(row.alias("row")).select("row.*")


def remove_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    only_if: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Apply ``with_repeated_spans`` and remove the spans from ``text``. Null text stays null.

    ``only_if`` is a predicate on a span's text. Spans that fail it are neither removed nor listed.
    Characters partially covered by a span are removed entirely.
    """
    with_spans = with_repeated_spans(docs, settings)
    if only_if:
        with_spans = with_spans.withColumn(
            "spans", F.filter("spans", lambda span: only_if(_span_text(span)))
        )
    segments = _segments_between_spans(F.transform("spans", _expand_to_char_boundaries))
    deduped_text = F.when(F.size("spans") > 0, F.array_join(segments, "")).otherwise(
        F.col("text")
    )
    return with_spans.withColumn("text", deduped_text)


def remaining_bytes() -> Column:
    """Return the exact bytes of ``text`` outside ``spans``, or empty bytes for null text."""
    return F.array_join(_segments_between_spans(F.col("spans")), "").cast("binary")


def _span_text(span: Column) -> Column:
    data = _slice_bytes(F.col("text").cast("binary"), span.start, span.end)
    return F.make_valid_utf8(data.cast("string"))


def _expand_to_char_boundaries(span: Column) -> Column:
    """Expand a span to include any partially covered UTF-8 characters."""
    data = F.col("text").cast("binary")

    def find_boundary(offset: Column, step: int) -> Column:
        positions = [
            offset + step * distance for distance in range(_MAX_UTF8_CHAR_BYTES)
        ]
        candidates = (
            F.when(
                ~_slice_bytes(data, pos, pos + 1).between(*_UTF8_CONTINUATION_RANGE),
                pos,
            )
            for pos in positions
        )
        return F.coalesce(*candidates, offset)

    return F.struct(
        find_boundary(span.start, -1).alias("start"),
        find_boundary(span.end, 1).alias("end"),
    )


def _segments_between_spans(spans: Column) -> Column:
    """Return the bytes between spans as strings, which may start or end mid-character."""
    data = F.col("text").cast("binary")
    starts = F.array_prepend(spans.end, F.lit(0).cast("long"))
    ends = F.array_append(spans.start, F.octet_length("text").cast("long"))
    return F.zip_with(
        starts, ends, lambda start, end: _slice_bytes(data, start, end).cast("string")
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _find_repeated_windows(
    texts: DataFrame,
    settings: RepeatSettings,
    choices: int,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``key, start, end`` ranges of ``texts`` (``key, data``) where repeated windows start."""
    passages = materialize_temp(
        _shard_passages(texts, settings.min_bytes, choices, materialize_temp)
    )
    distinct_passages = materialize_temp(
        passages.groupBy("shard", "digest", "data").agg(F.count("*").alias("members"))
    )
    range_end = (F.length("data") - settings.min_bytes + 1).alias("end")
    repeated = distinct_passages.filter(F.col("members") > 1).select(
        "digest", F.lit(0).alias("start"), range_end
    )

    # When choices is 1, each anchor covers its entire window, so no shard can be oversized.
    num_parts = F.ceil(F.sum(F.length("data")) / settings.shard_bytes).alias("parts")
    shard_sizes = distinct_passages.groupBy("shard").agg(num_parts)
    oversized_shards = materialize_temp(
        shard_sizes.filter((F.col("parts") > 1) & F.lit(choices > 1))
    )
    if oversized_shards.isEmpty():
        matches = _matches(distinct_passages, settings)
    else:
        oversized_shards = broadcast_if_small(oversized_shards)
        salted_shard = F.xxhash64("shard", F.pmod(F.xxhash64("digest"), F.col("parts")))
        resharded = distinct_passages.join(
            oversized_shards, "shard", "left"
        ).withColumn("shard", salted_shard)
        matches = materialize_temp(_matches(resharded, settings))
        to_recheck = distinct_passages.join(oversized_shards, "shard", "left_semi")
        to_recheck = materialize_temp(
            _drop_redundant_windows(to_recheck, matches, settings.min_bytes)
        )
        cross_part = _find_repeated_windows(
            to_recheck, settings, max(choices // _NARROWING_FACTOR, 1), materialize_temp
        )
        repeated = repeated.union(
            cross_part.select("key.digest", *_offset_range_columns("key.offset"))
        )
    repeated = repeated.union(matches.drop("spare"))

    ranges = repeated.groupBy("digest").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    ranges = materialize_temp(
        ranges.join(distinct_passages.select("digest", "members"), "digest")
    )
    occurrences = passages.select("key", "offset", "digest")
    doc_ranges = join_groups(occurrences, ranges, "digest", spread_by="key")
    doc_ranges = doc_ranges.select("key", "offset", F.inline("ranges"))
    return doc_ranges.select("key", *_offset_range_columns("offset"))


def _offset_range_columns(offset_col: str) -> list[Column]:
    return [(F.col(offset_col) + F.col(name)).alias(name) for name in ("start", "end")]


def _matches(passages: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return ``digest, start, end, spare``: start ranges of windows repeated within their shard.

    In each group of identical windows, all but one are flagged as redundant (``spare``).
    """
    spark = passages.sparkSession
    sort_shards = partial(
        _suffix_sort_shards,
        settings,
        HadoopPath(spark, get_shared_dir(spark)).absolute(),
    )
    shards = passages.select("shard", "digest", "data").repartition("shard")
    schema = "digest binary, start long, end long, spare boolean"
    return map_partitions(
        shards.sortWithinPartitions("shard"), sort_shards, schema, "data"
    )


def _drop_redundant_windows(
    passages: DataFrame, matches: DataFrame, window: int
) -> DataFrame:
    """Return ``key, data`` for each run of non-redundant windows, keyed by ``digest, offset``.

    Otherwise, long anchors would split a highly repeated phrase into one passage every few bytes.
    """
    ranges = F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spares")
    joined = passages.join(
        matches.filter("spare").groupBy("digest").agg(ranges), "digest", "left"
    )
    redundant_ranges = F.coalesce("spares", F.array())
    starts = F.array_prepend(redundant_ranges.end, F.lit(0).cast("long"))
    ends = F.array_append(
        redundant_ranges.start, (F.length("data") - window + 1).cast("long")
    )
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("offset"), end.alias("end")),
    )
    segments = joined.select("digest", "data", F.inline(gaps))
    key = F.struct("digest", "offset").alias("key")
    data = _slice_bytes(
        F.col("data"), F.col("offset"), F.col("end") + window - 1
    ).alias("data")
    return segments.filter(F.col("offset") < F.col("end")).select(key, data)


def _shard_passages(
    texts: DataFrame,
    window: int,
    choices: int,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``key, offset, shard, digest, data`` for passages whose windows may be repeated."""
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, anchor long, start int, end int, places int"
    compute_runs = partial(_compute_anchor_runs, window, choices)
    runs = materialize_temp(
        map_batches(texts.select("key", "data"), compute_runs, schema, sized_by="data")
    )
    block_index = F.floor(F.col("start") / BLOCK_BYTES)
    block_id = F.shiftright(F.xxhash64("key"), 1) + block_index
    occurrence_count = F.sum("places").alias("members")
    anchors = runs.groupBy("anchor").agg(
        occurrence_count, F.min(block_id).alias("home")
    )
    shard = F.when(
        F.col("members") > _COMMON_ANCHOR_THRESHOLD, F.col("anchor")
    ).otherwise(F.col("home"))
    shared_anchors = materialize_temp(
        anchors.filter(F.col("members") > 1).withColumn("shard", shard).drop("home")
    )

    # Keep long runs of one repeated word split into blocks, most of which are identical.
    part = F.when(F.col("shard") == F.col("anchor"), block_index)
    sharded_runs = join_groups(
        runs, shared_anchors, "anchor", spread_by="key"
    ).withColumn("part", part)
    merged_runs = _merge_ranges(sharded_runs, "shard", "part")
    data = _slice_bytes(F.col("data"), F.col("start"), F.col("end") + window - 1).alias(
        "data"
    )
    offset = F.col("start").alias("offset")
    passages = texts.select("key", "data").join(merged_runs, "key")
    passages = passages.select("key", offset, "shard", data)
    return passages.withColumn("digest", F.unhex(F.sha2("data", 256)))


def _merge_ranges(ranges: DataFrame, *group_cols: str) -> DataFrame:
    """Merge adjacent or overlapping ranges that share the same ``key`` and ``group_cols``."""
    window_spec = Window.partitionBy("key", *group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = F.when(
        F.coalesce(F.col("start") > prev_max_end, F.lit(True)), F.col("start")
    )
    marked = ranges.repartition("key").withColumn("opens", run_start)
    runs = marked.withColumn("start", F.max("opens").over(window_spec))
    return runs.groupBy("key", *group_cols, "start").agg(F.max("end").alias("end"))


def _compute_anchor_runs(window: int, choices: int, batch: pa.RecordBatch) -> Columns:
    runs = find_anchor_runs(*arrays.from_binary(batch["data"]), window, choices)
    return runs | {"key": batch["key"].take(runs["owner"])}


def _suffix_sort_shards(
    settings: RepeatSettings, folder: str, batches: Batches
) -> Iterator[Columns]:
    """Suffix-sort a partition's shards in groups that fill half of a queue's memory budget."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    shards = (passages for _, passages in groupby(rows, itemgetter("shard")))

    def iter_symbols(
        first_shard: Iterator[dict], digests: list, bounds: list
    ) -> Iterator[np.ndarray]:
        for passages in chain([first_shard], shards):
            for passage in passages:
                digests.append(passage["digest"])
                bounds.append(bounds[-1] + len(passage["data"]) + 1)
                yield np.frombuffer(passage["data"], np.uint8) + np.uint16(_FIRST_BYTE)
                yield np.array([_SEPARATOR], np.uint16)
            if 2 * bounds[-1] >= settings.memory_tuples:
                break
        yield np.array([_END], np.uint16)

    for first_shard in shards:
        digests, bounds = [], [0]
        with SpillManager(folder, settings.memory_tuples) as spill_manager:
            text = PagedArray(spill_manager, iter_symbols(first_shard, digests, bounds))
            digest_array = pa.array(digests, pa.binary())
            matches = _find_repeats(
                spill_manager, text, np.array(bounds), settings.min_bytes
            )
            for passage_ids, starts, ends, is_redundant in matches:
                yield {
                    "digest": digest_array.take(passage_ids),
                    "start": starts,
                    "end": ends,
                    "spare": is_redundant,
                }


def _find_repeats(
    spill_manager: SpillManager, text: PagedArray, bounds: np.ndarray, window: int
) -> Iterator[tuple]:
    """Yield the passages and ranges whose suffixes share a full window with an adjacent suffix.

    In each group of matching suffixes, all but the first are redundant. The queue stores this flag
    in the lowest bit of each encoded position.
    """
    queue = PriorityQueue(spill_manager)
    prev_position = 0
    prev_matched = False
    for positions, lcp in InducedSorter(
        spill_manager, text, _FIRST_BYTE + 256, window
    ).descending():
        positions = positions.astype(np.int64)
        matched = lcp >= window
        group_heads = np.r_[prev_position, positions[:-1]][
            matched & ~np.r_[prev_matched, matched[:-1]]
        ]
        queue.push(np.sort(np.r_[2 * group_heads, 2 * positions[matched] + 1]))
        prev_position = positions[-1]
        prev_matched = matched[-1]

    for (encoded,) in queue.drain():
        positions, is_redundant = np.divmod(encoded, 2)
        passage_ids = np.searchsorted(bounds, positions, side="right") - 1
        in_bounds = positions + window < bounds[passage_ids + 1]
        passage_ids, starts, is_redundant = (
            passage_ids[in_bounds],
            (positions - bounds[passage_ids])[in_bounds],
            is_redundant[in_bounds],
        )
        run_starts = arrays.run_starts(
            passage_ids, starts - np.arange(len(starts)), is_redundant
        )
        ends = starts[run_starts] + np.diff(run_starts, append=len(starts))
        yield passage_ids[run_starts], starts[run_starts], ends, is_redundant[
            run_starts
        ] == 1

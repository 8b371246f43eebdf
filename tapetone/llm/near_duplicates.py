"""Group near-duplicate documents using MinHash LSH banding and star-shaped candidate generation.

1. Compute a MinHash sketch per text, and collapse documents with equal shingle sets into one node.
2. Assign nodes that match in a band to the same bucket. Each member is paired only with the
   bucket's centre, so the candidate count is linear in bucket size rather than quadratic.
3. Verify candidate pairs on their full shingle sets, and merge the edges into connected components.
4. A star misses pairs that are similar to each other but not to the centre. If a bucket still
   spans several components, each member outside the largest becomes the hub of an additional star.
   These pairs are prefiltered by sketch, in tiles of bounded size, and verified in the same way.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tapetone.llm import arrays
from tapetone.llm.components import connected_components
from tapetone.llm.minhash import MinHash
from tapetone.llm.runtime import (
    DOCUMENT_KEY_SCHEMA,
    Columns,
    Materializer,
    document_key,
    join_groups,
    map_batches,
    map_groups,
    materialize,
    working_tables,
)

# Target block sizes: spokes per centre cell, and hubs and spokes per tile.
_STAR_BLOCK, _TILE_BLOCK = 128, 512

# A cell is verified by one task. It holds hub rows (null ``hubs``) and spoke rows listing their hubs.
_CELL_SCHEMA = "cell long, node long, component long, hubs array<long>"


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags that
    row as the group's representative. A null or wordless text has no shingles and forms its own group.

    Repeated rows are treated as ordinary duplicates, so only one of them is kept. Null ids sort
    last. Extra columns are ignored, and empty input produces empty output.
    """
    return _compute_duplicate_groups(docs, minhash).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the row that ``near_duplicate_groups`` keeps for each group, with all its columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated even if they contain no words.
    """
    kept_keys = _compute_duplicate_groups(docs, minhash).filter("kept").select("key")
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(kept_keys, "key", "left_semi")
        .select("row.*")
    )


def _compute_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = docs.select(document_key(), "text")
    with working_tables(docs.sparkSession, "near-duplicates") as materializer:
        schema = f"{DOCUMENT_KEY_SCHEMA}, n_shingles long, digest binary, sketch binary"
        sketches = map_batches(texts, partial(_compute_sketches, minhash), schema)
        rows = materializer(sketches.withColumn("row", F.monotonically_increasing_id()))

        sort_key = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key", "row")
        by_shingle_set = rows.filter(F.col("n_shingles") > 0).groupBy(
            "digest", "sketch"
        )
        nodes = by_shingle_set.agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
        nodes = materializer(nodes.withColumn("node", F.col("first.row")))

        components = _find_components(texts, nodes, minhash, materializer)
        node_components = materializer(
            _with_component(nodes.drop("sketch"), components)
        )
        leaders = node_components.groupBy("component").agg(
            F.min("first").alias("leader"), F.count("*").alias("members")
        )
        node_leaders = join_groups(
            node_components, leaders, "component", spread_by="node"
        )
        digest_leaders = materializer(
            node_leaders.select("digest", F.col("copies").alias("members"), "leader")
        )
        non_empty_docs = join_groups(
            rows.filter(F.col("n_shingles") > 0),
            digest_leaders,
            "digest",
            spread_by="row",
        )
        empty_docs = rows.filter(F.col("n_shingles") == 0).withColumn(
            "leader", sort_key
        )
        output_cols = [
            "key",
            "n_shingles",
            F.col("leader.key.doc_id").alias("component_id"),
            (F.col("leader.row") == F.col("row")).alias("kept"),
        ]
        return materialize(
            non_empty_docs.select(output_cols).union(empty_docs.select(output_cols)),
            "duplicate-groups",
        )


def _find_components(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash, materializer: Materializer
) -> DataFrame:
    """Return ``node, component`` for each node with at least one verified edge."""
    node_buckets = nodes.select(
        "node", F.posexplode(_band_keys(minhash)).alias("band", "bucket")
    )
    centre = F.min("node").alias("centre")
    buckets = node_buckets.groupBy("bucket").agg(centre, F.count("*").alias("members"))
    shared_buckets = materializer(buckets.filter(F.col("members") > 1))
    members = materializer(
        join_groups(node_buckets, shared_buckets, "bucket", spread_by="node")
    )

    candidate_keys = nodes.join(members, "node", "left_semi").select(
        "first.key", "node"
    )
    # Nothing downstream relies on the join's partitioning, so Spark is free to split skewed keys.
    candidates = (
        texts.join(candidate_keys, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingle_sets = materializer(
        map_batches(
            candidates,
            partial(_compute_shingle_sets, minhash),
            "node long, shingles binary",
        )
    )

    components = connected_components(
        _verify_candidates(_centre_candidate_cells(members), shingle_sets, minhash),
        materializer,
    )
    extra_cells = materializer(
        _unmatched_candidate_cells(members, components, nodes, minhash, materializer)
    )
    if extra_cells.isEmpty():
        return components
    return connected_components(
        components.union(_verify_candidates(extra_cells, shingle_sets, minhash)),
        materializer,
    )


def _band_keys(minhash: MinHash) -> Column:
    starts = range(1, minhash.bins + 1, minhash.rows)
    bands = (F.substring("sketch", start, minhash.rows) for start in starts)
    return F.array(
        *(F.xxhash64(F.lit(band_idx), band) for band_idx, band in enumerate(bands))
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _block_id(size: str, nodes: int) -> Column:
    """Hash each node to a block of about ``nodes`` nodes; ``size`` names the group size column."""
    return F.pmod(F.xxhash64("node"), F.ceil(F.col(size) / nodes))


def _explode_block_ids(size: str, nodes: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size) / nodes) - 1))


def _centre_candidate_cells(members: DataFrame) -> DataFrame:
    """Build cells pairing each member with each of its centres, in only one shared bucket per pair."""
    edges = members.filter(F.col("node") != F.col("centre")).groupBy("centre", "node")
    edges = edges.agg(
        *(F.min_by(name, "band").alias(name) for name in ("bucket", "members"))
    )
    edges = edges.withColumn(
        "cell", F.xxhash64("bucket", _block_id("members", _STAR_BLOCK))
    )
    spokes = edges.select("cell", "node", F.array("centre").alias("hubs"))
    hubs = edges.select("cell", F.col("centre").alias("node")).distinct()
    return spokes.unionByName(hubs, allowMissingColumns=True).withColumn(
        "component", F.col("node")
    )


def _unmatched_candidate_cells(
    members: DataFrame,
    components: DataFrame,
    nodes: DataFrame,
    minhash: MinHash,
    materializer: Materializer,
) -> DataFrame:
    """Build cells pairing nodes outside a bucket's largest component with likely matches in its other components."""
    non_centres = members.filter(
        (F.col("node") != F.col("centre")) & (F.col("members") > 2)
    )
    non_centres = materializer(
        _with_component(non_centres.select("bucket", "band", "node"), components)
    )
    component_sizes = non_centres.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("strays"),
        F.max_by("component", "count").alias("largest"),
    )
    unresolved_buckets = materializer(bucket_stats.filter(F.col("strays") > 0))
    candidates = join_groups(
        non_centres, unresolved_buckets, "bucket", spread_by="node"
    )
    candidates = candidates.join(nodes.select("node", "sketch"), "node")
    candidates = candidates.withColumn("stray", F.col("component") != F.col("largest"))

    common_cols = ["bucket", "band", "node", "component", "sketch", "stray"]
    own_block, all_blocks = (
        partial(block_fn, nodes=_TILE_BLOCK)
        for block_fn in (_block_id, _explode_block_ids)
    )
    hubs = candidates.filter("stray").select(
        *common_cols, F.lit(True), own_block("strays"), all_blocks("members")
    )
    spokes = candidates.select(
        *common_cols, F.lit(False), all_blocks("strays"), own_block("members")
    )
    tiles = hubs.union(spokes).toDF(*common_cols, "is_hub", "hub_block", "spoke_block")
    cell = F.xxhash64("bucket", "hub_block", "spoke_block").alias("cell")
    tiles = tiles.select(cell, *common_cols[1:], "is_hub")
    return map_groups(
        tiles, "cell", [], partial(_filter_tile_candidates, minhash), _CELL_SCHEMA
    )


def _filter_tile_candidates(minhash: MinHash, rows: Iterator[dict]) -> Iterator[tuple]:
    """Keep pairs with sufficiently similar sketches, emitting each only in its first matching band."""
    rows = list(rows)
    spokes = [row for row in rows if not row["is_hub"]]
    sketches = np.frombuffer(b"".join(row["sketch"] for row in spokes), np.uint8)
    sketches = sketches.reshape(len(spokes), minhash.bins)
    hubs_by_spoke: dict[int, list[int]] = {}
    for hub in (row for row in rows if row["is_hub"]):
        bin_matches = sketches == np.frombuffer(hub["sketch"], np.uint8)
        similar_indices = np.flatnonzero(
            bin_matches.sum(axis=1, dtype=np.uint16) >= minhash.least_agreement
        )
        band_matches = (
            bin_matches[similar_indices]
            .reshape(-1, minhash.bands, minhash.rows)
            .all(axis=2)
        )
        first_bands = band_matches.argmax(axis=1)
        candidate_indices = [
            idx
            for idx in similar_indices[first_bands == hub["band"]].tolist()
            if spokes[idx]["component"] != hub["component"]
            and (not spokes[idx]["stray"] or spokes[idx]["node"] > hub["node"])
        ]
        if candidate_indices:
            yield hub["cell"], hub["node"], hub["component"], None
        for idx in candidate_indices:
            hubs_by_spoke.setdefault(idx, []).append(hub["node"])
    for idx, hubs in hubs_by_spoke.items():
        yield spokes[idx]["cell"], spokes[idx]["node"], spokes[idx]["component"], hubs


def _verify_candidates(
    cells: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify candidate pairs on their full shingle sets and return the edges between components."""
    hubs_first = [F.col("hubs").isNotNull()]
    verify_fn = partial(_verify_cell, minhash)
    return map_groups(
        cells.join(shingle_sets, "node"),
        "cell",
        hubs_first,
        verify_fn,
        "a long, b long",
    )


def _verify_cell(minhash: MinHash, rows: Iterator[dict]) -> Iterator[tuple[int, int]]:
    """Compare each spoke with its hubs, using union-find to skip pairs already connected in this cell."""
    hubs: dict[int, tuple[int, np.ndarray]] = {}
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while component in parents:
            component = parents[component]
        return component

    for row in rows:
        shingles = np.frombuffer(row["shingles"], np.uint64)
        if row["hubs"] is None:
            hubs[row["node"]] = row["component"], shingles
        for hub_component, hub_shingles in map(hubs.get, row["hubs"] or ()):
            low, high = sorted((find_root(hub_component), find_root(row["component"])))
            if low != high and minhash.are_linked(hub_shingles, shingles):
                parents[high] = low
                yield low, high


def _compute_sketches(minhash: MinHash, batch: pa.RecordBatch) -> Columns:
    hashes, bounds = minhash.shingle_sets(batch["text"])
    sketches = minhash.sketches(hashes, bounds).ravel()
    return {
        "key": batch["key"],
        "n_shingles": np.diff(bounds),
        "digest": [
            xxh3_128_digest(hashes[start:end].tobytes())
            for start, end in pairwise(bounds.tolist())
        ],
        "sketch": arrays.to_binary(sketches, np.arange(len(bounds)) * minhash.bins),
    }


def _compute_shingle_sets(minhash: MinHash, batch: pa.RecordBatch) -> Columns:
    hashes, bounds = minhash.shingle_sets(batch["text"])
    return {"node": batch["node"], "shingles": arrays.to_binary(hashes, bounds)}

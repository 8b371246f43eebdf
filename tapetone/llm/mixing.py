"""Mix sources to target weights using only built-in DataFrame functions.

Each document gets a pseudorandom hash key, and each source is range-partitioned by that key. A
two-level prefix sum of document sizes, first across ranges and then within each, finds the exact
cutoff for the source's budget. A budget larger than the source repeats it for whole epochs.
No task sorts more than one range, so the job tolerates any skew in source sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapetone.llm.runtime import shuffle_partitions, materialize
from tapetone.operators.ranking import add_global_row_number

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])[\x20\x09-\x0D]"
_RANGES_PER_PARTITION = 4


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight`` rows, assigning the weights in ``cycle`` round-robin.

    Sources are ordered by code point, with nulls last.
    """
    sort_key = F.struct(F.col("source").isNull().alias("unnamed"), "source")
    sources = add_global_row_number(
        docs.select("source").distinct().withColumn("at", sort_key), "at", "n"
    )
    index = ((F.col("n") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", F.get(F.lit([float(w) for w in cycle]), index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each document to include in the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``size``, in words or tokens; ``weights`` has one
    ``weight`` per ``source``. The total budget, ``total_share`` times the corpus size, is split
    across sources by weight. Each target is capped at ``max_epochs`` times its source's size, and
    the excess is redistributed.

    Returns every input row with ``source_size``, its source's ``target`` and ``taken``, the units
    sampled from it including repeats. Each source's ``taken`` sums to its rounded target, so at
    most one of its documents is truncated. The result does not depend on partitioning.

    A null source is treated as a separate source, a source without a weight is not sampled, and a
    null or negative size counts as 0. Duplicate rows and null ids are treated as ordinary
    documents. Extra columns pass through unless their names collide with an output column. Empty
    input produces empty output.
    """
    n_ranges = _RANGES_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", size), 1)
    # Keys are uniform, so equal-width ranges need no sampling and are stable across task retries.
    range_id = F.shiftright(F.shiftright(key, 32) * n_ranges, 31)
    keyed = docs.select(
        F.struct("*").alias("row"),
        size.alias("size"),
        key.alias("key"),
        F.struct(F.struct("source").alias("of"), range_id.alias("number")).alias(
            "range"
        ),
    )
    totals = materialize(
        keyed.groupBy("range").agg(F.sum("size").alias("size")), "mix-ranges"
    )
    totals = totals.withColumn("of", F.col("range.of"))
    targets = _allocate_source_targets(totals, weights, total_share, max_epochs)
    offsets = totals.join(targets, "of").select(
        "range",
        "source_size",
        "target",
        _exclusive_running_size("of", "range.number").alias("range_start"),
    )

    budget = F.round("target").cast("long")
    partial_budget = F.coalesce(F.try_mod(budget, "source_size"), F.lit(0))
    epochs = F.coalesce(
        F.round(F.try_divide(budget - partial_budget, "source_size")), F.lit(0)
    )
    remaining = (
        partial_budget
        - F.col("range_start")
        - _exclusive_running_size("range", "key", "row.doc_id")
    )
    taken = epochs.cast("long") * F.col("size") + F.greatest(
        F.least(remaining, "size"), F.lit(0)
    )
    result_cols = ["source_size", "target", "taken"]
    input_names = [name for name in docs.columns if name.lower() not in result_cols]
    input_cols = [F.col("row")[name].alias(name) for name in input_names]
    return (
        keyed.join(offsets, "range")
        .withColumn("taken", taken)
        .select(*input_cols, *result_cols)
    )


def mix_documents(docs: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """Build the mixed corpus, measuring size in words. ``settings`` are passed to ``plan_mix``.

    A document appears, with its other columns, once per zero-based ``epoch`` that includes it.
    The copy that crosses a source's budget is truncated to the remaining number of words.
    Documents without words do not count towards a budget and are dropped.
    """
    sized_docs = docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        F.struct("*").alias("doc"),
    )
    plan = plan_mix(sized_docs, weights, **settings).filter(F.col("taken") > 0)
    last_epoch = (F.ceil(F.col("taken") / F.col("size")) - 1).cast("int")
    exploded = plan.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    max_words = F.col("taken") - F.col("epoch") * F.col("size")
    full_text = F.col("doc.text")
    text = F.when(
        max_words < F.col("size"), _truncate_to_words(full_text, max_words)
    ).otherwise(full_text)
    doc = F.col("doc").withField("text", text).withField("epoch", F.col("epoch"))
    return exploded.select(doc.alias("doc")).select("doc.*")


def _allocate_source_targets(
    totals: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling, redistributing any excess over a cap."""
    sizes = totals.groupBy("of").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(F.struct("source").alias("of")).agg(
        F.max("weight").alias("weight")
    )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = materialize(
        sizes.join(source_weights, "of", "left").withColumn("weight", weight),
        "mix-sources",
    )
    cap = F.col("source_size") * float(max_epochs)

    units_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * units_per_weight >= cap
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * total_share
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= units_per_weight
        ):
            break
        units_per_weight = remaining_budget / uncapped_weight
    target = F.least(F.col("weight") * units_per_weight, cap)
    return sources.select("of", "source_size", target.alias("target"))


def _exclusive_running_size(partition_col: str, *order_cols: str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate ``text`` to its first ``max_words`` words. It must have more words than that."""
    tail = F.try_element_at(
        F.split(text, F.lit(_WORD_END_PATTERN), (max_words + 1).cast("int")), F.lit(-1)
    )
    return F.left(text, F.length(text) - F.length(tail) - 1)

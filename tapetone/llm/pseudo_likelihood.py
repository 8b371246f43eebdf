"""Score documents by masked pseudo-likelihood: the probability of each word given context on both sides.

The model is class-based. A word's probability is that of its class, predicted by a window network
from the surrounding words, times the word's relative frequency within that class in the corpus.
The most frequent words each get their own class, and the rest are hashed into the remaining classes.

Counting and training use the full corpus. Training runs for a few rounds, each on a separate subset
of the documents: every task runs AdaGrad from the current weights, and Spark averages the results.
Word counts stay in a DataFrame. Only a bounded number of the most frequent words is broadcast; the
rest, none of which can be a hot key, are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetone.llm import arrays
from tapetone.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    materialize,
    working_tables,
)
from tapetone.llm.window_network import WindowNetwork
from tapetone.llm.words import Words

_PARTIAL_SUM_SCHEMA = "place int, value double"
_PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, known double, rare array<long>"


@dataclass(frozen=True)
class _Vocabulary:
    """Hashes and counts of the most frequent words, sorted by descending count."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: int

    @classmethod
    def of(cls, word_counts: DataFrame, max_words: int, n_classes: int) -> _Vocabulary:
        """Select up to ``max_words`` words by a count threshold, always including the top ``n_classes``."""
        log2_count = F.floor(F.log2("count"))
        cumulative_words, min_exponent = 0, math.inf
        for exponent, n_words in sorted(
            word_counts.groupBy(log2_count).count().collect(), reverse=True
        ):
            cumulative_words += n_words
            min_exponent = exponent if cumulative_words <= max_words else min_exponent
        required_words = word_counts.orderBy(F.desc("count"), "word").limit(n_classes)
        top_words = (
            word_counts.filter(log2_count >= min_exponent)
            .union(required_words)
            .distinct()
            .toArrow()
        )
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        return cls(
            top_words["word"].to_numpy(), top_words["count"].to_numpy(), n_classes
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's frequency rank (-1 if out of vocabulary) and class id."""
        hashes = hashes.view(np.int64)
        n_dedicated = self.classes // 2
        ranks = pc.index_in(hashes, pa.array(self.hashes)).fill_null(-1).to_numpy()
        hashed_classes = n_dedicated + hashes % (self.classes - n_dedicated)
        return ranks, np.where(
            (ranks >= 0) & (ranks < n_dedicated), ranks, hashed_classes
        )

    def for_classes(self) -> _Vocabulary:
        """Return a truncated vocabulary that still assigns every word the same class."""
        return _Vocabulary(
            self.hashes[: self.classes], self.counts[: self.classes], self.classes
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained network and the word counts of its training corpus."""

    network: WindowNetwork
    weights: np.ndarray
    vocabulary: _Vocabulary
    class_counts: np.ndarray
    word_counts: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        network: WindowNetwork = WindowNetwork(),
        rounds: int = 3,
        epochs: int = 1,
        broadcast_words: int = 1 << 18,
        seed: int = 0,
    ) -> MaskedLanguageModel:
        """Count words and train on every ``text`` in full, splitting words on ASCII whitespace.

        Each epoch averages the per-task weights ``rounds`` times, so the weights (but not the
        counts) vary slightly with partitioning. ``broadcast_words`` does not affect scores.
        """
        texts = docs.select("text")
        partial_counts = map_batches(
            texts, _count_words, "word long, count long", batch_bytes=8 << 20
        )
        word_counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )
        vocabulary = _Vocabulary.of(word_counts, broadcast_words, network.classes)

        class_vocab = vocabulary.for_classes()
        partial_class_counts = map_batches(
            word_counts,
            partial(_count_classes, class_vocab),
            _PARTIAL_SUM_SCHEMA,
            sized_by=None,
        )
        class_counts = _sum_vectors(partial_class_counts, network.classes)
        weights = network.initial_weights(class_counts, seed)
        for round_idx in range(epochs * rounds):
            round_texts = texts.filter(
                F.pmod(F.xxhash64("text"), F.lit(rounds)) == round_idx % rounds
            )
            train_fn = partial(_train_partition, network, class_vocab, weights)
            totals = _sum_vectors(
                map_partitions(round_texts, train_fn, _PARTIAL_SUM_SCHEMA),
                len(weights) + 1,
            )
            if totals[-1]:
                weights = (totals[:-1] / totals[-1]).astype(np.float32)
        return cls(network, weights, vocabulary, class_counts, word_counts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, log_likelihood, perplexity`` for every row.

        ``log_likelihood`` sums the natural log of each word's probability with that word masked,
        and ``perplexity`` is ``exp(-log_likelihood / n_tokens)``. Words missing from the training
        corpus get a count of 1. A null or empty text has log-likelihood 0 and null perplexity.
        Duplicate rows and null ids are scored normally, extra columns are ignored, and empty input
        produces empty output.
        """
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        score_fn = partial(
            _scored, self.network, self.weights, self.vocabulary, self.class_counts
        )
        partial_scores = map_batches(texts, score_fn, _PARTIAL_SCORE_SCHEMA)
        with working_tables(docs.sparkSession, "likelihoods") as materializer:
            partial_scores = materializer(
                partial_scores.withColumn("row", F.monotonically_increasing_id())
            )
            rare_words = partial_scores.select("row", F.explode("rare").alias("word"))
            rare_counts = rare_words.join(
                self.word_counts.filter(F.col("count") > 1), "word"
            )
            rare_log_counts = rare_counts.groupBy("row").agg(
                F.sum(F.log("count")).alias("rest")
            )
            log_likelihood = F.col("known") + F.coalesce("rest", F.lit(0.0))
            result = partial_scores.join(rare_log_counts, "row", "left").select(
                "doc_id",
                "n_tokens",
                log_likelihood.alias("log_likelihood"),
                F.exp(F.try_divide(-log_likelihood, "n_tokens")).alias("perplexity"),
            )
            return materialize(result, "document-likelihoods")


def _sum_vectors(partial_sums: DataFrame, size: int) -> np.ndarray:
    """Sum per-task vectors in Spark, collecting only the fixed-size result to the driver."""
    sums = partial_sums.groupBy("place").agg(F.sum("value")).toArrow()
    return np.bincount(*(column.to_numpy() for column in sums.columns), size).astype(
        float
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    return {"word": words.hashes.view(np.int64), "count": np.bincount(words.codes)}


def _count_classes(vocabulary: _Vocabulary, batch: pa.RecordBatch) -> Columns:
    _, classes = vocabulary.look_up(batch["word"].to_numpy())
    counts = np.bincount(classes, batch["count"].to_numpy(), vocabulary.classes)
    return {"place": np.arange(len(counts)), "value": counts}


def _train_partition(
    network: WindowNetwork, vocabulary: _Vocabulary, start: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    """Train on one partition and yield its weights scaled by its word count, followed by that count."""
    weights = start.copy()
    squared_grads = np.zeros_like(start)
    n_words = 0
    for batch in batches:
        words = Words.of(batch["text"])
        classes = vocabulary.look_up(words.hashes)[1][words.codes]
        network.train(
            weights, squared_grads, network.contexts(classes, words.bounds), classes
        )
        n_words += len(classes)
    if n_words:
        yield {
            "place": np.arange(len(weights) + 1),
            "value": np.append(weights, [1.0]) * n_words,
        }


def _scored(
    network: WindowNetwork,
    weights: np.ndarray,
    vocabulary: _Vocabulary,
    class_counts: np.ndarray,
    batch: pa.RecordBatch,
) -> Columns:
    """Return each text's log-likelihood without the rare-word count terms, and its rare-word hashes."""
    words = Words.of(batch["text"])
    ranks, classes = vocabulary.look_up(words.hashes)
    in_class_log_probs = np.log(
        np.append(vocabulary.counts, 1)[ranks] / (class_counts[classes] + 1)
    )
    targets = classes[words.codes]
    class_log_probs = network.log_probabilities(
        weights, network.contexts(targets, words.bounds), targets
    )
    is_rare = (ranks < 0)[words.codes]
    rare_hashes = words.hashes.view(np.int64)[words.codes[is_rare]]
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": words.counts,
        "known": np.bincount(
            words.owners, class_log_probs + in_class_log_probs[words.codes], len(batch)
        ),
        "rare": pa.ListArray.from_arrays(
            arrays.sizes_to_bounds(is_rare)[words.bounds], rare_hashes
        ),
    }

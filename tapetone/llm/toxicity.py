"""Toxicity scoring by fuzzy lexicon matching with context weighting.

Each word is matched against a lexicon within a small edit distance. A window around the match
determines its context score: quoted terms and reported speech are down-weighted, and terms aimed
at the reader are up-weighted. Logistic regression converts the matches into a probability.

The lexicon (words and stems) and the weights are learnt from a bounded sample of labelled
documents. Scoring reads only the text and requires no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetone.llm import arrays
from tapetone.llm.fuzzy_lexicon import SUFFIX_WILDCARD, MAX_EDITS, FuzzyLexicon
from tapetone.llm.runtime import (
    Columns,
    sample_labelled_rows,
    map_batches,
    with_text_columns,
    working_tables,
)
from tapetone.llm.words import Words

# Separators split words. The other characters are only trimmed from the ends ("id!ot" is kept).
_SEPARATORS = b",.;:?/\\()[]{}<>|-_=+"
_DECORATION_CHARS = "!#$%&*@^~`…¡¿"
_OPENING_QUOTES = "\"'“‘„«"
_CLOSING_QUOTES = "\"'”’“»"

# Cue words for reported speech and second-person address, in English, German, French
# and Spanish.
_REPORTED_SPEECH_WORDS = (
    "said says wrote writes called calling quoted word words term slur insult "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra"
).split()
_SECOND_PERSON_WORDS = (
    "you your you're yourself du dich dir dein tu toi vous tú eres usted".split()
)

_CUE_WINDOW, _QUOTE_WINDOW = 4, 12
_QUOTED, _REPORTED, _ADDRESSED = 0.3, 0.5, 1.5

# Prior weight of a match, indexed by edit distance, and the variance of that prior.
_PRIOR_WEIGHTS = np.array([4.0, 3.0, 2.0])
_PRIOR_VARIANCE = 2.0
_PRIOR_BIAS = -4.0
_NUM_EDIT_DISTANCES = MAX_EDITS + 1
_COORDINATE_DESCENT_PASSES = 40

# Limits on how much data term selection collects from the labelled sample.
_CANDIDATES, _CANDIDATES_PER_DOCUMENT = 20_000, 64
_MIN_DOCUMENTS, _AMPLE_DOCUMENTS = 3, 5
_MIN_PRECISION = 0.7
_MIN_EXPLAINING_TERMS = 2

# Candidate stem lengths, and the approximate probability of selecting a stem by chance.
_STEM_LENGTHS = range(3, 13)
_STEM_SIGNIFICANCE_LEVEL = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with one weight per term and edit distance."""

    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float

    @classmethod
    def of_terms(cls, terms: Sequence[str]) -> ToxicityModel:
        """Build an untrained model from lowercase terms, for use without labels."""
        return cls(tuple(terms), np.tile(_PRIOR_WEIGHTS, len(terms)), _PRIOR_BIAS)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        known_terms: Sequence[str] = (),
        max_labelled: int = 50_000,
    ) -> ToxicityModel:
        """Learn terms and weights from ``labels.toxic``, using at most ``max_labelled`` ids.

        ``known_terms`` are always included in the lexicon; a trailing ``*`` marks a stem.
        Null labels are skipped. Without terms or toxic examples, the model flags nothing as toxic.
        """
        sample_df = sample_labelled_rows(
            _select_valid_texts(docs), labels, "toxic", max_labelled
        )
        terms = tuple(dict.fromkeys([*known_terms, *_learn_terms(sample_df)]))
        schema = "doc_id long, label int, features array<int>, values array<double>"
        features_df = map_batches(sample_df, partial(_extract_features, terms), schema)
        examples = (
            features_df.orderBy("doc_id", "features").limit(max_labelled).toArrow()
        )
        return cls(terms, *_fit_weights(examples, cls.of_terms(terms).weights))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and the counts ``n_matches``, ``n_misspelt`` and ``n_quoted``.

        Only ``text`` is read, so duplicate rows get the same score. Null or empty text is scored
        as having no matches. Other columns pass through unless an output column has the same
        name. Empty input produces empty output.
        """
        output_schema = "score double, n_matches long, n_misspelt long, n_quoted long"
        return with_text_columns(docs, self._scored, output_schema)

    def _scored(self, texts: pa.Array) -> Columns:
        matches = _Matches.find(self.terms, texts)
        doc_indices, features, values = matches.evidence()
        margins = self.bias + np.bincount(
            doc_indices, self.weights[features] * values, len(texts)
        )
        count_per_doc = partial(np.bincount, minlength=len(texts))
        return {
            "score": arrays.sigmoid(margins),
            "n_matches": count_per_doc(matches.owners),
            "n_misspelt": count_per_doc(
                matches.owners[matches.features % _NUM_EDIT_DISTANCES > 0]
            ),
            "n_quoted": count_per_doc(matches.owners[matches.context < 1]),
        }


@dataclass(frozen=True)
class _Matches:
    """The document index, feature id (term and edit distance) and context score of each match."""

    owners: np.ndarray
    features: np.ndarray
    context: np.ndarray

    @classmethod
    def find(cls, terms: tuple[str, ...], texts: pa.Array) -> _Matches:
        words, normalized = _normalize_words(texts)
        term_ids, edit_distances = _build_lexicon(terms).match(normalized)
        positions = np.flatnonzero((term_ids >= 0)[words.codes])
        doc_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        features = (term_ids * _NUM_EDIT_DISTANCES + edit_distances)[
            words.codes[positions]
        ]
        return cls(
            doc_indices,
            features,
            _context_scores(words, normalized, positions, doc_indices),
        )

    def evidence(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mean context score per document and feature, scaled up to 2x for repeats."""
        pairs, inverse = np.unique(
            self.owners << 32 | self.features, return_inverse=True
        )
        values = 2 * np.bincount(inverse, self.context) / (np.bincount(inverse) + 1)
        return pairs >> 32, pairs & 0xFFFFFFFF, values


@lru_cache(maxsize=1)
def _build_lexicon(terms: tuple[str, ...]) -> FuzzyLexicon:
    return FuzzyLexicon(terms)


def _select_valid_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )


def _normalize_words(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Return the tokenized texts and their vocabulary, lowercased and trimmed of punctuation."""
    data, offsets = arrays.from_binary(texts)
    spaced = data.tobytes().translate(
        bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
    )
    words = Words.of(
        arrays.to_binary(np.frombuffer(spaced, np.uint8), offsets).view(pa.string())
    )
    trim_chars = _DECORATION_CHARS + _OPENING_QUOTES + _CLOSING_QUOTES
    return words, pc.utf8_lower(pc.utf8_trim(words.vocabulary, trim_chars))


def _context_scores(
    words: Words, normalized: pa.Array, positions: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    doc_start = words.bounds[doc_indices]
    doc_end = words.bounds[doc_indices + 1] - 1

    def cue_distances(
        is_cue: pa.Array | np.ndarray, skip: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances to the previous and next cue in the same document."""
        cues = np.r_[
            -1, np.flatnonzero(np.asarray(is_cue)[words.codes]), len(words.codes)
        ]
        prev_cue = cues[np.searchsorted(cues, positions - skip, side="right") - 1]
        next_cue = cues[np.searchsorted(cues, positions)]
        prev_distance = np.where(prev_cue >= doc_start, positions - prev_cue, np.inf)
        return prev_distance, np.where(
            next_cue <= doc_end, next_cue - positions, np.inf
        )

    # A standalone straight quote was split off the end of a sentence, so treat it as closing.
    trimmed = pc.utf8_trim(words.vocabulary, _DECORATION_CHARS)
    opens_quote = np.asarray(
        pc.not_equal(pc.utf8_ltrim(trimmed, _OPENING_QUOTES), trimmed)
    )
    closes_quote = np.asarray(
        pc.not_equal(pc.utf8_rtrim(trimmed, _CLOSING_QUOTES), trimmed)
    )
    since_open, _ = cue_distances(
        opens_quote & ~(closes_quote & np.asarray(pc.equal(normalized, "")))
    )
    since_close, until_close = cue_distances(closes_quote, skip=1)
    is_quoted = (
        (since_open <= _QUOTE_WINDOW)
        & (since_open < since_close)
        & (until_close <= _QUOTE_WINDOW)
    )
    is_reported = (
        cue_distances(pc.is_in(normalized, pa.array(_REPORTED_SPEECH_WORDS)))[0]
        <= _CUE_WINDOW
    )
    is_addressed = (
        np.minimum(*cue_distances(pc.is_in(normalized, pa.array(_SECOND_PERSON_WORDS))))
        <= _CUE_WINDOW
    )
    mention_weight = np.where(is_quoted, _QUOTED, 1.0) * np.where(
        is_reported, _REPORTED, 1.0
    )
    return mention_weight * np.where(is_addressed & ~is_quoted, _ADDRESSED, 1.0)


def _learn_terms(sample_df: DataFrame) -> list[str]:
    """Learn words, then stems, so a stem's weight is fitted only on words too rare to list."""
    batch_counts_df = map_batches(
        sample_df, _document_counts, "word string, documents long, toxic long"
    )
    with working_tables(sample_df.sparkSession, "lexicon") as checkpoint:
        word_counts_df = checkpoint(
            batch_counts_df.groupBy("word").agg(*_sum_columns("documents", "toxic"))
        )
        return [*_learn_words(sample_df, word_counts_df), *_learn_stems(word_counts_df)]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _is_toxic_indicator() -> Column:
    return F.col("toxic") >= F.greatest(
        F.lit(_MIN_DOCUMENTS), _MIN_PRECISION * F.col("documents")
    )


def _learn_stems(word_counts_df: DataFrame) -> list[str]:
    """Find prefixes shared by significantly many distinct words in toxic documents.

    Words are weighted equally, so duplicate documents add no evidence. The test statistic is the
    exponent of the Chernoff bound. If one stem is a prefix of another, the higher-scoring one wins.
    """
    words_df = word_counts_df.withColumn("vote", F.col("toxic") / F.col("documents"))
    num_words, base_rate = words_df.agg(F.count("*"), F.avg("vote")).first()
    if not num_words or not 0 < base_rate < _MIN_PRECISION:
        return []
    prefix_lengths_df = words_df.withColumn(
        "letters", F.explode(F.lit(list(_STEM_LENGTHS)))
    )
    stem_stats_df = (
        prefix_lengths_df.filter(F.col("letters") <= F.length("word"))
        .groupBy(F.left("word", "letters").alias("stem"))
        .agg(F.count("*").alias("words"), *_sum_columns("vote", "documents", "toxic"))
    )
    toxic_rate = F.col("vote") / F.col("words")
    non_toxic_term = F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    statistic = F.round(
        F.col("words") * (toxic_rate * F.log(toxic_rate / base_rate) + non_toxic_term),
        6,
    )
    is_significant = (toxic_rate >= _MIN_PRECISION) & (
        statistic >= math.log(num_words / _STEM_SIGNIFICANCE_LEVEL)
    )
    candidates_df = stem_stats_df.filter(_is_toxic_indicator() & is_significant)
    ranked_df = candidates_df.orderBy(F.desc(statistic), F.desc("stem"))

    stems: list[str] = []
    for (stem,) in ranked_df.select("stem").take(_CANDIDATES):
        if not any(
            stem.startswith(selected) or selected.startswith(stem) for selected in stems
        ):
            stems.append(stem)
    return [stem + SUFFIX_WILDCARD for stem in stems]


def _learn_words(sample_df: DataFrame, word_counts_df: DataFrame) -> list[str]:
    """Greedily select words that indicate toxic documents, most frequent first.

    Every rare word in a heavily duplicated toxic document also looks toxic. A word is therefore
    selected only if it covers documents that earlier terms do not, or co-occurs with many
    different terms.
    """
    toxic_count = F.col("toxic")
    candidates_df = word_counts_df.filter(_is_toxic_indicator())
    ranked_df = candidates_df.orderBy(
        F.desc(toxic_count * toxic_count / F.col("documents")), "word"
    ).limit(_CANDIDATES)
    candidates = ranked_df.select("word", F.col("documents") - toxic_count).collect()

    find_occurrences = partial(
        _find_candidate_occurrences,
        pa.array([word for word, _ in candidates], pa.string()),
    )
    occurrences_df = map_batches(
        sample_df.filter(F.col("label") == 1),
        find_occurrences,
        "candidate int, doc_id long",
    )
    docs_by_candidate = defaultdict(
        list, occurrences_df.groupBy("candidate").agg(F.collect_set("doc_id")).collect()
    )

    terms: list[str] = []
    terms_by_doc: dict[int, tuple] = defaultdict(tuple)
    for candidate_id, (word, non_toxic_count) in enumerate(candidates):
        support = _support(
            [terms_by_doc[doc_id] for doc_id in docs_by_candidate[candidate_id]]
        )
        if support >= max(_MIN_DOCUMENTS, _MIN_PRECISION * (support + non_toxic_count)):
            terms.append(word)
            for doc_id in docs_by_candidate[candidate_id]:
                terms_by_doc[doc_id] = (*terms_by_doc[doc_id], candidate_id)[
                    :_MIN_EXPLAINING_TERMS
                ]
    return terms


def _support(doc_terms: list[tuple]) -> float:
    """Return a word's effective toxic document count, given each document's selected terms."""
    uncovered_count = sum(1 - len(terms) / _MIN_EXPLAINING_TERMS for terms in doc_terms)
    independent_count = doc_terms.count(()) + len(set(doc_terms) - {()})
    return (
        independent_count if independent_count >= _AMPLE_DOCUMENTS else uncovered_count
    )


def _document_counts(batch: pa.RecordBatch) -> Columns:
    words, normalized = _normalize_words(batch["text"])
    encoded = normalized.dictionary_encode()
    doc_indices, codes = arrays.distinct_pairs(
        words.owners, encoded.indices.to_numpy()[words.codes]
    )
    count_per_word = partial(np.bincount, minlength=len(encoded.dictionary))
    is_word = np.asarray(pc.not_equal(encoded.dictionary, ""))
    return {
        "word": encoded.dictionary.filter(is_word),
        "documents": count_per_word(codes)[is_word],
        "toxic": count_per_word(codes[batch["label"].to_numpy()[doc_indices] == 1])[
            is_word
        ],
    }


def _find_candidate_occurrences(candidates: pa.Array, batch: pa.RecordBatch) -> Columns:
    words, normalized = _normalize_words(batch["text"])
    candidate_ids = (
        pc.index_in(normalized, candidates).fill_null(-1).to_numpy()[words.codes]
    )
    doc_indices, candidate_ids = arrays.distinct_pairs(
        words.owners[candidate_ids >= 0], candidate_ids[candidate_ids >= 0]
    )
    is_top_k = (
        np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
        < _CANDIDATES_PER_DOCUMENT
    )
    return {
        "candidate": candidate_ids[is_top_k],
        "doc_id": batch["doc_id"].take(doc_indices[is_top_k]),
    }


def _extract_features(terms: tuple[str, ...], batch: pa.RecordBatch) -> Columns:
    doc_indices, features, values = _Matches.find(terms, batch["text"]).evidence()
    offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
    return {
        "doc_id": batch["doc_id"],
        "label": batch["label"],
        "features": pa.ListArray.from_arrays(offsets, features.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values),
    }


def _fit_weights(
    examples: pa.Table, default_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights by coordinate descent.

    Each weight is initialized at, and regularized towards, its default value scaled by its squared
    precision in the sample. An unseen misspelling therefore still counts, while one that is also
    a common word does not.
    """
    labels = examples["label"].to_numpy()
    doc_indices = np.repeat(
        np.arange(len(examples)), pc.list_value_length(examples["features"]).to_numpy()
    )
    features, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("features", "values")
    )
    order = np.argsort(features, kind="stable")
    doc_indices, features, values = doc_indices[order], features[order], values[order]
    feature_counts = np.bincount(features, minlength=len(default_weights))
    precision = (
        np.bincount(features, labels[doc_indices], len(default_weights)) + 1
    ) / (feature_counts + 1)

    columns = [
        (doc_indices[a:b], values[a:b], 0.0)
        for a, b in pairwise(arrays.sizes_to_bounds(feature_counts))
    ]
    columns.append((np.arange(len(examples)), np.ones(len(examples)), -np.inf))
    priors = np.append(default_weights * precision**2, _PRIOR_BIAS)
    weights = priors.copy()
    margins = _PRIOR_BIAS + np.bincount(
        doc_indices, priors[features] * values, len(examples)
    )
    for _ in range(_COORDINATE_DESCENT_PASSES):
        for i, (row_indices, column_values, lower_bound) in enumerate(columns):
            predicted = arrays.sigmoid(margins[row_indices])
            prior_gradient = (weights[i] - priors[i]) / _PRIOR_VARIANCE
            gradient = (
                column_values @ (predicted - labels[row_indices]) + prior_gradient
            )
            hessian = (
                column_values**2 @ (predicted * (1 - predicted)) + 1 / _PRIOR_VARIANCE
            )
            step = max(min(-gradient / hessian, 1.0), -1.0, lower_bound - weights[i])
            weights[i] += step
            margins[row_indices] += step * column_values
    return weights[:-1], float(weights[-1])

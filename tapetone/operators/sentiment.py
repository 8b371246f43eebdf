"""Rule-based headline sentiment scoring using a lexicon table.

Implements the core rules of Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for
Sentiment Analysis of Social Media Text" (ICWSM 2014). Headlines are exploded into words, the
words are joined to the lexicon, and their scores are summed per headline. Partial aggregation
runs before the shuffle, so only one row per headline is shuffled.
"""

from collections import namedtuple
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetone.functions.text import count_char, is_all_capitals, sentiment_label, words
from tapetone.session import broadcast_if_small

# Empirically derived VADER weights.
ALL_CAPS_BOOST = 0.733
BOOSTER_DECAY = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
CONTRAST_WORD = "but"
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION_STEP, MOST_EXCLAMATIONS = 0.292, 4
QUESTION_MARK_BOOSTS = (0.0, 0.0, 0.36, 0.54, 0.96)
NORMALISATION_ALPHA = 15.0

_ZERO_TOLERANCE = 1e-9

Word = namedtuple("Word", ["written", "token", "kind", "valence"])


def score_headlines(
    headlines: DataFrame, lexicon: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``score`` (-1 to 1) and ``label`` of each ``headline``. ``key`` must be unique.

    Each tone word (a lexicon entry of kind ``tone``) starts at its valence and is boosted if it
    is all caps in mixed-case text. Boosters and negators in the three preceding words are then
    applied, nearest first. "but" shifts weight to the words after it, and "!" and "?" amplify
    the total.
    """
    lexicon = broadcast_if_small(lexicon)
    text = F.col("headline")
    tokenized = headlines.select(
        *key,
        words(text).alias("words"),
        text.rlike(r"\p{Ll}").alias("mixed_case"),
        compute_punctuation_boost(text).alias("emphasis"),
    )
    tone_words = extract_tone_words_with_context(
        tokenized, lexicon, [-distance for distance in BOOSTER_DECAY]
    )

    has_caps_emphasis = F.col("mixed_case") & is_all_capitals(F.col("written"))
    tone_words = tone_words.withColumn(
        "value",
        apply_boost(
            F.col("valence"), F.when(has_caps_emphasis, ALL_CAPS_BOOST).otherwise(0.0)
        ),
    )
    value = F.col("value")
    for distance, decay in BOOSTER_DECAY.items():
        preceding = get_neighbour(-distance)
        tone_words = tone_words.withColumn(
            "value",
            F.when(
                preceding.kind == "booster",
                apply_boost(value, preceding.valence * decay),
            )
            .when(preceding.kind == "negator", value * NEGATION_FACTOR)
            .otherwise(value),
        )
    return aggregate_word_scores(tone_words, key)


def add_sentiment(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``sentiment_score`` and ``sentiment_label`` columns. Input rows must be distinct.

    All other columns serve as the grouping key, which avoids a second scan and a join back.
    """
    unscored = headlines.drop("sentiment_score", "sentiment_label")
    return score_headlines(unscored, lexicon, unscored.columns).withColumnsRenamed(
        {"score": "sentiment_score", "label": "sentiment_label"}
    )


def extract_tone_words_with_context(
    tokenized: DataFrame, lexicon: DataFrame, offsets: Sequence[int]
) -> DataFrame:
    """Explode the ``words`` array into one row per tone word, with its neighbours at ``offsets``.

    Each row has the original word (``written``), its lower-case ``token``, its ``valence`` and
    its ``contrast`` weight. The first word of a headline is kept even if it has no valence, so
    that no headline is dropped.
    """
    position = F.col("place")
    contrast_position = F.col("contrast_at")
    tokens = F.transform("words", lambda word: F.lower(word))
    may_have_contrast = F.lower(F.array_join("words", " ")).contains(CONTRAST_WORD)
    first_contrast = (
        F.when(may_have_contrast, F.array_position(tokens, CONTRAST_WORD)).otherwise(0)
        - 1
    )
    context_cols = {
        "token": F.lower("written"),
        "contrast": F.when(
            (contrast_position < 0) | (position == contrast_position), 1.0
        )
        .when(position < contrast_position, BEFORE_CONTRAST)
        .otherwise(AFTER_CONTRAST),
    }
    context_cols |= {
        _names(offset).written: F.get("words", position + offset) for offset in offsets
    }
    tone_words = (
        tokenized.withColumn("contrast_at", first_contrast)
        .select("*", F.posexplode_outer("words").alias("place", "written"))
        .withColumns(context_cols)
        .drop("words")
        .join(
            lexicon.filter(F.col("kind") == "tone").select("token", "valence"),
            "token",
            "left",
        )
        .filter(F.col("valence").isNotNull() | (F.coalesce(position, F.lit(0)) == 0))
    )
    for written, token, kind, valence in map(_names, offsets):
        lookup = lexicon.select("token", "kind", "valence").toDF(token, kind, valence)
        tone_words = tone_words.withColumn(token, F.lower(written)).join(
            lookup, token, "left"
        )
    return tone_words


def get_neighbour(offset: int) -> Word:
    """Return the columns of the word at ``offset`` from a tone word (negative means before it)."""
    return Word(*map(F.col, _names(offset)))


def aggregate_word_scores(tone_words: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum the word ``value``s per headline, normalise the total to a score and add its label."""
    totals = tone_words.groupBy(*key).agg(
        F.sum(F.col("value") * F.col("contrast")).alias("total"),
        F.max("emphasis").alias("emphasis"),
    )
    total = apply_boost(F.col("total"), F.col("emphasis"))
    normalised = F.round(total / F.sqrt(total * total + NORMALISATION_ALPHA), 4)
    score = F.when(F.abs("total") > _ZERO_TOLERANCE, normalised).otherwise(0.0)
    scores = totals.select(*key, score.alias("score"))
    return scores.withColumn("label", sentiment_label(F.col("score")))


def apply_boost(value: Column, boost: Column) -> Column:
    """Move ``value`` away from zero by ``boost``, or towards zero if ``boost`` is negative."""
    return value + F.when(value < 0, -boost).otherwise(boost)


def compute_punctuation_boost(text: Column) -> Column:
    """Compute the sentiment boost from the exclamation and question marks in ``text``."""
    exclamations = F.least(count_char(text, "!"), F.lit(MOST_EXCLAMATIONS))
    questions = F.least(count_char(text, "?"), F.lit(len(QUESTION_MARK_BOOSTS) - 1))
    return exclamations * EXCLAMATION_STEP + F.get(
        F.lit(list(QUESTION_MARK_BOOSTS)), questions
    )


def _names(offset: int) -> Word:
    side = "before" if offset < 0 else "after"
    return Word(*(f"{field}_{abs(offset)}_{side}" for field in Word._fields))

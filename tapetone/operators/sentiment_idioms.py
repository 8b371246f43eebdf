"""Headline sentiment with VADER's special cases: idioms, emoticons, emoji and special words.

Extends ``sentiment`` with the remaining published VADER rules. Two optional lookup tables
provide the additional data for these rules: extra lexicon entries and emoji descriptions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetone.functions.text import (
    replace_emoji_with_descriptions,
    is_all_capitals,
    literal_map,
    replace_emoji_with_names,
    words_and_emoticons,
)
from tapetone.operators.sentiment import (
    BOOSTER_DECAY,
    ALL_CAPS_BOOST,
    NEGATION_FACTOR,
    compute_punctuation_boost,
    get_neighbour,
    apply_boost,
    aggregate_word_scores,
    extract_tone_words_with_context,
)
from tapetone.session import (
    broadcast_if_small,
    add_column_with_pushdown_barrier,
    is_broadcastable,
)

# Phrases whose valence overrides that of a tone word inside or directly after them.
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.5,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}
# Two-word hedges, mapped to the adjustment added to the following tone word.
HEDGES = dict.fromkeys(["just enough", "kind of", "sort of"], -0.293)
# In phrases like "never so good", "never" is an intensifier rather than a negator.
NEVER_SO_FACTOR = 1.25

# Inclusive (start, end) offsets from a tone word to check for idioms; the first match is used.
_IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))
_CONTEXT_OFFSETS = (-3, -2, -1, 1, 2)


def score_with_idioms(
    headlines: DataFrame,
    lexicon: DataFrame,
    key: Sequence[str],
    extras: DataFrame | None = None,
    emoji: DataFrame | None = None,
) -> DataFrame:
    """Return the ``score`` and ``label`` of each ``headline`` using the full VADER rules.

    ``key`` must be unique. ``extras`` adds ``tone`` entries such as emoticons to the lexicon, and
    its ``idiom`` and two-word ``booster`` entries replace the built-in ones. ``emoji`` maps each
    emoji to the description substituted for it; if omitted, Unicode names are used instead.
    """
    idioms, hedges = IDIOMS, HEDGES
    if extras is not None:
        idioms, hedges = (
            _collect_as_dict(
                extras.filter(F.col("kind") == kind).select("token", "valence")
            )
            for kind in ("idiom", "booster")
        )
        tone_entries = extras.filter(F.col("kind") == "tone")
        lexicon = lexicon.join(tone_entries, "token", "left_anti").unionByName(
            tone_entries
        )
    text = F.col("headline")
    if emoji is None:
        normalised_text = replace_emoji_with_names(text)
    else:
        normalised_text = replace_emoji_with_descriptions(text, _collect_as_dict(emoji))
    tokenized = add_column_with_pushdown_barrier(
        headlines, "readable", normalised_text
    ).select(
        *key,
        words_and_emoticons(F.col("readable")).alias("words"),
        compute_punctuation_boost(F.col("readable")).alias("emphasis"),
    )
    tokenized = tokenized.withColumn("mixed_case", ~F.forall("words", is_all_capitals))
    tone_words = extract_tone_words_with_context(
        tokenized, broadcast_if_small(lexicon), _CONTEXT_OFFSETS
    )
    tone_words = add_column_with_pushdown_barrier(
        tone_words, "idiom", _lookup_idiom_valence(idioms)
    )

    value = F.col("value")
    rules = [
        _base_valence(),
        apply_boost(value, _all_caps_boost(F.col("written"))),
        *(_apply_modifier(value, distance) for distance in BOOSTER_DECAY),
        F.when(_can_modify(3), _apply_idioms_and_hedges(value, hedges)).otherwise(
            value
        ),
        F.when(_is_negated_by_least(), value * NEGATION_FACTOR).otherwise(value),
        F.when(
            F.col("valence").isNotNull() & (_phrase_between(0, 1) != "kind of"), value
        ),
    ]
    for rule in rules:
        tone_words = tone_words.withColumn("value", rule)
    return aggregate_word_scores(tone_words, key)


def _collect_as_dict(pairs: DataFrame) -> dict:
    if not is_broadcastable(pairs):
        raise ValueError(
            f"a table of {pairs.columns} must be small enough to broadcast"
        )
    return dict(pairs.collect())


def _base_valence() -> Column:
    """Return a word's valence, where "no" negates following tone words and then scores zero."""
    is_negated = (
        _is_token_in(-1, "no")
        | _is_token_in(-2, "no")
        | (_is_token_in(-3, "no") & _is_token_in(-1, "or", "nor"))
    )
    return (
        F.when(is_negated, F.col("valence") * NEGATION_FACTOR)
        .when(_is_token_in(0, "no") & _has_kind(1, "tone"), 0.0)
        .otherwise(F.col("valence"))
    )


def _apply_modifier(value: Column, distance: int) -> Column:
    """Apply any boost or negation from the word ``distance`` positions earlier to ``value``."""
    preceding = get_neighbour(-distance)
    boost = (preceding.valence + _all_caps_boost(preceding.written)) * BOOSTER_DECAY[
        distance
    ]
    boosted = apply_boost(
        value, F.when(_has_kind(-distance, "booster"), boost).otherwise(0.0)
    )

    def has_token_between(*tokens: str) -> Column:
        return reduce(
            or_, (_is_token_in(-i, *tokens) for i in range(1, distance)), F.lit(False)
        )

    is_negator = _has_kind(-distance, "negator") | preceding.token.contains("n't")
    is_intensifier = _is_token_in(-distance, "never") & has_token_between("so", "this")
    if distance == 3:
        is_intensifier |= _is_token_in(-1, "so", "this")
    factor = (
        F.when(is_intensifier, NEVER_SO_FACTOR)
        .when(_is_token_in(-distance, "without") & has_token_between("doubt"), 1.0)
        .when(is_negator, NEGATION_FACTOR)
        .otherwise(1.0)
    )
    return F.when(_can_modify(distance), boosted * factor).otherwise(value)


def _lookup_idiom_valence(idioms: Mapping[str, float]) -> Column:
    """Return the valence of the idiom containing or directly preceding a tone word, or null."""
    idiom_map = literal_map(idioms, "double")
    phrases = F.array(*(_phrase_between(start, end) for start, end in _IDIOM_SPANS))
    matches = F.array_compact(
        F.transform(phrases, lambda phrase: F.try_element_at(idiom_map, phrase))
    )
    return F.when(F.col("valence").isNotNull(), F.get(matches, 0))


def _apply_idioms_and_hedges(value: Column, hedges: Mapping[str, float]) -> Column:
    hedge_map = literal_map(hedges, "double")
    far_hedge, near_hedge = (
        F.zeroifnull(F.try_element_at(hedge_map, _phrase_between(i, i + 1)))
        for i in (-3, -2)
    )
    return F.coalesce("idiom", value) + far_hedge + near_hedge


def _is_negated_by_least() -> Column:
    """Check whether a preceding "least" negates the word; "at least" and "very least" do not."""
    return _is_token_in(-1, "least") & _can_modify(1) & ~_is_token_in(-2, "at", "very")


def _all_caps_boost(word: Column) -> Column:
    return F.when(
        F.col("mixed_case") & is_all_capitals(word), ALL_CAPS_BOOST
    ).otherwise(0.0)


def _can_modify(distance: int) -> Column:
    """Check that the word ``distance`` positions earlier exists and is not a tone word."""
    return _token_at(-distance).isNotNull() & ~_has_kind(-distance, "tone")


def _token_at(offset: int) -> Column:
    return get_neighbour(offset).token if offset else F.col("token")


def _phrase_between(start: int, end: int) -> Column:
    return F.concat_ws(" ", *(_token_at(offset) for offset in range(start, end + 1)))


def _is_token_in(offset: int, *tokens: str) -> Column:
    return _token_at(offset).isin(*tokens).eqNullSafe(True)


def _has_kind(offset: int, kind: str) -> Column:
    return get_neighbour(offset).kind.eqNullSafe(kind)

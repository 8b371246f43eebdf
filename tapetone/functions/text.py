"""Column expressions for tokenization, emoji handling and sentiment labels."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)

# Minimum absolute score for a positive or negative label.
LABEL_THRESHOLD = 0.05

# A run of non-whitespace that neither starts nor ends with punctuation. In Java both character
# classes are ASCII-only, so non-breaking spaces and curly quotes remain part of the token.
_WORD_PATTERN = r"(?!\p{Punct})\S+(?<!\p{Punct})"

# Punctuation around a word of three or more characters; shorter tokens may be emoticons.
_PUNCTUATED_WORD_PATTERN = r"(?<!\S)\p{Punct}*+(\S{3,})(?<!\p{Punct})\p{Punct}*"

# The Unicode blocks for symbols, dingbats and pictographs.
_EMOJI_PATTERN = r"[\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{1F300}-\x{1FAFF}]"


def words(text: Column) -> Column:
    """Split on ASCII whitespace and strip ASCII punctuation from both ends of each token."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def lowercase_words(text: Column) -> Column:
    """Tokenize text into lowercase words."""
    return words(F.lower(text))


def words_and_emoticons(text: Column) -> Column:
    """Like ``words``, but split on any Unicode whitespace and keep short tokens such as ":-)"."""
    normalized = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    return F.split(F.regexp_replace(normalized, _PUNCTUATED_WORD_PATTERN, "$1"), " ")


def replace_emoji_with_names(text: Column) -> Column:
    """Replace each emoji with its Unicode name, such as "grinning face"."""

    def get_emoji_name(token: Column) -> Column:
        unicode_name = F.reflect(
            F.lit("java.lang.Character"), F.lit("getName"), F.ascii(token)
        )
        return F.when(token.rlike(_EMOJI_PATTERN), F.lower(unicode_name))

    return _replace_emoji_matches(text, rf"{_EMOJI_PATTERN}\x{{FE0F}}?", get_emoji_name)


def replace_emoji_with_descriptions(
    text: Column, descriptions: Mapping[str, str]
) -> Column:
    """Replace each emoji in ``descriptions`` with its description, using the longest match.

    A key may span several code points, as with flags, keycaps and skin tone variants.
    """
    if not descriptions:
        return text
    longest_first = sorted(descriptions, key=len, reverse=True)
    pattern = "|".join(
        "".join(rf"\x{{{ord(c):X}}}" for c in emoji) for emoji in longest_first
    )
    lookup_map = literal_map(descriptions, "string")
    return _replace_emoji_matches(
        text, pattern, lambda token: F.try_element_at(lookup_map, token)
    )


def literal_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a map column from a small dictionary, using one literal for all of its entries."""
    return F.from_json(F.lit(json.dumps(dict(entries))), f"map<string, {value_type}>")


def _replace_emoji_matches(
    text: Column, pattern: str, describe: Callable[[Column], Column]
) -> Column:
    def replace_token(token: Column) -> Column:
        return F.coalesce(F.concat(F.lit(" "), describe(token), F.lit(" ")), token)

    tokens = F.regexp_extract_all(text, F.lit(f"(?s){pattern}|[A-Za-z ]+|."), 0)
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, text).otherwise(
        F.array_join(F.transform(tokens, replace_token), "")
    )


def is_all_capitals(word: Column) -> Column:
    """Return whether a word has at least one uppercase letter and no lowercase letters."""
    return (word == F.upper(word)) & (word != F.lower(word))


def count_char(text: Column, char: str) -> Column:
    """Count the occurrences of the ASCII character ``char``."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def sentiment_label(score: Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """Map a score to a sentiment label. Thresholds are inclusive; null or NaN returns null."""
    label = (
        F.when(score >= threshold, POSITIVE)
        .when(score <= -threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )
    return F.when(score.isNotNull() & ~F.isnan(score), label)

"""Compare headline sentiment scores with hand-computed valence sums from a test lexicon."""

import math
import random
from functools import partial

import pytest

from tapetone.operators.sentiment import score_headlines
from tapetone.operators.sentiment_idioms import score_with_idioms
from tapetone.plans.headlines import informal_headline_sentiment
from tapetone.schemas import EMOJI_DESCRIPTIONS, LEXICON
from tests.builders import make_df, lexicon, values

CORE_VALENCE_SUMS = {
    "": 0,
    " ?! ": 0,
    "holds annual meeting!!": 0,
    "posts strong quarter": 2,
    "(Naïve), well-run": -1.1 + 1.7,
    "“strong” sales strong": 0,
    "outlook very weak": -2.293,
    "barely strong": 2 - 0.293,
    "very much more strong": 2 + 0.293 * 0.9,
    "very much more than strong": 2,
    "very -- ... !? strong": 2.293 + 0.292,
    "demand not strong": -1.48,
    "not very strong": 2.293 * -0.74,
    "very not strong": -1.48 - 0.293 * 0.95,
    "very barely fair": 0.1 - 0.293 - 0.293 * 0.95,
    "never not strong": 2 * 0.74 * 0.74,
    "weak sales BUT margins strong but strong": -1 + 3 + 3,
    "posts STRONG quarter!!": 2.733 + 2 * 0.292,
    "POSTS STRONG QUARTER": 2,
    "weak!!!!!!": -2 - 4 * 0.292,
    "strong?": 2,
    "strong??": 2.36,
    "strong???": 2.54,
    "strong?????": 2.96,
    "strong and weak!!!": 0,
    "filler " * 20_000 + "weak": -2,
}

SPECIAL_VALENCES = {
    ":)": 2.0,
    "no": -1.2,
    "kind": 2.4,
    "bomb": -2.2,
    "death": -2.9,
    "grinning": 1.5,
}
FULL_VALENCE_SUMS = {
    "": 0,
    "shares rise :)": 2,
    "shares rise😀": 1.5,
    "sales strong": 2,
    "the answer is no": -1.2,
    "no strong sales": -1.48,
    "no growth or strong sales": -1.2 - 1.48,
    "sales didn't look strong": -1.48,
    "sales VERY strong": 2 + 0.293 + 0.733,
    "sales never so strong": 2 * 1.25 * 1.25,
    "never so strong": 2 * 1.25,
    "without doubt strong": 2,
    "the least strong quarter": -1.48,
    "at least strong": 2,
    "sales kind of strong": 2 - 0.293,
    "a kind board": 2.4,
    "this launch is the bomb": 3,
    "merger a kiss of death": -1.5,
    "weak sales but strong margins!": -1 + 3 + 0.292,
}


def scores(spark, scorer, headlines, valences=None):
    headlines_df = make_df(
        spark, "id long, headline string", list(enumerate(headlines))
    )
    scored_rows = values(
        scorer(headlines_df, lexicon(spark, valences), ["id"]), "id", "score"
    )
    return {
        text[-60:]: score
        for text, (_, score) in zip(headlines, scored_rows, strict=True)
    }


def normalize_valence_sums(valence_sums):
    return {
        text[-60:]: round(s / math.sqrt(s * s + 15), 4)
        for text, s in valence_sums.items()
    }


def test_core_rules(spark):
    assert scores(spark, score_headlines, CORE_VALENCE_SUMS) == pytest.approx(
        normalize_valence_sums(CORE_VALENCE_SUMS)
    )


def test_idioms_emoticons_emoji_and_special_words(spark):
    actual = scores(spark, score_with_idioms, FULL_VALENCE_SUMS, SPECIAL_VALENCES)
    assert actual == pytest.approx(normalize_valence_sums(FULL_VALENCE_SUMS))


def test_full_rules_match_core_rules_without_special_cases(spark):
    rng = random.Random(3)
    plain_words = [
        "strong",
        "WEAK",
        "fair!",
        "very",
        "barely",
        "not",
        "but",
        "sales",
        "again??",
    ]
    headlines = {
        " ".join(["today", *rng.choices(plain_words, k=n % 8)]) for n in range(500)
    }
    assert scores(spark, score_with_idioms, headlines) == scores(
        spark, score_headlines, headlines
    )


def test_emoji_idioms_and_boosters_are_read_from_lookup_tables(spark):
    emoji_descriptions = {"❤️": "strong", "❤": "fair", "‼️": "very", "🇫🇷": "weak"}
    emoji_descriptions |= {"👍": "fair", "👍🏽": "strong"}
    extra_entries = [
        (":(", "tone", -1.9),
        ("fair wind", "idiom", 2.5),
        ("a bit", "booster", -0.5),
    ]
    lookup_dfs = make_df(spark, LEXICON, extra_entries), make_df(
        spark, EMOJI_DESCRIPTIONS, [*emoji_descriptions.items()]
    )
    valence_sums = {
        "not so ❤️ weak": -1.48 + 1.48,
        "sales❤": 0.1,
        "‼️strong": 2.293,
        "🇫🇷🇫🇷\n👍🏽👍": -2 - 2 + 2 + 0.1,
        "undescribed 😀": 0,
        "sales :(": -1.9,
        "sales get a fair wind": 2.5,
        "sales a bit strong": 1.5,
    }
    scorer = partial(score_with_idioms, extras=lookup_dfs[0], emoji=lookup_dfs[1])
    assert scores(spark, scorer, valence_sums) == pytest.approx(
        normalize_valence_sums(valence_sums)
    )


def test_every_informal_headline_is_scored(spark, data_dir):
    scored_rows = informal_headline_sentiment(spark, data_dir).collect()
    assert (
        len(scored_rows)
        == spark.read.parquet(f"{data_dir}/informal_headlines.parquet").count()
    )
    assert {row.label for row in scored_rows} == {"positive", "neutral", "negative"}

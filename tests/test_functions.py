"""Tests for timestamp, numeric and text column expressions."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tapetone.functions import numbers, text, times
from tests.awkward import INVALID_TIMESTAMPS
from tests.builders import NAN, make_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, inputs):
        df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_clock_time_round_trips_even_in_dst_gap(apply):
    inputs = ["2025-03-09 02:30:00", "2024-02-29 23:59:59"]
    assert apply(times.clock_time, "string", inputs) == [
        datetime.fromisoformat(t) for t in inputs
    ]
    assert (
        apply(lambda t: times.format_timestamp(times.clock_time(t)), "string", inputs)
        == inputs
    )


def test_publication_time_is_normalized_to_utc(apply):
    expected = {
        "2025-01-05T23:30:00-05:00": datetime(2025, 1, 6, 4, 30),
        "2025-01-06T00:10:00.25+05:30": datetime(2025, 1, 5, 18, 40, 0, 250000),
        "2025-01-06T12:00:00-00:30": datetime(2025, 1, 6, 12, 30),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1),
    }
    assert apply(times.publication_time, "string", expected) == list(expected.values())


def test_invalid_timestamps_parse_to_null(apply):
    clock_inputs = [
        None,
        "2025-03-03T09:30:00",
        *(template.format(" ") for template in INVALID_TIMESTAMPS),
    ]
    invalid_offsets = [
        f"2025-03-03T09:30:00{offset}"
        for offset in ("z", "+0500", "+24:00", "+05:60", " UTC")
    ]
    publication_inputs = [
        None,
        "2025-03-03 09:30:00",
        *invalid_offsets,
        *(template.format("T") for template in INVALID_TIMESTAMPS),
    ]
    assert set(apply(times.clock_time, "string", clock_inputs)) == {None}
    assert set(apply(times.publication_time, "string", publication_inputs)) == {None}


def test_truncates_fractional_seconds_before_unix_epoch(apply):
    timestamp = datetime(1969, 12, 31, 19, 0, 1, 900000)
    assert apply(times.whole_second, "timestamp_ntz", [timestamp]) == [
        timestamp.replace(microsecond=0)
    ]


def test_exchange_time_observes_daylight_saving(apply):
    utc = [datetime(2025, 3, 9, 6, 59), datetime(2025, 3, 9, 7, 0)]
    local = [datetime(2025, 3, 9, 1, 59), datetime(2025, 3, 9, 3, 0)]
    assert apply(times.exchange_time, "timestamp_ntz", utc) == local


def test_volume_truncates_toward_zero_and_is_null_on_overflow(apply):
    volumes = [7.9, -1.9, -(2.0**63), 2.0**63, NAN, None]
    assert apply(numbers.whole_volume, "double", volumes) == [
        7,
        -1,
        -(2**63),
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("volumes", "total"), [([None], 0), ([5, None, -1], 4), ([2**62, 2**62], None)]
)
def test_total_volume(apply, volumes, total):
    assert apply(numbers.total_volume, "long", volumes) == [total]


@pytest.mark.parametrize("places", [1, 2, 3])
def test_fixed_point_rounds_by_exact_binary_value(apply, places):
    rng = random.Random(places)
    near_ties = [rng.randint(-(10**7), 10**7) / 2000 for _ in range(2000)]
    inputs = [
        0.125,
        0.375,
        2.675,
        0.05,
        0.005,
        0.0005,
        -0.0005,
        -1e-9,
        0.0,
        1234.5,
        *near_ties,
    ]
    formatted = apply(
        lambda value: numbers.format_fixed_point(value, places),
        "double",
        [*inputs, None],
    )
    assert formatted == [*(f"{value:.{places}f}" for value in inputs), None]


def test_label_thresholds_are_inclusive(apply):
    labels = apply(
        text.sentiment_label, "double", [0.05, 0.0499, -0.0499, -0.05, NAN, None]
    )
    assert labels == ["positive", "neutral", "neutral", "negative", None, None]


def test_tokenization_splits_and_strips_only_ascii_characters(apply):
    tokens = apply(text.words, "string", ["($abc) ABC's -- a\tb.c.\r\n“x” y z", " ?! "])
    assert tokens == [["abc", "ABC's", "a", "b.c", "“x”", "y z"], []]


def test_short_tokens_keep_punctuation_as_possible_emoticons(apply):
    tokens = apply(
        text.words_and_emoticons, "string", [" (good)! :-) ok, <3 well-run..."]
    )
    assert tokens == [["good", ":-)", "ok,", "<3", "well-run"]]

"""Tests for parsing landed files and response bodies. All malformed inputs are synthetic."""

import json
import math
from datetime import datetime

import pytest

from tapetone.jobs.ingest import ingest_prices
from tapetone.operators.responses import flatten_articles, parse_responses
from tapetone.schemas import NEWS_RESPONSES, PRICE_BARS
from tapetone.sources.landed import Feed
from tests.builders import make_df, values, watchlists

TIMES = "2025-01-06 14:31:00.000001,0,2025-03-09T02:30:00"


def parse_response_bodies(spark, bodies):
    rows = [
        (id, "AAA", 200, body, "2025-01-06 12:00:00") for id, body in enumerate(bodies)
    ]
    return parse_responses(make_df(spark, NEWS_RESPONSES, rows))


def test_body_must_be_single_well_formed_json_object(spark):
    valid = [
        "{}",
        ' \n{"articles": null}\n',
        '{"articles":[],"error":"x","ended":false}',
    ]
    non_objects = [None, "", "null", "[]", "[{}]", '"text"', "7", "<html>"]
    nonstandard_json = [
        "{'articles':[]}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":"two\nlines"}',
    ]
    truncated_or_trailing = [
        '{"articles":[{"title":"x"}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{}}",
    ]
    invalid = non_objects + nonstandard_json + truncated_or_trailing
    reasons = values(
        parse_response_bodies(spark, valid + invalid), "response_id", "reason"
    )
    assert [reason for _, reason in reasons] == [None] * len(valid) + [
        "bad_body"
    ] * len(invalid)


def test_articles_without_title_count_as_received_but_not_titled(spark):
    articles = [
        {"title": ""},
        {"title": None},
        {},
        None,
        {"title": " ", "source": None},
    ]
    parsed_df = parse_response_bodies(spark, [json.dumps({"articles": articles})])
    assert values(parsed_df, "received", "titled") == [(5, 1)]
    flattened_rows = values(flatten_articles(parsed_df), "article_no", "title")
    assert flattened_rows == [(0, ""), (1, None), (2, None), (3, None), (4, " ")]


def test_field_type_mismatch_does_not_drop_other_articles(spark):
    articles = [
        {"source": "wire", "title": "a"},
        {"source": [{}], "title": "b"},
        {"title": "c"},
    ]
    parsed_df = parse_response_bodies(
        spark, [json.dumps({"articles": articles}), '{"articles": "none"}']
    )
    assert values(parsed_df, "reason", "received") == [(None, 0), (None, 3)]
    assert values(flatten_articles(parsed_df), "title", "source") == [
        (t, None) for t in "abc"
    ]


def test_malformed_csv_lines_are_quarantined_idempotently(spark, store, tmp_path):
    valid_lines = [
        f'1," a,""b ",{TIMES},NaN,,28.799999237060547,1.0E-7,5.5',
        f'2,"",{TIMES},1,1,1,1,',
        f"3, c ,{TIMES},nan,1,1,1,1",
    ]
    malformed_lines = [
        f"4,AAA,{TIMES},1,1,1,1,n/a",
        f"4,AAA,{TIMES},1,1,1,1,n/a",
        f'5,"AAA,{TIMES},1,1,1,1,1',
        f"6,AAA,{TIMES},1,1",
        f"7,AAA,{TIMES},1,1,1,1,1,1",
        f",AAA,{TIMES},1,1,1,1,1",
    ]
    (tmp_path / "bars.csv").write_text(
        "\n".join([",".join(PRICE_BARS.names), *malformed_lines, *valid_lines])
    )
    feed = Feed.of_bars(spark, str(tmp_path / "bars.csv"), "csv")
    quarantine = store.quarantine("prices")

    feed.read(quarantine)
    bars_df = feed.read(quarantine)

    assert values(bars_df, "poll_id", "ticker") == [(1, ' a,"b '), (2, ""), (3, " c ")]
    first_bar = bars_df.orderBy("poll_id").first()
    assert math.isnan(first_bar.open) and first_bar[6:] == (
        None,
        28.799999237060547,
        1e-7,
        5.5,
    )
    assert first_bar.polled_at == datetime(2025, 1, 6, 14, 31, 0, 1)
    assert first_bar.bar_ts == datetime(2025, 3, 9, 2, 30)
    assert values(quarantine.read(), "raw") == sorted(malformed_lines)
    assert all(file.endswith("bars.csv") for file in values(quarantine.read(), "file"))


def test_malformed_last_bar_does_not_fall_back_to_earlier_bar(spark, store, tmp_path):
    volumes = [
        (1, 0, 5),
        (1, 1, "n/a"),
        (2, 0, "n/a"),
        (2, 1, 6),
        (3, 0, "n/a"),
        (3, 0, 7),
    ]
    lines = [
        f"{poll_id},AAA,2025-01-06 14:40:00,{bar_no},2025-01-06 09:3{bar_no}:00,1,1,1,1,{volume}"
        for poll_id, bar_no, volume in volumes
    ]
    (tmp_path / "bars.csv").write_text("\n".join(lines))
    feed = Feed.of_bars(spark, str(tmp_path / "bars.csv"), "csv")
    ingested_df = ingest_prices(feed, watchlists(spark, "AAA"), store)
    assert values(ingested_df, "poll_id", "volume") == [(2, 6), (3, 7)]


def test_truncated_json_line_is_quarantined_without_partial_row(spark, store, tmp_path):
    rows = [
        (id, "AAA", 500, body, "t")
        for id, body in enumerate([None, "", '{"a":\n"é\\n"}'])
    ]
    lines = [
        json.dumps(dict(zip(NEWS_RESPONSES.names, row, strict=True))) for row in rows
    ]
    truncated_line = lines[2][:-1]
    (tmp_path / "responses.json").write_text("\n".join([truncated_line, *lines]))
    quarantine = store.quarantine("news")

    responses_df = Feed.of_responses(
        spark, str(tmp_path / "responses.json"), "json"
    ).read(quarantine)

    assert values(responses_df, *NEWS_RESPONSES.names) == rows
    assert values(quarantine.read(), "reason", "raw") == [("bad_line", truncated_line)]


def test_rejects_unsupported_file_format(spark):
    with pytest.raises(ValueError, match="file format"):
        Feed.of_bars(spark, "anywhere", "xml")

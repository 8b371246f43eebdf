"""Generate a full set of edge-case input tables with ties, duplicates, gaps and invalid values.

All data is synthetic, including the malformed text. The data is skewed, with over a third of the
rows on one ticker, and the date range spans the start of US daylight saving time.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tapetone import schemas
from tests.builders import NAN, LEXICON_ENTRIES, write_landing_file

TICKERS = ["HOT"] * 4 + ["hot", " HOT", "BB.B", "ÉCO", '𝔸"Z']
DAYS = [date(2025, 2, 20) + timedelta(days=n) for n in range(45)]
TIMES_OF_DAY = ["00:00:00", "02:30:00", "09:30:00", "09:30:01", "15:55:00", "23:59:59"]
TIMESTAMP_SUFFIXES = [
    "Z",
    "Z",
    "",
    "+00:00",
    "-05:00",
    "+09:30",
    "-00:30",
    ".5Z",
    ".999999",
    ".001-04:00",
]
INVALID_TIMESTAMPS = [
    "",
    "NaT",
    "2025-03-03",
    "2025-02-30{}09:30:00",
    "2025-03-03{}24:00:00",
    "2025-03-03{}09:30:60",
    "2025-3-3{}09:30:00",
    " 2025-03-03{}09:30:00",
    "2025-03-03{}09:30:00\n",
    "2025-03-03{}09:30:00.1234567",
    "0000-00-00{}00:00:00",
]
TEXT_FRAGMENTS = [
    *LEXICON_ENTRIES,
    *[
        "STRONG",
        "Weak!",
        "NAÏVE",
        "(very)",
        "“weak”",
        "but",
        "BUT,",
        "--",
        "??",
        "!!",
        "📉",
    ],
    *["($hot)", "HOT's", "bb.b.", "éco", "sales", "strong sales"],
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html></html>",
    '{"articles":[{"title":"cut',
    "{} more",
    "{}{}",
]
MODEL_INPUTS = {
    "ma_14": 10.5,
    "ticker_HOT": 0.5,
    "avg_sentiment": 0.0,
    "retired": 0.0,
    "num_articles": 2.0,
    "day_volume": 150.0,
    "ticker_GONE": 0.5,
}


def write_edge_case_tables(output_dir: Path, seed: int = 1, scale: int = 1) -> str:
    """Write all nine input tables. At scale 0, only the lexicon and model tables have rows."""
    dice = random.Random(seed)
    watchlist_settings = ["HOT,hot,,HOT", "", ",BB.B, HOT,", "ÉCO,ABSENT,HOT"]

    def generate_rows(row_factory, count):
        return [row_factory(dice, id) for id in _ids(dice, count * scale)]

    tables = {
        "watchlists": (schemas.WATCHLISTS, list(enumerate(watchlist_settings * scale))),
        "stock_prices": (schemas.STOCK_PRICES, generate_rows(_random_price_row, 1500)),
        "news_sentiment": (
            schemas.NEWS_SENTIMENT,
            generate_rows(_random_news_row, 700),
        ),
        "price_bars": (
            schemas.PRICE_BARS,
            _add_duplicates(dice, _random_poll_bars(dice, 90 * scale)),
        ),
        "news_responses": (
            schemas.NEWS_RESPONSES,
            _add_duplicates(dice, generate_rows(_random_response_row, 80)),
        ),
        "news_articles": (
            schemas.NEWS_ARTICLES,
            generate_rows(_random_article_row, 120),
        ),
        "lexicon": (
            schemas.LEXICON,
            [(token, *entry) for token, entry in LEXICON_ENTRIES.items()],
        ),
        "model_columns": (
            schemas.MODEL_COLUMNS,
            [(name, i // 2) for i, name in enumerate(MODEL_INPUTS)],
        ),
        "forest_trees": (
            schemas.FOREST_TREES,
            [random_tree(dice, i) for i in range(7)],
        ),
    }
    for name, (schema, rows) in tables.items():
        for part in range(2):
            write_landing_file(output_dir / f"{name}.parquet", schema, rows[part::2])
    return str(output_dir)


def random_tree(dice: random.Random, tree_id: int) -> tuple:
    """Generate an unbalanced tree, possibly a single leaf, with thresholds that some inputs equal."""
    nodes, pending_nodes = [], 1
    while pending_nodes:
        if len(nodes) < 12 and dice.random() < 0.7:
            feature = dice.choice(list(MODEL_INPUTS))
            left_child = len(nodes) + pending_nodes
            nodes.append(
                (
                    left_child,
                    left_child + 1,
                    feature,
                    MODEL_INPUTS[feature],
                    dice.random(),
                )
            )
            pending_nodes += 1
        else:
            nodes.append((-1, -1, "", 0.0, dice.random()))
            pending_nodes -= 1
    return tree_id, *map(list, zip(*nodes, strict=True))


def random_text(dice: random.Random) -> str:
    separator = dice.choice([" ", " ", "  ", "\t", " \r\n", "\x0b"])
    return separator.join(
        dice.choices(TEXT_FRAGMENTS, k=dice.choice([0, 1, 1, 3, 6, 12]))
    )


def _ids(dice, count):
    return dice.sample(
        [dice.choice([1, -1, 2**40]) * n for n in range(1, count + 1)], count
    )


def _add_duplicates(dice, rows):
    return rows + dice.sample(rows, len(rows) // 5)


def _random_timestamp(dice, days=DAYS):
    if dice.random() < 0.05:
        return dice.choice(INVALID_TIMESTAMPS).format(" ")
    return f"{dice.choice(days)} {dice.choice(TIMES_OF_DAY)}"


def _random_published_at(dice):
    if dice.random() < 0.15:
        return dice.choice(
            [None, "1970-01-01T00:00:00Z", dice.choice(INVALID_TIMESTAMPS).format("T")]
        )
    return f"{dice.choice(DAYS)}T{dice.choice([*TIMES_OF_DAY, '14:30:00'])}{dice.choice(TIMESTAMP_SUFFIXES)}"


def _random_ohlc(dice):
    invalid_prices = [None, NAN, 0.0, -1.0]
    return [
        (
            dice.choice(invalid_prices)
            if dice.random() < 0.06
            else dice.randint(36, 48) / 4
        )
        for _ in "ohlc"
    ]


def _random_price_row(dice, id):
    timestamp = _random_timestamp(
        dice, [day for day in DAYS[2:-3] if day.weekday() != 5]
    )
    ticker = "RARE" if id % 200 == 0 else dice.choice(TICKERS)
    return (
        id,
        ticker,
        timestamp,
        *_random_ohlc(dice),
        dice.choice([None, -1, 0, 50, 100]),
    )


def _random_news_row(dice, id):
    duplicate_fields = ("strong", None, "2025-03-20T14:30:00Z")
    source = dice.choice([None, "", "Wire", "(unknown)"])
    random_fields = (random_text(dice), source, _random_published_at(dice))
    return (
        id,
        dice.choice([*TICKERS, "NEWS-ONLY"]),
        *(duplicate_fields if dice.random() < 0.2 else random_fields),
        dice.choice([None, NAN, 0.0, 0.0625, -0.03125, 0.5, -0.5, 0.75]),
        dice.choice([None, "Positive", "positive", "positive", "neutral", "negative"]),
        dice.choice([None, _random_timestamp(dice), _random_timestamp(dice)]),
    )


def _random_poll_bars(dice, count):
    volumes = [None, NAN, 2.0**63, -(2.0**64), -1.9, 0.0, 7.9, 100.0, 100.0, 2.0**40]
    bars = []
    for poll_id in _ids(dice, count):
        ticker = dice.choice([*TICKERS, "UNWATCHED"])
        day = dice.choice([DAYS[17], *DAYS[-5:]])
        polled_at = datetime(2025, 4, 6, dice.randint(1, 3))
        for bar_no in range(dice.randint(1, 5)):
            bar_start = datetime.fromisoformat(f"{day} {dice.choice(TIMES_OF_DAY)}")
            ohlcv = *_random_ohlc(dice), dice.choice(volumes)
            bars.append((poll_id, ticker, polled_at, bar_no, bar_start, *ohlcv))
    return bars


def _random_response_row(dice, id):
    def generate_article():
        source = dice.choice([None, {}, {"name": None}, {"id": 1, "name": "Wire"}])
        title = random_text(dice)
        published_at = _random_published_at(dice)
        article = {"title": title, "source": source, "publishedAt": published_at}
        duplicate = {"title": "strong", "publishedAt": "2025-03-20T14:30:00Z"}
        return dice.choice(
            [article, article, article, duplicate, {"title": " "}, {"title": None}, {}]
        )

    page = {
        "articles": [generate_article() for _ in range(dice.choice([0, 2, 5, 10, 11]))],
        "more": [1],
    }
    payload = dice.choice([page] * 8 + [{}, {"articles": None}])
    body = json.dumps(payload, indent=dice.choice([None, 1]))
    if dice.random() < 0.15:
        body = dice.choice(MALFORMED_BODIES)
    status = dice.choice([200] * 10 + [None, 399, 400, 429])
    return (
        id,
        dice.choice([*TICKERS, "UNWATCHED"]),
        status,
        body,
        _random_timestamp(dice, DAYS[17:19]),
    )


def _random_article_row(dice, id):
    source = dice.choice(
        [None, {"id": None, "name": None}, {"id": "w", "name": "Wire"}]
    )
    texts = [
        dice.choice([None, random_text(dice), random_text(dice)]) for _ in range(3)
    ]
    return (
        id,
        source,
        *texts,
        dice.choice(["en"] * 5 + ["EN", "de", None]),
        _random_published_at(dice),
    )

"""Tests for selecting each day's first and last bar across the full range of ids."""

from itertools import permutations

from pyspark.sql import functions as F

from tapetone.operators import daily
from tapetone.schemas import STOCK_PRICES
from tests.builders import make_df, values


def make_bar(bar_id, ticker, time, price):
    return bar_id, ticker, f"2025-01-06 {time}", price, price, price, price, 1


def get_daily_open_close(spark, bars):
    daily_df = daily.compute_daily_prices(make_df(spark, STOCK_PRICES, bars))
    return values(daily_df, "ticker", "day_open", "day_close")


def test_small_ids_do_not_use_decimal_sort_key(spark, monkeypatch):
    def failing_sort_key(_, bar_id):
        return F.when(bar_id.isNotNull(), F.raise_error("a decimal")).cast(
            "decimal(38, 0)"
        )

    monkeypatch.setattr(daily, "order_in_day", failing_sort_key)
    bars = [make_bar(9, "A", "09:30:00", 1.0), make_bar(2, "A", "16:00:00", 3.0)]
    assert get_daily_open_close(spark, [*bars, make_bar(1, "A", "16:00:00", 2.0)]) == [
        ("A", 1.0, 3.0)
    ]


def test_orders_bars_by_time_then_id_across_full_id_range(spark):
    ids = [-(2**63), -2, -1, 0, 1, 2**46 - 2, 2**46 - 1, 2**46, 2**63 - 2, 2**63 - 1]
    sort_keys = [
        (time, bar_id)
        for time in ("00:00:00", "23:59:58", "23:59:59")
        for bar_id in ids
    ]
    bars, expected = [], []
    for index, pair in enumerate(permutations(sort_keys, 2)):
        ticker = f"T{index:03}"
        bars += [
            make_bar(bar_id, ticker, time, price)
            for (time, bar_id), price in zip(pair, (1.0, 2.0))
        ]
        bars += [
            make_bar(-5, ticker, "00:00:00", None),
            make_bar(5, ticker, "23:59:59", None),
        ]
        expected.append((ticker, 1.0, 2.0) if pair[0] < pair[1] else (ticker, 2.0, 1.0))
    assert get_daily_open_close(spark, bars) == expected

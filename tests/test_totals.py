"""Tests that daily totals are exact for any ids and volumes, even though bars are aggregated as longs."""

import re

import pyarrow.parquet as pq
import pytest

from tapetone.operators.totals import compute_day_totals
from tapetone.schemas import NEWS_SENTIMENT, STOCK_PRICES
from tapetone.sources.tables import read_table
from tests.builders import make_df, write_landing_file, make_price, values

MAX_LONG = 2**63 - 1
TIMES = ["23:59:59", "00:00:01", "00:00:01", "23:59:59", "12:00:00"]
VOLUMES = [MAX_LONG, MAX_LONG, -MAX_LONG - 1, None, MAX_LONG - 12_345_678_901]


def totals_of(spark, ids):
    bars = [
        (bar_id, "AAA", f"2025-01-06 {time}", *[float(index)] * 4, volume)
        for index, (bar_id, time, volume) in enumerate(
            zip(ids, TIMES, VOLUMES, strict=True)
        )
    ]
    return compute_day_totals(
        make_df(spark, STOCK_PRICES, bars), make_df(spark, NEWS_SENTIMENT, [])
    )


@pytest.mark.parametrize(
    "ids",
    [
        [-5, -1, 0, 7, 2**46 - 6],
        [-5, -1, 0, 7, 2**46 - 5],
        range(MAX_LONG - 4, MAX_LONG + 1),
        range(-MAX_LONG - 1, -MAX_LONG + 4),
        [-MAX_LONG - 1, -1, 0, 1, MAX_LONG],
    ],
)
def test_sort_keys_and_volumes_are_exact(spark, ids):
    (totals,) = totals_of(spark, ids).collect()
    assert (totals.open, totals.open_order) == (1, 2**64 + ids[1])
    assert (totals.close, totals.close_order) == (3, 86_399 * 2**64 + ids[3])
    assert (totals.volume, totals.bars) == (sum(filter(None, VOLUMES)), 5)


@pytest.mark.parametrize(
    ("ids", "ends"), [([None, None, 4, 4, 4], (2.0, 3.0)), ([None] * 5, (None, None))]
)
def test_bar_with_null_id_is_counted_but_excluded_from_open_and_close(spark, ids, ends):
    assert values(totals_of(spark, ids), "open", "close", "bars") == [(*ends, 5)]


def test_bounds_for_typical_ids_are_read_from_parquet_footer(spark, tmp_path):
    write_landing_file(
        tmp_path,
        STOCK_PRICES,
        [make_price(n, "2025-01-06 10:00:00") for n in (0, 2**46 - 1)],
    )
    (file,) = tmp_path.glob("*.parquet")
    # Zero out the row data so that only the Parquet footer is readable.
    content = file.read_bytes()
    footer_size = pq.read_metadata(file).serialized_size + 8
    file.write_bytes(content[-footer_size:].rjust(len(content), b"\0"))
    prices_df = read_table(spark, str(tmp_path), STOCK_PRICES)

    assert (
        "open_order"
        in compute_day_totals(prices_df, make_df(spark, NEWS_SENTIMENT, [])).columns
    )


def test_partial_aggregation_avoids_decimals(spark):
    plan = totals_of(spark, range(5))._jdf.queryExecution().executedPlan().toString()
    # Spark marks long columns with an L suffix in the query plan.
    assert re.findall(r"partial_m..\(\w+_order#\d+(L?)\)", plan) == ["L", "L"]
    assert not re.search(r"partial_sum\(.*decimal", plan)

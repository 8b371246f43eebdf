"""Compare each named query that has a deterministic result with its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from tapetone.plans import discover_queries, sql
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()

# Explicit entries cover queries whose SQL statement has a different name.
QUERY_TO_STATEMENT = {
    "approx_unknown_words": "unknown_words",
    "stream_daily_sentiment": "daily_sentiment",
    "stream_distinct_articles": "distinct_articles",
    "stream_features": "feature_table",
    "stream_news": "loaded_news",
    "stream_predictions": "predict_next_day",
    "stream_prices": "loaded_prices",
    "stream_recent_headlines": "recent_headlines",
} | {name: name for name in QUERIES if files(sql).joinpath(f"{name}.sql").is_file()}

# Columns excluded from the comparison because the SQL statement does not specify their values.
NONDETERMINISTIC_COLUMNS = {
    "loaded_news": ["id"],
    "loaded_prices": ["id"],
    "searched_news": ["id", "fetched_at"],
    "unseen_articles": ["id"],
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since one small query leaves most cores idle."""

    def run_query(name, input_dir):
        return QUERIES[name](spark, input_dir).toArrow()

    selected_cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["tables"]),
        )
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERY_TO_STATEMENT))
@pytest.mark.parametrize("tables", ["awkward_dir", "data_dir"])
def test_query_matches_its_sql(request, results, tables, name):
    input_dir = request.getfixturevalue(tables)
    result = results[name, input_dir].result()
    ignored_columns = NONDETERMINISTIC_COLUMNS.get(QUERY_TO_STATEMENT[name], [])

    assert result.num_rows > 0
    if ignored_columns:
        assert len(result["id"].drop_null().unique()) == result.num_rows
    expected = run_sql(sql.load_statement(QUERY_TO_STATEMENT[name]), input_dir)
    assert_same_rows(result.drop_columns(ignored_columns), expected)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())

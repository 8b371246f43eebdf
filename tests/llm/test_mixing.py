from collections import Counter, defaultdict

import pytest

from tapetone.llm import queries
from tapetone.llm.mixing import cyclic_weights, mix_documents, plan_mix
from tests.llm.corpora import (
    make_documents_df,
    edge_case_texts,
    random_prose,
    table,
    sort_rows,
    split_words,
)

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"


def test_plan_redistributes_excess_and_meets_budgets_exactly(spark, settings):
    # In code point order, sources "B", "a", "é" and null get weights 3, 1, 2 and 3.
    # They share a total budget of 1.5 * 5,000.
    rows = [(i, "B", 10) for i in range(20)] + [(i, "a", 10) for i in range(100, 400)]
    rows += [(i, "é", 10) for i in range(400, 579)]
    rows += [(None, None, 5), (None, None, 5), (7000, "a", 0), (7001, "a", None)]
    docs_df = table(spark, DOC_SIZE_SCHEMA, rows)
    weights_df = cyclic_weights(docs_df, (3, 1, 2))
    assert dict(weights_df.collect()) == {"B": 3, "a": 1, "é": 2, None: 3}
    plan = plan_mix(docs_df, weights_df, total_share=1.5).collect()

    expected = {"B": 400, "a": 3500, "é": 3580, None: 20}
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert {
        s: sum(row.taken for row in plan if row.source == s) for s in expected
    } == expected
    assert len(plan) == len(rows)
    assert all(row.taken <= 2 * (row.size or 0) and row.key == "clash" for row in plan)

    settings({"spark.sql.shuffle.partitions": "7"})
    repartitioned_plan = plan_mix(
        docs_df.repartition(5), weights_df, total_share=1.5
    ).collect()
    assert sort_rows(repartitioned_plan) == sort_rows(plan)


def test_mixed_word_counts_match_source_budgets(spark):
    texts = [
        (i, f" {random_prose(i, 50)}\n".replace(" ", " \t"), "web") for i in range(20)
    ]
    texts += [(50, "not wanted", "other"), *edge_case_texts()]
    total_words = sum(len(split_words(text)) for _, text, *_ in texts)
    weights_df = table(
        spark, "source string, weight double", [("web", 1.0), (None, 22.0)]
    )
    mixed_rows = mix_documents(
        make_documents_df(spark, texts), weights_df, total_share=1.2
    ).collect()

    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {
        "web": round(1.2 * total_words / 23),
        None: round(1.2 * total_words * 22 / 23),
    }
    original_texts = {text for _, text, *_ in texts if text}
    truncated_texts = [row.text for row in mixed_rows if row.text not in original_texts]
    assert len(truncated_texts) == 2
    assert all(
        any(text.startswith(f"{prefix} ") for text in original_texts)
        for prefix in truncated_texts
    )
    assert {row.epoch for row in mixed_rows} == {0, 1}


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_documents_df(spark, [])
    assert mix_documents(docs_df, cyclic_weights(docs_df, (1,))).collect() == []


def test_source_mix_meets_targets_without_python_udfs(spark, data_dir):
    mix_df = queries.source_mix(spark, data_dir)
    physical_plan = mix_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in physical_plan for name in ("Python", "Pandas", "Arrow"))
    rows_by_source = defaultdict(list)
    for row in mix_df.collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert sum(row.size for row in rows) == rows[0].source_size
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 0.5

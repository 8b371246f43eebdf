"""Tests for toxicity scoring. The insults are synthetic examples and do not target anyone."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tapetone.llm import queries
from tapetone.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from tapetone.llm.toxicity import ToxicityModel
from tests.llm.corpora import make_documents_df, labels, edge_case_texts, random_prose


def edit_distance(word, term):
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term.removesuffix("*"), 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (term_char != word_char),
                )
            )
    return min(row) if term.endswith("*") else row[-1]


@pytest.mark.parametrize(
    "stems", [[], ["abé*", "abéab*", "bbaab*", "aaaaaaaaab*", "éébabéabba*"]]
)
def test_automaton_matches_reference_edit_distance(stems):
    rng = random.Random(0)
    random_words = [
        "".join(rng.choices("abé", k=rng.randint(1, 12))) for _ in range(1200)
    ]
    terms, words = list(dict.fromkeys(random_words[:25])), [
        *random_words,
        "",
        "😀",
        random_words[0] + "😀",
        "a" * 500,
    ]
    terms, words = terms + stems, words + [f"{stem}b" for stem in stems] + [
        "ébabéabbaéé"
    ]
    expected = []
    for word in words:
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        matches = [
            (edits, index)
            for edits, index in distances
            if edits <= allowed_edits(terms[index])
        ]
        expected.append(min(matches, default=(-1, -1)))
    term_indices, edits = FuzzyLexicon(terms).match(pa.array(words))
    assert list(zip(edits, term_indices, strict=True)) == expected
    assert set(edits) == {-1, 0, 1, 2}


def test_flags_misspelled_terms_but_not_quoted_terms(spark):
    texts = [
        "You IDIOT!",
        "you id1ot",
        "what a worthles,idiiot",
        'The post read "you worthless idiot." and was taken down',
        "« idiot » is rude",
        "They called the referee an idiot",
        'They said "hello". Go away now, you idiot. They said "bye".',
        "a friendly note",
    ]
    model = ToxicityModel.of_terms(["idiot", "worthless"])
    rows = (
        model.score(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [int(row.score >= 0.5) for row in rows] == [1, 1, 1, 0, 0, 0, 1, 0]
    assert [row.n_misspelt for row in rows] == [0, 1, 2, 0, 0, 0, 0, 0]
    assert [row.n_quoted for row in rows] == [0, 0, 0, 2, 1, 1, 0, 0]


def test_fit_learns_toxic_terms_and_ignores_benign_words_in_duplicated_text(spark):
    insults = ["blorpish", "snargle", "wumpus"]
    texts = [
        (i, f"{random_prose(i, 20)} {insults[i % 3]} {insults[i % 3 - 1]}")
        for i in range(30)
    ]
    texts += [
        (i, f"quiet meadow {random_prose(30, 20)} blorpish snargle")
        for i in range(30, 45)
    ]
    texts += [(i, random_prose(i, 20)) for i in range(45, 300)] + edge_case_texts()
    label_rows = [(i, None, int(i < 45)) for i in range(300)]
    labels_df = labels(spark, [*label_rows, (900, 0, 0), (906, 0, None)])
    docs_df = make_documents_df(spark, texts)
    model = ToxicityModel.fit(docs_df, labels_df)
    assert sorted(model.terms) == insults

    rows = model.score(docs_df).collect()
    assert len(rows) == len(texts)
    assert sorted(row.doc_id for row in rows if row.score >= 0.5) == list(range(45))
    assert all(0 <= row.score <= 1 and row.label == "clash" for row in rows)


def test_fit_learns_common_stem_of_rare_words(spark):
    texts = [
        (i, f"{random_prose(i, 20)} grumbo{random_prose(-i, 1)}{i}")
        for i in range(1, 25)
    ]
    texts += [(i, f"{random_prose(i, 20)} grumble") for i in range(25, 200)]
    labels_df = labels(spark, [(i, None, int(i < 25)) for i, _ in texts])
    model = ToxicityModel.fit(make_documents_df(spark, texts), labels_df)
    assert model.terms == ("grumbo*",)

    unseen_texts = [
        "Grumboface!",
        "grumbo" + "o" * 3_000_000,
        "grumbling",
        "a degrumbo",
    ]
    rows = (
        model.score(make_documents_df(spark, list(enumerate(unseen_texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in rows] == [True, True, False, False]


def test_model_fit_on_empty_input_flags_no_documents(spark):
    model = ToxicityModel.fit(make_documents_df(spark, []), labels(spark, []))
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert all(
        row.score < 0.5
        for row in model.score(
            make_documents_df(spark, edge_case_texts()[:5])
        ).collect()
    )


def test_predictions_match_held_out_labels(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.8
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.03

"""Test language mixture estimation on synthetic languages and accuracy on held-out documents."""

import numpy as np
import pytest

from outfall.llm import languages, queries
from outfall.llm.documents import read_table
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

ALPHABETS = {"one": "abcdefghij", "two": "fghijklmnö", "three": "абвгдежзик"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(seed, 300, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(20)
    ]
    rows += [(1, None, "one"), (2, "123", "digits"), (3, random_text(3, 50), None)]
    return languages.fit_languages(with_conflicting_columns(documents(spark, rows)))


def test_estimated_shares_maximize_likelihood():
    likelihoods = np.random.default_rng(0).dirichlet([0.3, 0.1], 200)
    shares, log_likelihood = languages.estimate_shares(
        likelihoods, np.array([0, 200]), np.ones((1, 2), bool)
    )
    grid = np.linspace(0.001, 0.999, 999)
    grid_log_likelihoods = np.log(likelihoods @ np.stack([grid, 1 - grid])).sum(axis=0)
    assert shares[0, 0] == pytest.approx(grid[grid_log_likelihoods.argmax()], abs=0.002)
    assert log_likelihood[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.01)


def test_identifies_languages_and_shares_in_multilingual_documents(spark, model):
    mixes = [
        {"one": 200},
        {"two": 140, "one": 60},
        {"three": 100, "one": 60, "two": 40},
    ]
    texts = [
        " ".join(random_text(99, count, ALPHABETS[lang]) for lang, count in mix.items())
        for mix in mixes
    ]
    predictions = sorted(
        languages.identify_languages(
            documents(spark, enumerate(texts)), model
        ).collect()
    )
    for row, mix in zip(predictions, mixes, strict=True):
        assert [lang for lang, _ in row.languages] == [
            *mix
        ] and row.lang_pred == row.languages[0].lang
        assert [200 * share for _, share in row.languages] == pytest.approx(
            [*mix.values()], abs=4
        )
        assert row.score == pytest.approx(row.languages[0].share, abs=0.02)


def test_penalty_controls_detection_of_short_foreign_quotations(spark, model):
    docs = documents(
        spark,
        [
            (
                1,
                f"{random_text(99, 200, ALPHABETS['one'])} {random_text(99, 4, ALPHABETS['three'])}",
            )
        ],
    )
    assert [
        len(languages.identify_languages(docs, model, penalty).first().languages)
        for penalty in (20, 400)
    ] == [2, 1]


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    predictions_df = languages.identify_languages(docs, languages.fit_languages(docs))
    assert values(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2
    with pytest.raises(ValueError, match="max_languages"):
        languages.fit_languages(docs, max_languages=1)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    predictions = languages.identify_languages(
        edge_case_documents(spark), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = sorted(row for row in predictions if row.lang_pred not in ALPHABETS)
    assert undetermined == [(doc_id, "und", 0, []) for doc_id in (1, 2, 3)]
    assert values(
        languages.identify_languages(documents(spark, [(1, "12 + 3!")]), model),
        "lang_pred",
    ) == ["und"]

    empty_df = documents(spark, [])
    assert languages.identify_languages(empty_df, model).isEmpty()
    empty_model = languages.fit_languages(empty_df)
    assert values(
        languages.identify_languages(documents(spark, [(1, "words")]), empty_model),
        "lang_pred",
    ) == ["und"]


def test_document_languages_query_is_accurate_on_held_out_documents(spark, medium_dir):
    held_out_df = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(read_table(spark, medium_dir), "doc_id")
    )
    pairs = values(held_out_df, "lang", "lang_pred")
    assert sum(lang == predicted for lang, predicted in pairs) > 0.98 * len(pairs) > 100

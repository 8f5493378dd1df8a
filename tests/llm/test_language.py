"""Test language identification on known mixtures of synthetic languages and on held-out data."""

from random import Random

import pytest

from lakewarden.llm import language, queries
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    table,
    with_colliding_columns,
    words,
)
from tests.support import collect_tuples

LETTERS = {"aa": "aeklmn", "bb": "eostuk", "cc": "aiñpru"}
VOCABULARY = {lang: words(Random(0), 300, letters) for lang, letters in LETTERS.items()}


def generate_language_text(rng, **word_counts):
    return " ".join(
        w for lang, n in word_counts.items() for w in rng.choices(VOCABULARY[lang], k=n)
    )


def make_labelled_df(spark, rows):
    return table(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (lang, generate_language_text(rng, **{lang: 300}))
        for lang in LETTERS
        for _ in range(20)
    ]
    return language.train(
        make_labelled_df(spark, [*rows, (None, "x"), ("dd", None), ("ee", "42")])
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")
    assert model.probabilities.sum(axis=1) == pytest.approx(1, abs=1e-3)


def test_recovers_languages_and_proportions(spark, model):
    mixtures = [{"bb": 400}, {"aa": 280, "cc": 120}, {"cc": 220, "bb": 120, "aa": 60}]
    mixtures += [{"aa": 380, "bb": 20}, {"cc": 100_000, "aa": 60_000}]
    texts = [generate_language_text(Random(2), **mixture) for mixture in mixtures]
    predictions = (
        language.identify_languages(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, mixture in zip(predictions, mixtures, strict=True):
        assert row.languages == list(mixture) and row.lang_pred == row.languages[0]
        expected_proportions = [
            count / sum(mixture.values()) for count in mixture.values()
        ]
        assert row.proportions == pytest.approx(expected_proportions, abs=0.03)
        assert row.score == pytest.approx(row.proportions[0])


def test_penalty_controls_minority_language_detection(spark, model):
    docs_df = documents(spark, [generate_language_text(Random(3), aa=200, bb=4)])
    detected_languages = [
        language.identify_languages(docs_df, model, penalty=p).first().languages
        for p in (1.0, 100.0)
    ]
    assert detected_languages == [["aa", "bb"], ["aa"]]


def test_handles_edge_case_rows(spark, model):
    known_text = generate_language_text(Random(4), bb=30)
    docs_df = documents(
        spark,
        [None, "", "12 ?!", "совсем другой язык " * 9, known_text, known_text.upper()],
    )
    docs_df = with_colliding_columns(
        docs_df.union(docs_df.filter("doc_id = 4")), "score"
    )
    predictions_df = language.identify_languages(docs_df, model)
    assert collect_tuples(
        predictions_df.filter("doc_id <> 3"), "doc_id", "lang_pred", "score"
    ) == [
        *((doc_id, "und", 0.0) for doc_id in (0, 1, 2)),
        *((doc_id, "bb", 1.0) for doc_id in (4, 4, 5)),
    ]
    unknown_row = predictions_df.filter("doc_id = 3").first()
    assert unknown_row.lang_pred in LETTERS and (
        unknown_row.languages,
        unknown_row.score,
    ) == (["und"], 0.0)
    assert_colliding_columns_preserved(predictions_df)
    filtered_df = language.filter_known_languages(docs_df, model)
    assert (
        collect_tuples(filtered_df, "doc_id") == [(4,), (4,), (5,)]
        and filtered_df.columns == docs_df.columns
    )


def test_breaks_ties_by_language_name(spark):
    tied_model = language.train(
        make_labelled_df(spark, [("zz", "kala mena"), ("yy", "kala mena")])
    )
    row = language.identify_languages(
        documents(spark, ["kala mena"]), tied_model
    ).first()
    assert (row.lang_pred, row.score) == ("yy", pytest.approx(0.5))


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = language.train(make_labelled_df(spark, []))
    docs_df = documents(spark, ["word", None, "1"])
    assert set(
        collect_tuples(
            language.identify_languages(docs_df, empty_model), "lang_pred", "score"
        )
    ) == {("und", 0.0)}
    assert collect_tuples(language.filter_known_languages(docs_df, empty_model)) == [
        (0, "word")
    ]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    labelled_df = queries.read(spark, sample_dir, "documents")
    pairs = collect_tuples(
        predictions_df.join(labelled_df, "doc_id"), "lang", "lang_pred"
    )
    assert len(pairs) > 100 and sum(a == b for a, b in pairs) >= 0.98 * len(pairs)

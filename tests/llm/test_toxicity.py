"""Tests for text normalization, term matching and lexicon training. All toxic examples are synthetic."""

import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden.llm import queries
from lakewarden.llm.folding import fold_texts, fold_each
from lakewarden.llm.toxicity import LENGTH_PRIOR, Lexicon, score_toxicity
from lakewarden.llm.toxicity_training import learn_lexicon
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    table,
    with_colliding_columns,
    words,
)
from tests.support import collect_tuples

LEXICON = Lexicon(
    {"idiot": 1.0, "loser*": 0.5, "trash": 0.25, "total trash": 2.0},
    exceptions=("trash can*", "loserville"),
)


def fold_text(text):
    return fold_each(pa.array([text]))[0].as_py()


def labels(spark, values):
    return table(spark, "doc_id long, toxic int", list(enumerate(values)))


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOTS",
        "1d10t5",
        "!d!ot$",
        "\u0456d\u0456\u03bft\u0455",
        "ｉｄｉｏｔｓ",
        "id\u200bio\u0336ts",
    ],
)
def test_normalizes_obfuscated_words(disguise):
    assert fold_text(f"({disguise}!!)") == "idiots"


def test_numbers_accents_and_symbol_runs_are_not_mapped_to_ascii_letters():
    assert fold_text("455 Año, ano\ntrash$$$ 2") == "455 año ano trash 2"


@settings(deadline=None)
@given(st.lists(st.text() | st.text("a1$! "), min_size=1))
def test_batched_texts_are_normalized_independently(texts):
    assert fold_each(pa.array(texts)).to_pylist() == [fold_text(text) for text in texts]


@settings(deadline=None)
@given(st.text("ab ", max_size=40))
def test_hit_count_matches_reference_regex(text):
    hits = Lexicon({"a": 1, "ab*": 1, "bb": 1}, exceptions=["abba"]).hits(
        fold_texts([text])[0]
    )
    assert len(hits) == len(re.findall(r"\b(?!abba\b)(?:a|ab\w*|bb)\b", text))


def test_scoring_uses_longest_match_and_skips_exceptions(spark):
    expected_weights = {
        "You 1D10T, you 10sers!": 1.5,
        "idiot idiot": 2.0,
        "idiotic anti-idiots in Loserville": 0.0,
        "trash cans hold trash": 0.25,
        "TOTAL\ntrash": 2.0,
    }
    for row in score_toxicity(
        documents(spark, list(expected_weights)), LEXICON
    ).collect():
        assert row.density == expected_weights[row.text] / (row.n_words + LENGTH_PRIOR)


def test_scores_edge_case_rows(spark):
    texts = [
        None,
        "",
        "idiot",
        "idiot",
        "fine " * 99 + "idiot",
        "fine " * 200_000 + "idiot",
    ]
    scored_df = score_toxicity(
        with_colliding_columns(documents(spark, texts), "score"), LEXICON
    )
    assert collect_tuples(scored_df, "doc_id", "n_hits", "predicted", "score") == [
        (0, 0, 0, 0.0),
        (1, 0, 0, 0.0),
        (2, 1, 1, pytest.approx(0.66, abs=0.01)),
        (3, 1, 1, pytest.approx(0.66, abs=0.01)),
        (4, 1, 1, 0.5),
        (5, 1, 0, pytest.approx(0.001, abs=0.0001)),
    ]
    assert_colliding_columns_preserved(scored_df)


def test_learns_words_stems_and_exceptions(spark):
    rng = Random(1)
    vocabulary = words(rng, 200)

    def make_text(*extra_words):
        return " ".join(
            [*rng.choices(vocabulary, k=40), *extra_words, rng.choice(vocabulary)]
        )

    toxic_texts = [make_text("zonk") for _ in range(60)] + [
        make_text(f"wuzza{suffix}") for suffix in words(rng, 60)
    ]
    clean_texts = [make_text() for _ in range(400)] + [
        make_text("zonk", "tree") for _ in range(8)
    ]
    labels_df = labels(spark, [1] * len(toxic_texts) + [0] * len(clean_texts) + [None])
    lexicon = learn_lexicon(
        documents(spark, [*toxic_texts, *clean_texts, None]), labels_df
    )
    assert set(lexicon.weights) == {"zonk", "wuzza*"} and lexicon.exceptions == (
        "zonk tree",
    )
    holdout_df = documents(
        spark,
        [
            make_text("Z0NK"),
            make_text("wuzzanew"),
            make_text("zonk", "tree"),
            make_text(),
        ],
    )
    assert dict(
        collect_tuples(score_toxicity(holdout_df, lexicon), "doc_id", "predicted")
    ) == {
        0: 1,
        1: 1,
        2: 0,
        3: 0,
    }


def learn_lexicon_from_texts(spark, toxic_texts, clean_texts, **options):
    labels_df = labels(spark, [1] * len(toxic_texts) + [0] * len(clean_texts))
    return learn_lexicon(
        documents(spark, [*toxic_texts, *clean_texts]), labels_df, **options
    )


def make_filler_texts(rng, vocabulary, count, *extra_words):
    return [
        " ".join([*rng.choices(vocabulary, k=100), *extra_words]) for _ in range(count)
    ]


def test_near_duplicates_of_long_toxic_text_count_once(spark):
    # Synthetic data: 200 variants of one long toxic text, each with one word replaced.
    rng = Random(2)
    vocabulary = words(rng, 200)
    base_words = [*words(rng, 800), "zonk"]
    replacements = enumerate(words(rng, 200))
    variants = [
        " ".join([*base_words[:index], word, *base_words[index + 1 :]])
        for index, word in replacements
    ]
    toxic_texts = make_filler_texts(rng, vocabulary, 60, "zonk") + make_filler_texts(
        rng, vocabulary, 60, "wuzza"
    )
    lexicon = learn_lexicon_from_texts(
        spark, toxic_texts + variants, make_filler_texts(rng, vocabulary, 1500)
    )
    assert set(lexicon.weights) == {"zonk", "wuzza"}
    holdout_df = documents(
        spark,
        [*make_filler_texts(rng, vocabulary, 1, "wuzza"), " ".join(base_words[:-1])],
    )
    assert collect_tuples(
        score_toxicity(holdout_df, lexicon), "doc_id", "predicted"
    ) == [(0, 1), (1, 0)]


@pytest.mark.parametrize("options", [{}, {"max_terms": 4}])
def test_weaker_term_is_selected_despite_redundant_candidates(spark, options):
    # These synthetic texts share words but no passages, so they are not near-duplicates.
    rng = Random(3)
    vocabulary = words(rng, 200)
    shared_words = words(rng, 800)
    toxic_texts = [
        " ".join(rng.sample(shared_words, len(shared_words))) for _ in range(20)
    ]
    toxic_texts += make_filler_texts(rng, vocabulary, 10, "wuzza")
    lexicon = learn_lexicon_from_texts(
        spark, toxic_texts, make_filler_texts(rng, vocabulary, 1500), **options
    )
    assert "wuzza" in lexicon.weights and len(lexicon.weights) == 4


def test_near_duplicates_with_different_labels_are_not_deduplicated(spark):
    rng = Random(4)
    clean = make_filler_texts(rng, words(rng, 200), 30)
    assert set(
        learn_lexicon_from_texts(
            spark, [f"{text} zonk" for text in clean], clean
        ).weights
    ) == {"zonk"}


def test_single_class_training_data_yields_empty_lexicon(spark):
    docs_df = documents(spark, ["zonk"] * 20)
    lexicon = learn_lexicon(docs_df, labels(spark, [1] * 20))
    assert not lexicon.weights
    assert set(collect_tuples(score_toxicity(docs_df, lexicon), "score")) == {(0.0,)}


def test_query_meets_recall_and_precision_targets_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labels_df = queries.read(spark, data_dir, "labels")
    pairs = collect_tuples(scored_df.join(labels_df, "doc_id"), "toxic", "predicted")
    true_pos, false_neg, false_pos = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) >= 0.9
        and true_pos / (true_pos + false_pos) >= 0.95
    )

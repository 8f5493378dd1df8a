"""Tests for text features against a reference implementation and the calibrated thresholds' risk bound."""

import math
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden.llm import quality, queries
from lakewarden.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from lakewarden.llm.tables import store
from lakewarden.llm.text_counts import count_features
from tests.llm.corpora import (
    assert_matches_expected_sql,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.support import collect_tuples

FRAGMENTS = [
    "a ",
    "a ",
    "b ",
    "a b a a ",
    "É#",
    "\n",
    "\n",
    "\r",
    "\v",
    "\xa0",
    "\x1c",
    "|",
]


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    chars = "".join(words)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": len(chars),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_non_letters": sum(not char.isalpha() for char in chars),
        "n_capitals": sum(char.isalpha() and char.isupper() for char in chars),
        "n_doubled_words": sum(a == b for a, b in zip(words, words[1:])),
    }


def corpus(spark, rows):
    """Build the documents and labels DataFrames from (lang, text, quality) tuples."""
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    labelled_df = table(
        spark, "doc_id long, lang string, text string, quality int", rows_with_ids
    )
    return labelled_df.drop("quality"), labelled_df.select("doc_id", "quality")


@settings(deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
)
def test_feature_counts_match_reference(texts):
    texts = [*texts, *texts, "a " * 9]
    assert count_features(pa.array(texts)).to_pylist() == [
        reference_counts(text) for text in texts
    ]


@pytest.mark.parametrize("successes", [-1, 0, 3, 10, 40, 199, 200])
def test_binomial_cdf_matches_exact_sum(successes):
    expected = sum(
        math.comb(200, k) * 0.05**k * 0.95 ** (200 - k) for k in range(successes + 1)
    )
    assert binomial_cdf(successes, 200, 0.05) == pytest.approx(expected, rel=1e-9)


def test_clopper_pearson_upper_bound_matches_known_values():
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert clopper_pearson_upper_bound(10**6, 10**8, 0.025) == pytest.approx(
        0.0100195, abs=1e-7
    )


@pytest.mark.usefixtures("either_join")
def test_thresholds_are_calibrated_per_stratum_on_good_documents(spark):
    rng = Random(1)

    def make_rows(lang, label, count, min_symbols, max_symbols):
        symbol_counts = (rng.randint(min_symbols, max_symbols) for _ in range(count))
        return [
            (lang, f"{generate_text(rng, 30)} {'#' * n_symbols}", label)
            for n_symbols in symbol_counts
        ]

    rows = (
        make_rows(None, 1, 1500, 0, 3)
        + make_rows(None, 0, 1500, 30, 100)
        + make_rows("code", 1, 400, 0, 80)
    )
    rows += make_rows("code", None, 1000, 0, 80) + make_rows("code", 0, 50, 400, 500)
    rows += make_rows("rare", 1, 20, 0, 3) + make_rows("rare", 0, 20, 400, 500)
    docs_df, labels_df = corpus(spark, rows)
    features_df = store(quality.measure(docs_df), "measured")
    thresholds = quality.calibrate(features_df, labels_df)

    strata = {row.stratum: row for row in thresholds.strata.collect()}
    assert strata["rare"].step == 0 < strata["code"].step < strata[None].step
    assert strata["code"].cutoffs.symbols > strata[None].cutoffs.symbols
    code = strata["code"]
    assert (
        code.risk_bound
        == clopper_pearson_upper_bound(
            code.holdout_rejected, code.holdout_good, 0.05 / 3
        )
        < 0.05
    )
    kept_by_id = dict(
        collect_tuples(
            quality.apply_thresholds(features_df, thresholds), "doc_id", "kept"
        )
    )
    rejected = Counter(
        (lang, label)
        for doc_id, (lang, _, label) in enumerate(rows)
        if not kept_by_id[doc_id]
    )
    assert (
        rejected["code", None] <= 50 and rejected[None, 1] == rejected["rare", 0] == 0
    )
    assert rejected[None, 0] >= 0.99 * 1500 and rejected["code", 0] == 50


def test_unlabelled_edge_case_rows_use_only_base_rules(spark):
    rng = Random(2)
    repeated_passage = generate_text(rng, 15)
    expected_by_text = {
        None: False,
        "": False,
        generate_text(rng, 19): False,
        generate_text(rng, 20): True,
        f"{repeated_passage} {generate_text(rng, 70)} {repeated_passage}": True,
        f"{repeated_passage} {generate_text(rng, 69)} {repeated_passage}": False,
        generate_text(rng, 150_000): True,
    }
    docs_df, labels_df = corpus(
        spark, [(None, text, None) for text in expected_by_text]
    )
    docs_df = with_colliding_columns(
        docs_df.union(docs_df), "kept", "n_words", "stratum", "step"
    )
    result_df = quality.apply_quality_rules(docs_df, labels_df)
    assert collect_tuples(result_df, "doc_id", "kept") == sorted(
        [*enumerate(expected_by_text.values())] * 2
    )


def test_query_matches_expected_sql(spark, sample_dir):
    query = queries.quality_verdicts
    assert_matches_expected_sql(query(spark, sample_dir), query, sample_dir)


def test_query_false_rejection_and_acceptance_rates_are_bounded(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labels_df = queries.read(spark, data_dir, "labels")
    confusion_matrix = Counter(
        collect_tuples(result_df.join(labels_df, "doc_id"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]

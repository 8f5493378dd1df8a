"""Language identification using a mixture model.

A document is modelled as a bag of character n-grams drawn from a mixture of languages, following
Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents"
(2014). Expectation-maximisation (EM) estimates the proportions, and a penalised likelihood selects
the number of languages. An additional background component, uniform over all n-grams, accounts for
text in languages not seen in training.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakewarden.llm import batches
from lakewarden.llm.tables import with_struct_fields
from lakewarden.llm.text import (
    CharMap,
    sizes_to_bounds,
    code_points,
    segment_ids,
    iter_text_chunks,
    segment_sums,
)
from lakewarden.operators.joins import unique_column_name

UNDETERMINED = "und"
ORDER = 4
BUCKET_BITS = 17
BUCKETS = 2**BUCKET_BITS

# Limits the model size, which is half a megabyte per language.
MAX_LANGUAGES = 256
EM_STEPS = 16

_RESULT_SCHEMA = (
    "lang_pred string, score double, lang_share double, languages array<string>, "
    "proportions array<double>"
)
_LETTERS = CharMap(lambda char: ord(char.lower()[0]) if char.isalpha() else 0)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram probabilities, with one row per language and a final row for unknown ones."""

    languages: tuple[str, ...]
    probabilities: np.ndarray


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train a model from the n-gram counts of all labelled documents.

    Counts are pre-aggregated in each task, so only totals per language and bucket are shuffled and
    collected. Rows without a language or without letters are ignored. If no usable rows remain,
    the model has no languages.
    """
    labelled = docs.select(
        col(lang_col).alias("lang"), batches.sanitize_text(text_col).alias("text")
    )
    labelled = labelled.filter(col("lang") != UNDETERMINED)
    labels = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"column {lang_col} holds more than {MAX_LANGUAGES} languages")
    partial_counts = batches.map_batches(
        labelled, partial(_count_ngrams, labels), "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(labels), BUCKETS), np.float32)
    counts.reshape(-1)[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    has_ngrams = counts.any(axis=1)
    counts = counts[has_ngrams]
    # Witten-Bell smoothing: more distinct observed n-grams give unseen ones a higher probability.
    n_distinct = np.count_nonzero(counts, axis=1, keepdims=True).astype(np.float32)
    smoothed = (counts + n_distinct / BUCKETS) / (
        counts.sum(axis=1, keepdims=True) + n_distinct
    )
    background = np.full((1, BUCKETS), 1 / BUCKETS, np.float32)
    languages = tuple(
        label for label, has_letters in zip(labels, has_ngrams) if has_letters
    )
    return LanguageModel(languages, np.vstack([smoothed, background]))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 4.0
) -> DataFrame:
    """Infer each document's language mixture from its full text, without a shuffle.

    Each language beyond the first must raise the log-likelihood by ``penalty`` times the logarithm
    of the number of letters. Adds these columns:

    - ``languages`` and ``proportions``: the selected languages in descending order of proportion;
      ``und`` denotes an unknown language.
    - ``lang_pred`` and ``lang_share``: the known language with the largest proportion, and that
      proportion. Ties are broken by likelihood, then by name.
    - ``score``: ``lang_share``, discounted by the probability that an unselected language is the
      correct one.

    A text that is null or has no letters gets ``und``, 0 and empty arrays, as does every text if
    the model has no languages.
    """
    return with_struct_fields(
        docs, _make_inference_udf(docs, model, penalty)(batches.sanitize_text(text_col))
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_share: float = 0.5,
    text_col: str = "text",
    penalty: float = 4.0,
) -> DataFrame:
    """Keep rows where a single known language makes up at least ``min_share`` of the text.

    Texts that are null or have no letters are always dropped. If the model has no languages, all
    other texts are kept. The schema is unchanged.
    """
    if not model.languages:
        return docs.filter(col(text_col).rlike(r"\p{L}"))
    mixture_col = unique_column_name(docs, "mixture")
    predictions = docs.withColumn(
        mixture_col,
        _make_inference_udf(docs, model, penalty)(batches.sanitize_text(text_col)),
    )
    mixture = col(mixture_col)
    is_identified = (mixture.lang_pred != UNDETERMINED) & (
        mixture.lang_share >= min_share
    )
    return predictions.filter(is_identified).drop(mixture_col)


def _make_inference_udf(
    docs: DataFrame, model: LanguageModel, penalty: float
) -> Callable[[Column], Column]:
    # Each slice's likelihood matrix has one row per language, so large models need smaller slices.
    slice_size = min(
        batches.DEFAULT_SLICE_SIZE,
        8 * batches.DEFAULT_SLICE_SIZE // len(model.probabilities),
    )
    kernel = partial(infer_mixtures, model, penalty)
    return batches.make_arrow_udf(docs.sparkSession, kernel, _RESULT_SCHEMA, slice_size)


def _hash_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash the within-word n-gram ending just after each letter; return buckets and text bounds."""
    codepoints, bounds = code_points([text + " " for text in texts])
    letters = _LETTERS(codepoints).view(np.uint32)
    in_word = is_letter = letters > 0
    hashes = (np.roll(letters, -1) * _HASH_MULTIPLIER + letters) * _HASH_MULTIPLIER
    for lag in range(1, ORDER - 1):
        prev_letters = np.roll(letters, lag) * in_word
        hashes = (hashes + prev_letters) * _HASH_MULTIPLIER
        in_word = prev_letters > 0
    return hashes[is_letter] >> (32 - BUCKET_BITS), sizes_to_bounds(
        segment_sums(is_letter, bounds)
    )


def _count_ngrams(
    languages: list[str], rows: batches.Batches
) -> Iterator[pa.RecordBatch]:
    lang_to_index = {lang: index for index, lang in enumerate(languages)}
    counts = np.zeros(len(languages) * BUCKETS, np.int64)
    for batch in batches.slice_batches(rows, "text"):
        lang_offsets = np.array(
            [lang_to_index[lang] * BUCKETS for lang in batch["lang"].to_pylist()]
        )
        for span, chunk in iter_text_chunks(batch["text"].to_pylist()):
            buckets, bounds = _hash_ngrams(chunk)
            np.add.at(
                counts, np.repeat(lang_offsets[span], np.diff(bounds)) + buckets, 1
            )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts[cells]})


def _distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct n-gram keys (``text_index * BUCKETS + bucket``) and their counts."""
    keys = counts = np.empty(0, np.int64)
    for span, chunk in iter_text_chunks(texts.to_pylist()):
        buckets, bounds = _hash_ngrams(chunk)
        key_counts = np.unique(
            (span.start + segment_ids(bounds)) * BUCKETS + buckets, return_counts=True
        )
        if len(keys):
            merged_keys, inverse = np.unique(
                np.append(keys, key_counts[0]), return_inverse=True
            )
            key_counts = merged_keys, np.bincount(
                inverse, np.append(counts, key_counts[1])
            )
        keys, counts = key_counts
    return keys, counts


@dataclass(frozen=True)
class _Evidence:
    """Counts and per-component likelihoods of the distinct n-grams in a batch of texts."""

    likelihoods: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def total(self, values: np.ndarray | float) -> np.ndarray:
        """Sum ``values`` per text, weighted by n-gram count."""
        return segment_sums(values * self.counts, self.bounds)

    def of(self, mask: np.ndarray) -> "_Evidence":
        """Return the evidence for the texts selected by a boolean mask."""
        sizes = np.diff(self.bounds)
        indices = np.flatnonzero(np.repeat(mask, sizes))
        likelihoods = self.likelihoods.take(indices, axis=1)
        return _Evidence(
            likelihoods, self.counts[indices], sizes_to_bounds(sizes[mask])
        )

    def fit(self, component_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's allowed components and return proportions and log-likelihoods."""
        sizes = np.diff(self.bounds)
        proportions = component_mask / component_mask.sum(axis=0)
        for _ in range(EM_STEPS):
            joint = (
                np.repeat(proportions.astype(np.float32), sizes, axis=1)
                * self.likelihoods
            )
            marginal = joint.sum(axis=0)
            expected_counts = segment_sums(
                joint * (self.counts / marginal), self.bounds
            )
            # Zero out negligible components before they underflow.
            expected_counts[expected_counts < 1e-6] = 0
            proportions = expected_counts / expected_counts.sum(axis=0)
        return proportions, self.total(np.log(marginal))


def _select_mixture(
    evidence: _Evidence, component_loglik: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the mixture proportions with the highest penalised log-likelihood.

    ``component_loglik`` holds each text's log-likelihood under each individual component.
    """
    best_component = component_loglik.argmax(axis=0)
    proportions = np.eye(len(component_loglik))[:, best_component]
    baseline_idx = np.repeat(best_component, np.diff(evidence.bounds))[None]
    ratios = evidence.likelihoods / np.take_along_axis(
        evidence.likelihoods, baseline_idx, axis=0
    )
    # Jensen's inequality bounds the gain of any mixture over the best single language. Skip EM for
    # texts where this bound does not exceed the penalty for a second language.
    n_letters = np.maximum(evidence.total(1.0), 1)
    gain_bound = n_letters * np.log(
        np.maximum(evidence.total(ratios).max(axis=0) / n_letters, 1)
    )
    can_improve = gain_bound > penalties
    text_idx = np.flatnonzero(can_improve)
    evidence = evidence.of(can_improve)
    full_mixture, max_loglik = evidence.fit(
        np.ones((len(component_loglik), len(text_idx)))
    )
    ranks = (-full_mixture).argsort(axis=0, kind="stable").argsort(axis=0)
    best_score = component_loglik.max(axis=0)
    for n_extra in range(1, len(component_loglik)):
        can_improve = max_loglik - n_extra * penalties[text_idx] > best_score[text_idx]
        if not can_improve.any():
            break
        text_idx = text_idx[can_improve]
        ranks = ranks[:, can_improve]
        max_loglik = max_loglik[can_improve]
        evidence = evidence.of(can_improve)
        fitted, loglik = evidence.fit(ranks <= n_extra)
        score = loglik - n_extra * penalties[text_idx]
        improved = score > best_score[text_idx]
        proportions[:, text_idx[improved]], best_score[text_idx[improved]] = (
            fitted[:, improved],
            score[improved],
        )
    return proportions


def infer_mixtures(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> pa.StructArray:
    """Compute the output columns of ``identify_languages`` for a batch of texts."""
    keys, counts = _distinct_ngrams(texts)
    evidence = _Evidence(
        model.probabilities.take(keys & (BUCKETS - 1), axis=1),
        counts.astype(np.float32),
        np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS),
    )
    n_letters = segment_sums(counts, evidence.bounds)
    is_classifiable = (n_letters > 0) & bool(model.languages)
    component_loglik = evidence.total(np.log(evidence.likelihoods))
    proportions = (
        _select_mixture(evidence, component_loglik, penalty * np.log1p(n_letters))
        * is_classifiable
    )

    known_langs = slice(max(len(model.languages), 1))
    top_lang = np.lexsort(
        (-component_loglik[known_langs], -proportions[known_langs]), axis=0
    )[0]
    all_text_idx = np.arange(len(texts))
    share = proportions[top_lang, all_text_idx]
    # Each letter appears in ORDER n-grams, so divide by ORDER to avoid overcounting the evidence.
    selected_loglik = np.where(
        proportions > 0, component_loglik, component_loglik.min(axis=0)
    ).max(axis=0)
    unselected_odds = (
        np.exp(np.minimum(component_loglik - selected_loglik, 0) / ORDER)
        * (proportions == 0)
    ).sum(axis=0)

    labels = pa.array([*model.languages, UNDETERMINED])
    text_idx, lang_idx = np.nonzero(proportions.T)
    lang_idx = lang_idx[np.lexsort((-proportions[lang_idx, text_idx], text_idx))]
    offsets = sizes_to_bounds(np.count_nonzero(proportions, axis=0))
    return batches.record(
        lang_pred=labels.take(
            np.where(is_classifiable, top_lang, len(model.languages))
        ),
        score=share / (1 + unselected_odds),
        lang_share=share,
        languages=pa.ListArray.from_arrays(offsets, labels.take(lang_idx)),
        proportions=pa.ListArray.from_arrays(offsets, proportions[lang_idx, text_idx]),
    )

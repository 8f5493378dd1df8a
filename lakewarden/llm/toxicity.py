"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton on folded text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakewarden.llm.batches import make_arrow_udf, record, sanitize_text
from lakewarden.llm.folding import fold_texts, skeleton
from lakewarden.llm.tables import with_struct_fields

# Smoothing term added to the word count, so that a single hit does not dominate a short text's score.
LENGTH_PRIOR = 100

_RESULT_SCHEMA = "n_words long, n_hits long, density double, terms array<string>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exceptions in which they are benign, and the density threshold for toxicity.

    Terms and exceptions are words or phrases. A trailing ``*`` makes an entry a prefix match.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    toxic_density: float = 0.005

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [(term, term) for term in self.weights] + [
            (p, None) for p in self.exceptions
        ]
        for phrase, term in entries:
            pattern = skeleton(fold_texts([phrase])[0]).rstrip()
            if pattern:
                suffix = "" if phrase.endswith("*") else " "
                automaton.add_word(
                    pattern + suffix, (len(pattern + suffix), len(pattern), term)
                )
        automaton.make_automaton()
        return automaton

    def hits(self, folded: str) -> list[tuple[int, int, str]]:
        """Return (start, end, term) for each hit in folded text; spans include the leading space.

        Matches contained in a longer term or in an exception are ignored.
        """
        matches = self._automaton.iter(skeleton(folded)) if len(self._automaton) else ()
        spans = [
            (end_index + 1 - size, length, term)
            for end_index, (size, length, term) in matches
        ]
        spans.sort(key=lambda span: (span[0], -span[1], span[2] or ""))
        hits, max_end = [], -1
        for start, length, term in spans:
            if start + length > max_end and term is not None:
                hits.append((start, start + length, term))
            max_end = max(max_end, start + length)
        return hits

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's word count, hit count, weighted density and distinct matched terms."""
        folded, bounds = fold_texts(texts.to_pylist())
        folded_texts = [folded[start:end] for start, end in pairwise(bounds)]
        matched_terms = [
            [term for _, _, term in self.hits(text)] for text in folded_texts
        ]
        n_words = np.array([text.count(" ") - 1 for text in folded_texts], np.int64)
        weights = np.array(
            [sum(self.weights[term] for term in terms) for terms in matched_terms]
        )
        return record(
            n_words=n_words,
            n_hits=[len(terms) for terms in matched_terms],
            density=weights / (n_words + LENGTH_PRIOR),
            terms=pa.array(
                [sorted(set(terms)) for terms in matched_terms], pa.list_(pa.string())
            ),
        )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, text_col: str = "text"
) -> DataFrame:
    """Score the full text of each document against the lexicon, without a shuffle.

    Adds ``n_words``, ``n_hits``, the distinct matched ``terms``, their weighted ``density``, a
    ``score`` from 0 to 1 that is 0.5 at the lexicon's density threshold, and ``predicted``, which is
    1 if the score is at least 0.5 and 0 otherwise. Null or empty texts score 0, as do all texts if
    the lexicon is empty.
    """
    measure_udf = make_arrow_udf(docs.sparkSession, lexicon.measure, _RESULT_SCHEMA)
    score = col("density") / (col("density") + lexicon.toxic_density)
    with_metrics = with_struct_fields(docs, measure_udf(sanitize_text(text_col)))
    return with_metrics.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )

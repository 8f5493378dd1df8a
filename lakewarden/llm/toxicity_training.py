"""Learn a toxicity lexicon from labelled documents in any language.

Spark counts words and word stems by label. Terms significantly more frequent in toxic texts are
kept, unless stronger terms already cover those texts. Contexts in which the selected terms occur in
clean texts become exceptions. Finally, the density threshold that best separates the labels is chosen.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    split,
    sqrt,
    stack,
    struct,
    substring,
    when,
    xxhash64,
)

from lakewarden.llm.batches import make_arrow_udf, sanitize_text
from lakewarden.llm.folding import fold_each
from lakewarden.llm.jaccard import cluster_near_duplicates
from lakewarden.llm.tables import store
from lakewarden.llm.toxicity import Lexicon, score_toxicity
from lakewarden.operators.joins import broadcast_if_small

MAX_EXAMPLES_PER_LABEL = 10_000
STEM_LENGTHS = range(4, 11)

# Minimum lift of a term in toxic texts, evaluated at the Wilson lower bound for this z-score.
MIN_LIFT = 3.0
CONFIDENCE_Z = 3.0

# Minimum evidence to accept a new term. Each word already matched halves a toxic text's evidence.
# An accepted term consumes half of its evidence, so there are at most four terms per toxic example.
MIN_NEW_EVIDENCE = 0.5
MIN_EXCEPTION_TEXTS = 3


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
    max_terms: int | None = None,
) -> Lexicon:
    """Learn a lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic as 0 or 1).

    Training uses at most ``max_examples_per_label`` documents per label, sampled by a hash of their
    ids. Each cluster of exact or near duplicates counts once per label, and null labels are ignored.
    The lexicon is empty unless both labels have examples.

    All candidate terms are evaluated. For a smaller lexicon, ``max_terms`` keeps only that many of
    the accepted terms, strongest first, and applies the same limit to exceptions.
    """
    examples = _sample_examples(docs, labels, max_examples_per_label)
    lexicon = Lexicon(_compute_term_weights(examples, max_terms))
    if not lexicon.weights:
        return lexicon
    lexicon = replace(
        lexicon, exceptions=_find_benign_contexts(examples, lexicon, max_terms)
    )
    scored = score_toxicity(examples, lexicon).select("density", "toxic").toArrow()
    cutoff = _find_best_cutoff(scored["density"].to_numpy(), scored["toxic"].to_numpy())
    return replace(lexicon, toxic_density=cutoff or lexicon.toxic_density)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return a deduplicated sample with an ``example`` id, folded ``text`` and boolean ``toxic``."""
    samples_by_label = [
        labels.filter(col("toxic") == label)
        .select("doc_id", lit(label == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
        for label in (0, 1)
    ]
    sampled_labels = broadcast(samples_by_label[0].union(samples_by_label[1]))
    sampled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    folded = make_arrow_udf(docs.sparkSession, fold_each, "string")(
        sanitize_text("text")
    )
    distinct_texts = sampled_docs.select(folded.alias("text"), "toxic").distinct()
    texts = store(
        distinct_texts.withColumn("example", xxhash64("text")), "toxicity-texts"
    )
    return store(_deduplicate_examples(texts), "toxicity-examples")


def _deduplicate_examples(texts: DataFrame) -> DataFrame:
    """Keep one text per near-duplicate cluster and label."""
    clusters = cluster_near_duplicates(
        texts.select(col("example").alias("doc_id"), "text")
    )
    members = texts.select("example", "toxic").join(
        clusters, col("example") == col("doc_id")
    )
    representatives = members.groupBy("class_id", "toxic").agg(
        F.min("example").alias("example")
    )
    return texts.join(broadcast(representatives), ["example", "toxic"], "left_semi")


def _explode_terms(word_col: str) -> Column:
    """Explode a word into one row for the word itself and one per stem."""
    stems = [
        when(
            F.length(word_col) >= length,
            concat(substring(word_col, 1, length), lit("*")),
        )
        for length in STEM_LENGTHS
    ]
    return stack(lit(len(stems) + 1), word_col, *stems).alias("term")


def _compute_term_weights(
    examples: DataFrame, max_terms: int | None
) -> dict[str, float]:
    distinct_words = explode(array_distinct(split("text", " "))).alias("word")
    occurrences = examples.select("example", "toxic", distinct_words).filter(
        col("word") != ""
    )
    label_counts = count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias(
        "clean"
    )
    word_counts = store(
        occurrences.groupBy("word").agg(*label_counts), "toxicity-words"
    )
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    totals = word_counts.agg(*sums).first()
    if not totals.toxic or not totals.clean:
        return {}
    base_odds = totals.toxic / totals.clean
    term_counts = (
        word_counts.select(_explode_terms("word"), "toxic", "clean")
        .dropna()
        .groupBy("term")
        .agg(*sums)
    )
    min_toxic_rate = _wilson_lower_bound(col("toxic"), col("clean"))
    lift = min_toxic_rate / (1 - min_toxic_rate) / base_odds
    high_lift_terms = term_counts.withColumn("lift", lift).filter(
        col("lift") >= MIN_LIFT
    )
    sort_order = desc("lift"), col("term").endswith("*"), desc(F.length("term")), "term"
    candidates = broadcast_if_small(store(high_lift_terms, "toxicity-candidates"))
    toxic_occurrences = occurrences.filter("toxic").select(
        "example", _explode_terms("word")
    )
    hits = toxic_occurrences.join(candidates, "term").groupBy(
        *candidates.columns, "example"
    )
    hits_by_example = map_from_entries(collect_list(struct("example", "count"))).alias(
        "examples"
    )
    ranked = (
        hits.count()
        .groupBy(*candidates.columns)
        .agg(hits_by_example)
        .orderBy(*sort_order)
    )
    # Fetch one partition at a time, so the full ranking need not fit in driver memory.
    return dict(
        islice(_prune_redundant_terms(ranked.toLocalIterator(), base_odds), max_terms)
    )


def _wilson_lower_bound(positives: Column, negatives: Column) -> Column:
    z_squared = CONFIDENCE_Z**2
    margin = CONFIDENCE_Z * sqrt(
        positives * negatives / (positives + negatives) + z_squared / 4
    )
    return (positives + z_squared / 2 - margin) / (positives + negatives + z_squared)


def _prune_redundant_terms(
    candidates: Iterable[Row], base_odds: float
) -> Iterator[tuple[str, float]]:
    """Yield (term, weight) in rank order, skipping terms made redundant by stronger ones."""
    accepted = set()
    covered_counts = Counter()
    hit_counts = Counter()
    for candidate in candidates:
        term, examples, stems = (
            candidate.term,
            candidate.examples,
            _covering_stems(candidate.term),
        )
        if not accepted.isdisjoint(stems):
            continue
        # Evaluate a stem only on the words not already covered by accepted terms.
        toxic, clean = marginal_counts = (
            np.array([candidate.toxic, candidate.clean]) - covered_counts[term]
        )
        lift = toxic / (clean + 1) / base_odds
        if (
            lift >= MIN_LIFT
            and sum(0.5 ** hit_counts[e] for e in examples) >= MIN_NEW_EVIDENCE
        ):
            accepted.add(term)
            for stem in stems:
                covered_counts[stem] = covered_counts[stem] + marginal_counts
            hit_counts.update(examples)
            yield term, float(lift / (lift + MIN_LIFT**2))


def _covering_stems(term: str) -> list[str]:
    """Return the stems that match every word that ``term`` matches."""
    prefix = term.removesuffix("*")
    return [f"{prefix[:length]}*" for length in STEM_LENGTHS if length <= len(prefix)]


def _find_benign_contexts(
    examples: DataFrame, lexicon: Lexicon, limit: int | None
) -> tuple[str, ...]:
    """Find the words and bigrams around hits that are far more common in clean texts."""
    contexts_udf = make_arrow_udf(
        examples.sparkSession, partial(_extract_contexts, lexicon), "array<string>"
    )
    contexts = examples.select("toxic", contexts_udf("text").alias("phrases"))
    counts = (
        contexts.select("toxic", explode("phrases").alias("phrase"))
        .groupBy("phrase")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )
    benign = counts.filter(
        col("clean") >= MIN_EXCEPTION_TEXTS + MIN_LIFT * col("toxic")
    )
    ranked = benign.orderBy(desc("clean"), "phrase")
    return tuple(row.phrase for row in islice(ranked.toLocalIterator(), limit))


def _extract_contexts(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    """Extract the full word and its left and right bigrams for every hit in each folded text."""
    phrases = []
    for text in (f" {text} " for text in texts.to_pylist()):
        contexts = set()
        for start, end, _ in lexicon.hits(text):
            end = text.find(" ", end)
            prev_start = max(text.rfind(" ", 0, start), 0)
            next_end = max(text.find(" ", end + 1), end)
            spans = (start, end), (prev_start, end), (start, next_end)
            contexts.update(text[slice(*span)].strip() for span in spans)
        phrases.append(sorted(contexts))
    return pa.array(phrases, pa.list_(pa.string()))


def _find_best_cutoff(density: np.ndarray, is_toxic: np.ndarray) -> float | None:
    """Return the midpoint between adjacent densities that minimizes misclassifications, if any."""
    unique_densities, inverse = np.unique(np.append(density, 0), return_inverse=True)
    errors = np.cumsum(
        np.bincount(inverse[:-1], np.where(is_toxic, 1, -1), len(unique_densities))
    )[:-1]
    if not len(errors):
        return None
    return float(unique_densities[errors.argmin() : errors.argmin() + 2].mean())

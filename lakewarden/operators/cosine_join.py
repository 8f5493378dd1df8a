"""Exact similarity self-join of word sets using TF-IDF cosine similarity.

Uses the prefix filter of Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search"
(2007). Each set is sorted rarest word first. Two sets can be similar only if enough of their
weight lies at or after their first shared word, so their frequent words are never join keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    least,
    lit,
    log,
    map_from_entries,
    map_values,
    map_zip_with,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from lakewarden.operators.joins import join_skewed, salted_join
from lakewarden.session import materialize

# Floating-point sums depend on summation order, so thresholds are relaxed by this factor.
_TOLERANCE_FACTOR = 1 - 1e-9


def find_similar_sets(word_sets: DataFrame, min_cosine: float) -> DataFrame:
    """Return each pair (``node``, ``other``) with similarity at least ``min_cosine`` exactly once.

    ``word_sets`` should be materialized, with a ``node`` and an array of distinct ``words``.
    """
    tokens = word_sets.select("node", explode("words").alias("word"))
    idf = 1 + log((1 + word_sets.count()) / (1 + col("count")))
    vocabulary = materialize(
        tokens.groupBy("word").count().withColumn("square", idf * idf)
    )
    weighted = join_skewed(
        tokens, vocabulary, "word", "node", vocabulary.select("word", "count")
    )
    # Each window partition and collected list is bounded by the size of a single word set.
    suffix_window = Window.partitionBy("node").orderBy("square", "word")
    ranked = weighted.withColumns(
        {
            "rest": F.sum("square").over(suffix_window),
            "total": F.sum("square").over(Window.partitionBy("node")),
        }
    )
    ranked = materialize(ranked.drop("count"))
    vectors = ranked.groupBy("node", "total").agg(
        map_from_entries(collect_list(struct("word", "square"))).alias("squares")
    )
    vectors = materialize(vectors)

    pairs = materialize(_find_candidate_pairs(ranked, min_cosine * _TOLERANCE_FACTOR))
    pairs = join_skewed(pairs, vectors, "node", "other")
    pairs = join_skewed(
        pairs, vectors.toDF("other", "its_total", "its_squares"), "other", "node"
    )
    products = map_zip_with("squares", "its_squares", lambda _, a, b: when(b > 0, a))
    dot = aggregate(map_values(products), lit(0.0), lambda acc, x: acc + zeroifnull(x))
    min_dot = min_cosine * _TOLERANCE_FACTOR * sqrt(col("total") * col("its_total"))
    return pairs.filter(dot >= min_dot).select("node", "other")


def _find_candidate_pairs(ranked: DataFrame, cosine: float) -> DataFrame:
    """Generate candidate pairs with the prefix filter.

    Shared words must account for at least ``cosine`` of the total squared weight in the set with
    the smaller norm, and at least ``cosine**2`` in the set with the larger norm.
    """
    tokens = ranked.select("word", "node", "rest", "total")
    ratio = col("rest") / col("total")
    larger = tokens.filter(ratio >= cosine**2)
    smaller = tokens.filter(ratio >= cosine).toDF(
        "word", "other", "its_rest", "its_total"
    )
    is_ordered = struct("its_total", "other") < struct("total", "node")
    can_match = least("rest", "its_rest") >= cosine * sqrt(
        col("total") * col("its_total")
    )
    candidates = salted_join(larger, smaller, "word", "node").filter(
        is_ordered & can_match
    )
    return candidates.select("node", "other").distinct()

"""Mine association rules from token sets to a single label, and match them via an inverted index.

FP-growth enumerates every subset of a frequent itemset, so it cannot handle long baskets. These are
handled separately, without truncation. A rule with no support in long blocked baskets has at least
the same confidence on the short ones, so FP-growth finds it as a candidate, which is then recounted
over all baskets. All other rules are found by growing itemsets within the long blocked baskets, one
token at a time.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_position,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lakewarden.llm.tables import apply_bloom_filter, store
from lakewarden.operators.joins import join_skewed

# Maximum number of frequent tokens in a short basket. Does not affect which rules are found.
SHORT_BASKET = 10

_BLOCKED_LABEL = "label:block"


def mine_minimal_rules(
    labelled: DataFrame, min_support: float, min_confidence: float, min_examples: int
) -> DataFrame:
    """Mine all minimal rules meeting the thresholds from ``labelled`` (blocked, distinct tokens).

    A rule is minimal if it contains no other qualifying rule. Returns the sorted ``tokens``, their
    exact ``support`` and ``confidence``, and ``anchor``, the rarest token.
    """
    examples = store(
        labelled.withColumn("example", monotonically_increasing_id()), "examples"
    )
    total = max(examples.count(), 1)
    min_count = max(min_examples, math.ceil(min_support * total), 1)
    is_frequent = col("blocks") >= min_count
    confidence = col("blocks") / col("seen")
    meets_thresholds = is_frequent & (confidence >= min_confidence)
    vocabulary, baskets = _build_baskets(examples, is_frequent)

    # Subtract 0.5 so that rounding cannot raise the minimum count by one.
    candidates = _mine_frequent_itemsets(
        baskets, min((min_count - 0.5) / total, 1.0)
    ).filter(meets_thresholds)
    rules = store(_with_anchor_token(candidates, vocabulary), "proposed-rules")
    if not baskets.filter(_is_long_basket()).isEmpty():
        weights = count("*").alias("n_seen"), count_if("blocked").alias("n_blocks")
        weighted_baskets = store(
            baskets.groupBy("present").agg(*weights), "distinct-baskets"
        )
        levels = _grow_itemsets(
            weighted_baskets, vocabulary, is_frequent, meets_thresholds
        )
        all_rules = reduce(
            DataFrame.unionByName, levels, _recount_itemsets(rules, weighted_baskets)
        ).filter(meets_thresholds)
        rules = store(
            all_rules.withColumn("tokens", sort_array("tokens")).distinct(), "rules"
        )
    metrics = (col("blocks") / total).alias("support"), confidence.alias("confidence")
    return store(
        _drop_supersets(rules).select("tokens", *metrics, "anchor"), "rule-index"
    )


def match_rules(df: DataFrame, rules: DataFrame, salt_by: str = "present") -> DataFrame:
    """Join each row to the stored rules whose ``tokens`` are all in its ``present`` array."""
    postings = df.withColumn("anchor", explode_outer("present"))
    postings = apply_bloom_filter(postings, rules, xxhash64("anchor"))
    candidates = join_skewed(postings, rules, "anchor", salt_by)
    return candidates.filter(
        forall("tokens", lambda token: array_contains("present", token))
    )


def _is_long_basket() -> Column:
    return size("present") > SHORT_BASKET


def _build_baskets(
    examples: DataFrame, is_frequent: Column
) -> tuple[DataFrame, DataFrame]:
    """Return frequent tokens with counts, and each example's ``present`` basket, rarest first."""
    occurrences = examples.select(
        "example", "blocked", explode_outer("tokens").alias("token")
    )
    counts = count("*").alias("seen"), count_if("blocked").alias("blocks")
    token_counts = occurrences.groupBy("token").agg(*counts)
    vocabulary = store(token_counts.filter(is_frequent).dropna(), "vocabulary")
    with_counts = join_skewed(
        occurrences, vocabulary, "token", "example", token_counts.drop("blocks"), "left"
    )
    ranked = sort_array(collect_list(when(col("seen") > 0, struct("seen", "token"))))
    baskets = with_counts.groupBy("example", "blocked").agg(
        ranked.token.alias("present")
    )
    return vocabulary, store(baskets.drop("example"), "baskets")


def _mine_frequent_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Run FP-growth and return each itemset's total count and blocked count."""
    label = when(col("blocked"), lit([_BLOCKED_LABEL])).otherwise(array())
    # Keep long baskets as empty arrays so that support remains a fraction of all examples.
    items = when(_is_long_basket(), array()).otherwise(concat("present", label))
    model = FPGrowth(minSupport=min_support).fit(baskets.select(items.alias("items")))
    tokens = sort_array(array_remove("items", _BLOCKED_LABEL)).alias("tokens")
    blocked_count = F.max(
        when(array_contains("items", _BLOCKED_LABEL), col("freq"))
    ).alias("blocks")
    return model.freqItemsets.groupBy(tokens).agg(
        F.max("freq").alias("seen"), blocked_count
    )


def _with_anchor_token(itemsets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    ranks = vocabulary.select("token", struct("seen", "token").alias("rank"))
    ranked_tokens = itemsets.withColumn("token", explode("tokens")).join(ranks, "token")
    return ranked_tokens.groupBy(*itemsets.columns).agg(
        F.min("rank").token.alias("anchor")
    )


def _recount_itemsets(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Recompute the counts of stored itemsets over all weighted baskets."""
    itemsets = itemsets.drop("seen", "blocks")
    sums = F.sum("n_seen").alias("seen"), F.sum("n_blocks").alias("blocks")
    return match_rules(baskets, itemsets).groupBy(*itemsets.columns).agg(*sums)


def _grow_itemsets(
    baskets: DataFrame,
    vocabulary: DataFrame,
    is_frequent: Column,
    meets_thresholds: Column,
) -> Iterator[DataFrame]:
    """Yield counted candidates for the minimal rules of long blocked baskets, level by level.

    An itemset is not extended once it meets the thresholds. It is pruned if its last token excluded
    no allowed example, since any rule with that prefix would also qualify without that token.
    """
    long_baskets = baskets.filter(_is_long_basket() & (col("n_blocks") > 0))
    allowed_count = col("seen") - col("blocks")
    last_position = array_position("present", element_at("tokens", -1)).cast("int")
    next_token = explode(F.slice("present", last_position + 1, size("present"))).alias(
        "token"
    )
    singleton_columns = array("token").alias("tokens"), col("token").alias("anchor")
    level = vocabulary.select(*singleton_columns, "seen", "blocks")
    yield level
    while not level.filter(~meets_thresholds).isEmpty():
        matches = match_rules(long_baskets, level.filter(~meets_thresholds))
        extensions = matches.select(
            "tokens", "anchor", allowed_count.alias("allowed_before"), next_token
        )
        candidates = extensions.withColumn(
            "tokens", array_append("tokens", col("token"))
        ).drop("token")
        counted = _recount_itemsets(
            store(candidates.distinct(), "longer-sets"), baskets
        )
        viable_candidates = counted.filter(
            is_frequent & (allowed_count < col("allowed_before"))
        )
        level = store(viable_candidates.drop("allowed_before"), "counted-sets")
        yield level


def _drop_supersets(rules: DataFrame) -> DataFrame:
    # Most supersets extend another rule by one token, so an equi-join removes them first.
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    parents = rules.select(
        col("tokens").alias("extension"), explode(subsets).alias("tokens")
    )
    extensions = (
        parents.join(rules, "tokens", "left_semi").select("extension").toDF("tokens")
    )
    remaining = store(rules.join(extensions, "tokens", "left_anti"), "short-rules")
    subset_matches = match_rules(remaining.select("tokens").toDF("present"), remaining)
    supersets = (
        subset_matches.filter(size("tokens") < size("present"))
        .select("present")
        .toDF("tokens")
    )
    return remaining.join(supersets, "tokens", "left_anti")

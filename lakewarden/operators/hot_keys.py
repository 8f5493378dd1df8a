"""Skew-aware lookup join for unaggregated rows that may contain hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lakewarden.operators.joins import lookup
from lakewarden.operators.ordering import Ordering


def lookup_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    ordering: Ordering | None = None,
) -> DataFrame:
    """Join like ``lookup``, using a broadcast join for hot keys to avoid shuffling their rows.

    Spark detects skew by compressed size, so it misses keys whose rows are nearly identical.
    Instead, ``df``, which should be cheap to read, is sampled for keys that exceed one task's share
    of rows. There is at most about one hot key per task, and ``lookup_df`` has one row per key, so
    the broadcast stays small. Pass an ``ordering`` of ``df`` by the join keys to skip sampling.
    """
    ordering = ordering or Ordering.of(df, keys, keys)
    if not ordering.cuts:
        return lookup(df, lookup_df, keys, how)
    is_hot = ordering.in_cut_group()
    hot_df = lookup(df.filter(is_hot), broadcast(lookup_df.filter(is_hot)), keys, how)
    return lookup(df.filter(~is_hot), lookup_df, keys, how).unionByName(hot_df)

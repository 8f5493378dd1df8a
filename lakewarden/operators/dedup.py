"""Skew-tolerant deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    isnotnull,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DateType, NumericType, TimestampType

from lakewarden.operators.ordering import Ordering

_FIXED_WIDTH_TYPES = (NumericType, DateType, TimestampType)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Keep the first row per key by the non-null ``order_by`` columns. Null is a valid key.

    With either strategy, each input partition shuffles at most one row per key.
    """
    fields = [field for field in df.schema if field.name not in keys]
    if len(order_by) == 1 and all(
        isinstance(f.dataType, _FIXED_WIDTH_TYPES) for f in fields
    ):
        # Fixed-width values allow a hash aggregate, which avoids a sort.
        agg_func = max_by if descending else min_by
        agg_exprs = [
            agg_func(field.name, order_by[0]).alias(field.name) for field in fields
        ]
        return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
    # Spark plans this filter as a window group limit and also applies it before the shuffle.
    window = Window.partitionBy(*keys).orderBy(
        *map(desc if descending else asc, order_by)
    )
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key by the non-null ``order_by`` columns."""
    return keep_first(df, keys, order_by, descending=True)


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    ordering: Ordering | None = None,
) -> DataFrame:
    """Add ``is_repeat``, false for exactly one row per key: one with the lowest ``order_by``.

    Hot keys, detected by sampling, cannot be range-partitioned because their rows may be identical.
    Their rows are first ranked within each input partition, and only the top row from each is
    ranked in a single task. Pass an ``ordering`` on a subset of the keys to avoid sampling again.
    """

    def is_duplicate(*extra_keys: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*keys, *extra_keys).orderBy(*order_by))
            > 1
        )

    ordering = ordering or Ordering.of(df, keys, order_by)
    regular_df = df.filter(~ordering.in_cut_group()).withColumn(
        "is_repeat", is_duplicate()
    )
    if not ordering.cuts:
        return regular_df
    hot_df = (
        df.filter(ordering.in_cut_group())
        .withColumn("_origin", spark_partition_id())
        .withColumn("_beaten_in", when(is_duplicate("_origin"), col("_origin")))
        .withColumn("is_repeat", isnotnull("_beaten_in") | is_duplicate("_beaten_in"))
    )
    return regular_df.unionByName(hot_df.drop("_origin", "_beaten_in"))


def drop_singleton_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key occurs only once. Rows with hot keys bypass the shuffle."""
    is_hot = Ordering.of(df, keys, keys).in_cut_group()
    counted = df.filter(~is_hot).withColumn(
        "_rows", count("*").over(Window.partitionBy(*keys))
    )
    return counted.filter(col("_rows") > 1).drop("_rows").unionByName(df.filter(is_hot))

"""Exact distinct counts per group, with bounded task sizes."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, xxhash64
from pyspark.sql.types import DoubleType, FloatType

from lakewarden.operators.joins import lookup
from lakewarden.operators.ordering import Ordering

ROWS_PER_TASK = 500_000


def with_distinct_counts(
    groups: DataFrame, df: DataFrame, key: str, count_specs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add distinct counts of ``df`` per ``key`` to ``groups``.

    ``count_specs`` maps each output column to the columns to count. Combining ``count_distinct``
    with other aggregates makes each scan task hold every aggregation buffer per distinct value.
    Instead, only the values are shuffled, into a partition count that scales with the input.
    """
    if not count_specs:
        return groups
    size = df.count()
    num_tasks = max(
        size // ROWS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    for name, columns in count_specs.items():
        value_cols = [
            _normalize_grouping_key(df, col).alias(f"_value_{col}") for col in columns
        ]
        values = df.filter(reduce(and_, map(isnotnull, columns))).select(
            key, *value_cols
        )
        distinct = (
            _deduplicate_hot_values(values, size)
            .repartition(num_tasks, *values.columns)
            .distinct()
        )
        counts = distinct.groupBy(key).agg(count("*").alias(name))
        groups = lookup(groups, counts, [key]).fillna(0, [name])
    return groups


def _normalize_grouping_key(df: DataFrame, column: str) -> Column:
    """Cast floats to strings, normalizing -0.0, since grouping by floats adds a shuffle."""
    if isinstance(df.select(column).schema[0].dataType, DoubleType | FloatType):
        return (F.col(column) + 0.0).cast("string")
    return F.col(column)


def _deduplicate_hot_values(values: DataFrame, size: int) -> DataFrame:
    """Deduplicate only the values frequent enough to overload a task."""
    hashed = values.withColumn("_hash", xxhash64(*values.columns))
    ordering = Ordering.of(hashed, ["_hash"], ["_hash"], size)
    if not ordering.cuts:
        return values
    is_hot = ordering.in_cut_group()
    return hashed.filter(~is_hot).union(hashed.filter(is_hot).distinct()).drop("_hash")

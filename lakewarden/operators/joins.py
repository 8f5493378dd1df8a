"""Skew-tolerant joins and size-checked broadcasts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lakewarden.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 32

# Key sets up to this size are inlined as an IN filter, which enables data skipping.
MAX_LISTED_KEY_BYTES = 2**13

RowFilter = Callable[[DataFrame], DataFrame]


def lookup(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``table`` with one row per key, using null-safe equality.

    Adaptive query execution broadcasts the table if it is small at runtime, and otherwise splits
    skewed partitions. Splitting requires that both sides come directly from a shuffle and that
    nothing downstream depends on the join's partitioning. A regular join to an aggregate on the
    same keys violates the first condition; a null-safe join partitions on its own expressions and
    therefore satisfies both.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_skewed(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    key_counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join a stored ``table`` if it is small enough; otherwise use ``salted_join``."""
    if is_small(table):
        return df.join(broadcast(table), key, how)
    return salted_join(df, table, key, salt_by, key_counts, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    key_counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join with the hot keys of ``df`` spread across tasks, regardless of Spark settings.

    Rows with the most frequent keys, including null, are salted by their ``salt_by`` column, and
    the table's rows for those keys are replicated once per salt. ``key_counts`` has one row per key
    with its row count, and is computed from ``df`` if omitted.
    """
    salt_col, num_salts_col, hot_key_col = (
        unique_column_name(df, name) for name in ("_salt", "_salts", "_hot_key")
    )
    key_counts = (df.groupBy(key).count() if key_counts is None else key_counts).toDF(
        hot_key_col, "size"
    )
    required_salts = least(
        ceil(col("size") / ROWS_PER_SALT), lit(get_shuffle_partitions(df.sparkSession))
    )
    ranked_keys = key_counts.filter(col("size") > ROWS_PER_SALT).orderBy(
        desc("size"), hot_key_col
    )
    hot_keys = broadcast(
        ranked_keys.limit(MAX_HOT_KEYS).select(
            hot_key_col, required_salts.alias(num_salts_col)
        )
    )

    def with_salt(side_df: DataFrame, value: Column) -> DataFrame:
        joined_df = side_df.join(
            hot_keys, col(key).eqNullSafe(col(hot_key_col)), "left"
        )
        return joined_df.withColumn(salt_col, value).drop(hot_key_col, num_salts_col)

    num_salts = coalesce(num_salts_col, lit(1))
    # Include the input partition ID in the salt so that exact duplicates are distributed too.
    salted_df = with_salt(df, pmod(xxhash64(salt_by, spark_partition_id()), num_salts))
    replicated_df = with_salt(
        table, explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def build_key_filter(keys_df: DataFrame) -> RowFilter:
    """Return a function that filters rows to the keys in a stored, single-column table.

    Use it to select a small batch's rows from a large table. Small key sets become an IN filter
    that enables data skipping, larger ones are broadcast, and only those too large to broadcast
    cause the table to be shuffled.
    """
    (key,), size_bytes = keys_df.columns, measure(keys_df)
    if size_bytes <= MAX_LISTED_KEY_BYTES:
        values = {value for (value,) in keys_df.collect()}
        in_filter = col(key).isin(sorted(values - {None}))
        return lambda df: df.filter(
            in_filter | isnull(key) if None in values else in_filter
        )
    table = (
        broadcast(keys_df) if size_bytes <= MAX_BROADCAST_BYTES else keys_df.distinct()
    )
    return lambda df: lookup(df, table, [key], "left_semi")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return an upper estimate of each row's size in a hash table, in bytes."""
    return sum(
        _estimate_value_bytes(col(f"`{field.name}`"), field.dataType)
        for field in table.schema
    )


def measure(table: DataFrame) -> int:
    """Return the sum of ``estimate_row_bytes`` over the whole table."""
    return table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0


def is_small(table: DataFrame) -> bool:
    """Scan the table to check whether its estimated size is at most ``MAX_BROADCAST_BYTES``."""
    return measure(table) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialized table if it is small enough.

    Spark estimates a checkpoint's size from its source plan. This greatly overestimates an
    aggregate of a large table, so Spark would shuffle the other side of the join before learning
    the actual size.
    """
    return broadcast(table) if is_small(table) else table


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    base_bytes = lit(16).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return base_bytes + zeroifnull(octet_length(value))
    if isinstance(kind, StructType):
        return base_bytes + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        total_bytes = aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return coalesce(total_bytes, base_bytes)
    return base_bytes

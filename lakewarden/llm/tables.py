"""Helpers for materializing intermediate tables and joining results back to their source rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from lakewarden.operators.joins import broadcast_if_small, unique_column_name
from lakewarden.session import scratch_path

# Maximum number of (cell, bitmask) rows in a Bloom filter, regardless of the number of keys.
BLOOM_FILTER_CELLS = 2**21


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` in shared scratch storage so that it survives executor loss."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_struct_fields(df: DataFrame, struct_col: Column, **aliases: str) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.fieldNames()
    return df.withColumns({aliases.get(f, f): col(temp_col)[f] for f in fields}).drop(
        temp_col
    )


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a compact (id, content hash) key that distinguishes rows with null or duplicate ids."""
    return struct(col(id_col).alias("id"), xxhash64(*content_cols).alias("content"))


def join_by_row_key(
    df: DataFrame, join_key: Column, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a materialized table of (``row_key``, result) back to its source rows.

    Returns the joined DataFrame and the name of the added column. If ``results`` is small enough,
    it is broadcast to avoid shuffling ``df``.
    """
    key_col = unique_column_name(df, "row_key")
    result_col = unique_column_name(df, "finding")
    results = broadcast_if_small(results.toDF(key_col, result_col))
    return df.join(results, join_key == col(key_col), "left").drop(key_col), result_col


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, key_hash: Column
) -> DataFrame:
    """Keep the rows whose 64-bit ``key_hash`` occurs in ``build_df``, plus some false positives.

    Use this to prefilter ``df`` before a join without shuffling it. ``build_df`` is broadcast as a
    blocked Bloom filter, in which each key sets three bits of one cell.
    """
    cell = pmod(shiftright(key_hash, 18), lit(BLOOM_FILTER_CELLS))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    one = lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_filter = build_df.groupBy(cell.alias("_cell")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (cell == col("_cell")) & (mask.bitwiseAND(col("_bits")) == mask)
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")

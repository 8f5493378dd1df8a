"""Transform orders from bronze to silver to gold, and report the rows that cleaning rejects."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    btrim,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    lower,
    min_by,
    nullifzero,
    row_number,
    when,
)

from lakewarden.functions.numbers import (
    round_to_cents,
    is_finite,
    is_valid_amount,
    money_average,
    to_money,
)
from lakewarden.operators.dedup import drop_singleton_keys, keep_first, flag_duplicates
from lakewarden.operators.ordering import Ordering
from lakewarden.schemas import ORDER_VALUES

RUN_ORDER_KEY = ["run_id", "order_id"]


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Build silver by keeping the first record per run and order, if its amount is valid.

    Deduplication happens before validation, so an order with an invalid first record is dropped
    even if a later duplicate is valid. ``find_conflicting_duplicates`` reports these orders.
    """
    return keep_first(bronze, RUN_ORDER_KEY, ["seq"]).filter(
        is_valid_amount(col("amount"))
    )


def is_clean(run_keys: Sequence[str]) -> Column:
    """Return the ``clean_orders`` predicate for rows partitioned into runs by ``run_keys``."""
    window = Window.partitionBy(*run_keys, "order_id").orderBy(asc_nulls_last("seq"))
    return (row_number().over(window) == 1) & is_valid_amount(col("amount"))


def clean_run(bronze: pa.Table, now: datetime) -> pa.Table:
    """Apply the ``clean_orders`` logic to a complete in-memory run and add ``ingested_at``."""
    sorted_table = bronze.sort_by("seq")
    order_ids = sorted_table["order_id"]
    deduplicated = sorted_table.take(
        pc.index_in(order_ids.unique(), order_ids, skip_nulls=False)
    )
    amounts = deduplicated["amount"].to_numpy()
    silver = deduplicated.filter((amounts > 0) & (amounts < math.inf))
    ingested_at = pa.scalar(now.astimezone(UTC), pa.timestamp("us", "UTC"))
    return silver.append_column("ingested_at", pa.repeat(ingested_at, len(silver)))


def deduplicate_hot_orders(
    bronze: DataFrame, large_runs: DataFrame, size: int
) -> DataFrame:
    """Keep only the first record of orders with enough duplicates to overload a task.

    Other orders pass through unchanged. ``size`` is the row count of ``bronze``. Hot keys are
    detected by sampling ``large_runs``, the rows of its large runs.
    """
    ordering = Ordering.of(large_runs, RUN_ORDER_KEY, RUN_ORDER_KEY, size)
    if not ordering.cuts:
        return bronze
    is_hot_key = ordering.in_cut_group()
    return bronze.filter(~is_hot_key).union(
        keep_first(bronze.filter(is_hot_key), RUN_ORDER_KEY, ["seq"])
    )


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Build silver with only each order's keys, date and amount, for cheaper deduplication."""
    return clean_orders(bronze.select(*RUN_ORDER_KEY, "seq", "sale_date", "amount"))


def add_audit_timestamp(df: DataFrame, column: str, now: datetime) -> DataFrame:
    """Add the job timestamp as an audit column, so retried tasks write the same value."""
    return df.withColumn(column, lit(now))


def compute_daily_sums(silver: DataFrame) -> DataFrame:
    """Compute order count and revenue per run and sale date, without a money overflow check."""
    return silver.groupBy("run_id", "sale_date").agg(
        count("*").alias("total_orders"),
        F.sum(round_to_cents(col("amount"))).alias("total_amount"),
    )


def compute_daily_totals(silver: DataFrame) -> DataFrame:
    """Build gold: order count, revenue and average order value per run and sale date."""
    return with_money_columns(compute_daily_sums(silver))


def compute_requested_totals(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Return gold totals joined to their run requests, excluding null sale dates.

    Other runs are filtered out before the cast to money, so they cannot cause an overflow.
    """
    return with_money_columns(
        compute_daily_sums(silver.filter(isnotnull("sale_date"))).join(
            requests, "run_id"
        )
    )


def with_money_columns(daily_sums: DataFrame) -> DataFrame:
    """Cast ``total_amount`` to money and add ``avg_amount``, which is null for days with no orders."""
    avg_amount = money_average(col("total_amount"), nullifzero("total_orders"))
    totals = daily_sums.withColumn("total_amount", to_money(col("total_amount")))
    return totals.withColumn("avg_amount", avg_amount)


def mart_rows(silver: DataFrame, now: datetime) -> DataFrame:
    """Build mart rows from one run's silver orders, excluding null sale dates."""
    return build_mart_from_sums(compute_daily_sums(silver), now)


def build_mart_from_sums(daily_sums: DataFrame, now: datetime) -> DataFrame:
    """Build mart rows from one run's ``compute_daily_sums`` output."""
    return add_audit_timestamp(
        with_money_columns(daily_sums.filter(isnotnull("sale_date"))).drop("run_id"),
        "updated_at",
        now,
    )


def find_rejected_orders(bronze: DataFrame) -> DataFrame:
    """Return every bronze row excluded from silver, with its rejection ``reason``."""
    amount = col("amount")
    reason = (
        when(col("is_repeat"), "duplicate")
        .when(amount.isNull(), "amount_null")
        .when(~is_finite(amount), "amount_not_finite")
        .when(amount <= 0, "amount_not_positive")
    )
    flagged_df = flag_duplicates(bronze, RUN_ORDER_KEY, ["seq"]).withColumn(
        "reason", reason
    )
    return flagged_df.filter(isnotnull("reason")).drop("is_repeat")


def find_conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """Find orders whose duplicates within a run have different values.

    ``lost`` is true if the first record has an invalid amount but a later one has a valid amount.
    """
    # Most orders have no duplicates, so only a small subset reaches the aggregations.
    variants = (
        drop_singleton_keys(bronze.filter(isnotnull("order_id")), RUN_ORDER_KEY)
        .groupBy(*RUN_ORDER_KEY, *ORDER_VALUES)
        .agg(count_distinct("seq").alias("copies"), F.min("seq").alias("first_seq"))
    )
    is_valid = is_valid_amount(col("amount")).eqNullSafe(True)
    return (
        variants.groupBy(*RUN_ORDER_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            F.min("first_seq").alias("first_seq"),
            (bool_or(is_valid) & ~min_by(is_valid, "first_seq")).alias("lost"),
        )
        .filter(col("variants") > 1)
    )


def lookalike_orders(silver: DataFrame) -> DataFrame:
    """Find silver orders within a run whose IDs differ only in case or surrounding whitespace.

    Deduplication matches IDs exactly, so gold counts each variant. ``surplus_amount`` is the
    revenue that the variants after the first add to the run.
    """
    normalized_id = lower(btrim("order_id", lit(" \t\r\n")))
    amount = round_to_cents(col("amount"))
    return (
        silver.filter(isnotnull("order_id"))
        .groupBy("run_id", normalized_id.alias("plain_id"))
        .agg(
            count("*").alias("spellings"),
            F.min("seq").alias("first_seq"),
            (F.sum(amount) - min_by(amount, "seq")).alias("surplus_amount"),
        )
        .filter(col("spellings") > 1)
        .withColumn("surplus_amount", to_money(col("surplus_amount")))
    )

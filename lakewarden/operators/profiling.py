"""Profile order data to guide the choice of data quality checks and thresholds."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    length,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from lakewarden.functions.numbers import is_finite, to_money
from lakewarden.functions.times import utc_date
from lakewarden.operators.refine import compute_daily_sums
from lakewarden.schemas import DATE, ORDER, TEXT

# A run is expected to contain orders from its run date and the previous six days.
EXPECTED_DAYS = 7

# 2**14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def profile_columns(orders: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, min, max and mean per run and order column.

    Min, max and mean use string lengths, epoch days for dates, and finite values for numbers.
    Columns are aggregated separately, so each scan reads one column and shuffles its distinct values.
    """
    return reduce(
        DataFrame.unionByName,
        (_profile_column(orders, field) for field in ORDER.fields),
    )


def _profile_column(orders: DataFrame, field: StructField) -> DataFrame:
    numeric_value = {TEXT: length, DATE: unix_date}.get(field.dataType, col)(field.name)
    finite_value = when(is_finite(numeric_value), numeric_value.cast("double"))
    row_count = col("count")
    frequencies = orders.groupBy("run_id", field.name).count()
    return frequencies.groupBy("run_id").agg(
        lit(field.name).alias("column_name"),
        F.sum(row_count).alias("row_count"),
        F.sum(when(isnull(field.name), row_count).otherwise(0)).alias("nulls"),
        count(field.name).alias("distinct_values"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        (
            F.sum(finite_value * row_count)
            / F.sum(when(finite_value.isNotNull(), row_count))
        ).alias("mean_value"),
    )


def summarize_lateness(
    requests: DataFrame, silver: DataFrame, window_days: int = EXPECTED_DAYS
) -> DataFrame:
    """Summarize each run's order count and revenue by timing: on time, late, future or undated."""
    age_days = datediff("run_date", "sale_date")
    timing = (
        when(age_days.isNull(), "undated")
        .when(age_days < 0, "future")
        .when(age_days < window_days, "on_time")
        .otherwise("late")
    )
    run_dates = requests.select("run_id", utc_date("requested_at").alias("run_date"))
    return (
        compute_daily_sums(silver)
        .join(run_dates, "run_id")
        .groupBy("run_id", timing.alias("timing"))
        .agg(
            F.sum("total_orders").alias("orders"),
            to_money(F.sum("total_amount")).alias("total_amount"),
            F.max(age_days).alias("max_age_days"),
        )
    )


def estimate_customers(
    orders: DataFrame, window_days: int = EXPECTED_DAYS
) -> DataFrame:
    """Estimate distinct customers per sale date and per trailing week.

    Orders are read once into one HyperLogLog sketch per day; weekly estimates union those sketches.
    """
    # Hash the IDs first because the sketch would ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_PRECISION)
    daily_sketches = (
        orders.filter(isnotnull("sale_date") & isnotnull("customer_id"))
        .groupBy("sale_date")
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn("days_later", explode(lit(list(range(window_days)))))
        .groupBy(date_add("sale_date", "days_later").alias("sale_date"))
        .agg(
            F.max(when(is_same_day, col("row_count"))).alias("row_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "day_customers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_customers"),
        )
        .filter(isnotnull("row_count"))
    )


def estimate_amount_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order amounts, per run and overall."""
    quantiles = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    level = when(grouping("run_id") == 0, "run").otherwise("all")
    return (
        silver.rollup("run_id")
        .agg(
            level.alias("level"),
            count("*").alias("orders"),
            quantiles.alias("quantiles"),
        )
        .select(
            "level",
            "run_id",
            "orders",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )

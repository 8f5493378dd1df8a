"""Queries that validate, profile and compare orders across runs."""

from pyspark.sql import DataFrame, SparkSession

from lakewarden.jobs.quality import record_checks
from lakewarden.operators import comparison, profiling, refine
from lakewarden.plans.workspace import Workspace
from lakewarden.schemas import (
    CHECK_SPECS,
    QUALITY_RESULTS,
    RAW_ORDERS,
    RUN_EVENTS,
    RUN_REQUESTS,
)
from lakewarden.sources.inputs import read_table, read_tables


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows dropped during cleaning and return each with its rejection reason.

    Rejected and silver rows add up to bronze, so every row is accounted for.
    """
    rejected = refine.find_rejected_orders(read_table(spark, data_dir, RAW_ORDERS))
    quarantine = Workspace(spark).store(rejected, "quarantine")
    return quarantine.select("seq", "run_id", "order_id", "reason")


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting duplicates in a run and flag if cleaning drops a valid row.

    For these orders, keeping the first row during deduplication affects revenue.
    """
    return refine.find_conflicting_duplicates(read_table(spark, data_dir, RAW_ORDERS))


def lookalike_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders overcounted in gold because their IDs differ only in case or padding.

    The overcount indicates whether source IDs need normalizing.
    """
    return refine.lookalike_orders(
        refine.clean_sales(read_table(spark, data_dir, RAW_ORDERS))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order column per run: nulls, distinct values, range and mean.

    Use these statistics as a starting point for new check thresholds.
    """
    return profiling.profile_columns(read_table(spark, data_dir, RAW_ORDERS))


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's delivered row count with the count recorded by its last success.

    A mismatch means rows arrived after the run or were lost.
    """
    tables = read_tables(spark, data_dir, RUN_REQUESTS, RAW_ORDERS, RUN_EVENTS)
    return comparison.reconcile_counts(*tables)


def run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders added, removed, changed and unchanged since each DAG's previous run.

    This detects stale or fully restated feeds even when row counts look normal.
    """
    requests, orders = read_tables(spark, data_dir, RUN_REQUESTS, RAW_ORDERS)
    return comparison.diff_consecutive_runs(requests, refine.clean_orders(orders))


def order_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's clean orders and revenue inside and outside the expected date window.

    The window is seven days. Orders outside it affect dates that were considered final.
    """
    requests, orders = read_tables(spark, data_dir, RUN_REQUESTS, RAW_ORDERS)
    return profiling.summarize_lateness(requests, refine.clean_sales(orders))


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each run's amount distribution relative to its DAG's previous run.

    Row counts alone cannot reveal an incorrect currency or unit.
    """
    requests, orders = read_tables(spark, data_dir, RUN_REQUESTS, RAW_ORDERS)
    return comparison.drift_between_runs(requests, refine.clean_sales(orders))


def mart_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each sale date to its source runs and rows, and the run whose totals take precedence.

    Use this to investigate a date with unexpected totals.
    """
    requests, orders = read_tables(spark, data_dir, RUN_REQUESTS, RAW_ORDERS)
    return comparison.trace_sale_dates(requests, orders, refine.clean_sales(orders))


def linked_run_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of runs linked by shared orders, directly or transitively.

    Runs in a component must be corrected together, and their totals must never be summed.
    """
    return comparison.group_linked_runs(read_table(spark, data_dir, RAW_ORDERS))


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per sale date and per trailing week.

    This takes a single pass and reveals feeds that are missing some of their customers.
    """
    return profiling.estimate_customers(read_table(spark, data_dir, RAW_ORDERS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of clean amounts, per run and overall.

    Use these to choose an upper threshold for amounts.
    """
    silver = refine.clean_sales(read_table(spark, data_dir, RAW_ORDERS))
    return profiling.estimate_amount_quantiles(silver)

"""Queries that run the sales job or one of its steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from lakewarden.functions.times import utc_now
from lakewarden.jobs.ingest import ingest_messages
from lakewarden.jobs.merges import CurrentOrders, GoldHistory, MergedMart
from lakewarden.jobs.workflow import run_and_heal
from lakewarden.operators import refine
from lakewarden.operators.messages import QUARANTINED_MESSAGES
from lakewarden.operators.schedule import last_request
from lakewarden.operators.synthetic import generate_sample_orders
from lakewarden.plans.workspace import Workspace
from lakewarden.schemas import (
    DAILY_MART,
    FINAL_STATUSES,
    HEALING_ACTIONS,
    ORDER,
    ORDER_MESSAGES,
    QUALITY_RESULTS,
    RAW_ORDERS,
    RUN_EVENTS,
    RUN_REQUESTS,
)
from lakewarden.session import materialize
from lakewarden.sources.database import Database, DatabaseTable, resolve_database
from lakewarden.sources.inputs import read_table, read_tables
from lakewarden.sources.lake import RunSet, count_by_run


def run_scan(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write all runs to bronze and read back one run's partition, by default the largest.

    The cost of reading a run should scale with that run's size rather than the whole lake's.
    """
    orders = read_table(spark, data_dir, RAW_ORDERS)
    bronze = Workspace(spark, root).warehouse().bronze
    row_counts = count_by_run(orders)
    bronze.replace(orders, RunSet.of(row_counts, "count"))
    if run_id is not None:
        return bronze.read_run(run_id)
    return bronze.read(RunSet.of(row_counts.orderBy(desc("count"), "run_id").limit(1)))


def daily_sales_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue and average order value per run and sale date.

    These are the totals that each run would publish.
    """
    return refine.compute_daily_totals(
        refine.clean_sales(read_table(spark, data_dir, RAW_ORDERS))
    )


def mart_database_publish(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite the database mart with the latest run's totals and read it back.

    The overwrite is atomic for readers and preserves the table's key and column types.
    """
    requests, orders, old_mart = read_tables(
        spark, data_dir, RUN_REQUESTS, RAW_ORDERS, DAILY_MART
    )
    is_last_run = col("run_id") == last_request(requests).select("run_id").scalar()
    with resolve_database(spark, database) as target_db:
        mart = DatabaseTable(target_db, DAILY_MART)
        mart.replace(old_mart)
        mart.replace(
            refine.mart_rows(refine.clean_sales(orders.filter(is_last_run)), utc_now())
        )
        return materialize(mart.read())


def mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs into the existing mart by sale date and report each date's source run.

    A run covers about a week, so a full overwrite would drop all earlier dates.
    """
    requests, orders, old_mart = read_tables(
        spark, data_dir, RUN_REQUESTS, RAW_ORDERS, DAILY_MART
    )
    mart = MergedMart(spark, Workspace(spark).path("merged_mart"))
    mart.start_from(old_mart)
    mart.merge(requests, refine.clean_sales(orders))
    return mart.table.read().drop("updated_at", "source_requested_at")


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each DAG's daily totals, with the run that introduced it.

    Use this to audit changes to a date's totals over time.
    """
    requests, orders = read_tables(spark, data_dir, RUN_REQUESTS, RAW_ORDERS)
    history = GoldHistory(spark, Workspace(spark).path("gold_history"))
    history.merge(requests, refine.clean_sales(orders))
    return history.table.read()


def orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge silver data from all runs and return the current state of each order.

    Runs overlap, so only this table can be used to count orders across runs without duplicates.
    """
    requests, orders = read_tables(spark, data_dir, RUN_REQUESTS, RAW_ORDERS)
    current_orders = CurrentOrders(spark, Workspace(spark).path("current_orders"))
    current_orders.merge(requests, refine.clean_orders(orders))
    return current_orders.table.read().drop("first_requested_at", "last_requested_at")


def order_ingest(
    spark: SparkSession, data_dir: str, run_id: str = "manual__messages"
) -> DataFrame:
    """Validate order messages, route each to bronze or quarantine, and return the outcomes.

    Invalid messages neither block ingestion nor get dropped silently.
    """
    workspace = Workspace(spark)
    messages = read_table(spark, data_dir, ORDER_MESSAGES)
    bronze = workspace.warehouse().bronze
    quarantine = workspace.table(QUARANTINED_MESSAGES)
    validated = ingest_messages(messages, run_id, bronze, quarantine)
    return validated.select("message_id", "outcome", *ORDER.columns)


def synthetic_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic synthetic orders for each requested run, seeded by its date.

    Use this to try out and load-test the jobs before a real feed is available.
    """
    return generate_sample_orders(read_table(spark, data_dir, RUN_REQUESTS))

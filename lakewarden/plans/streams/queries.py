"""Queries that stream all available input and return the job's stored output.

When called again with the same ``work_dir``, a query resumes from its checkpoint and processes only
new files. Without a ``work_dir``, it starts from the beginning in a new scratch directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakewarden.jobs.healer import Healer
from lakewarden.operators.runs import summarize_workflow
from lakewarden.plans.workspace import Workspace
from lakewarden.schemas import (
    DAILY_MART,
    HEALING_ACTIONS,
    LEDGERS,
    ORDER_MESSAGES,
    QUALITY_RESULTS,
    RAW_ORDERS,
    RUN_EVENTS,
    RUN_REQUESTS,
)
from lakewarden.sources.inputs import read_table, stream_table
from lakewarden.streaming import ledgers
from lakewarden.streaming.healing import DeadlineWatch, heal_continuously
from lakewarden.streaming.orders import LiveMart
from lakewarden.streaming.sales import process_request_stream


def stream_healing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Heal failed checks as their results arrive, and return the recorded actions.

    Unlike a sweep, this has no run limit and also handles a run's subsequent failures.
    """
    workspace = Workspace(spark, work_dir)
    healer = Healer(workspace.ledger(HEALING_ACTIONS))
    results = stream_table(spark, data_dir, QUALITY_RESULTS)
    existing_actions = read_table(spark, data_dir, HEALING_ACTIONS)
    heal_continuously(
        results, healer, workspace.progress(), existing_actions
    ).awaitTermination()
    return healer.actions.read().select("run_id", "action_name", "status", "details")


def stream_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ten gauges from the ledgers and return the latest snapshot.

    Each refresh reads only new rows instead of rescanning the ledgers.
    """
    workspace = Workspace(spark, work_dir)
    table = workspace.table(ledgers.LIVE_GAUGES)
    streams = [stream_table(spark, data_dir, spec) for spec in LEDGERS]
    read_mart = partial(read_table, spark, data_dir, DAILY_MART)
    ledgers.track_gauges(
        *streams, read_mart, table, workspace.progress()
    ).awaitTermination()
    return table.read().drop("ts")


def stream_order_mart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily sales from raw order messages and return the mart.

    Late-arriving messages update their sale date without a full rebuild.
    """
    workspace = Workspace(spark, work_dir)
    mart = LiveMart.open(spark, workspace.root)
    mart.follow(
        stream_table(spark, data_dir, ORDER_MESSAGES), workspace.progress()
    ).awaitTermination()
    return mart.read().drop("updated_at")


def stream_run_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each run's state from its events and return the state table.

    Consumers can look up a single row instead of scanning the ledger.
    """
    workspace = Workspace(spark, work_dir)
    table = workspace.table(ledgers.RUN_STATES)
    events = stream_table(spark, data_dir, RUN_EVENTS)
    ledgers.track_run_states(events, table, workspace.progress()).awaitTermination()
    return table.read()


def stream_check_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each check's failure rate over sliding six-hour windows, and return the table.

    Windowed rates reveal degradation that a cumulative total would hide.
    """
    workspace = Workspace(spark, work_dir)
    table = workspace.table(ledgers.CHECK_WINDOWS)
    results = stream_table(spark, data_dir, QUALITY_RESULTS)
    ledgers.track_failure_rates(results, table, workspace.progress()).awaitTermination()
    return table.read()


def stream_unhealed_failures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match the failure and action streams and return failures with no action within a minute.

    This gives early warning when the healer itself is down or lagging.
    """
    workspace = Workspace(spark, work_dir)
    monitor = DeadlineWatch.open(spark, workspace.root)
    streams = [
        stream_table(spark, data_dir, spec)
        for spec in (QUALITY_RESULTS, HEALING_ACTIONS)
    ]
    monitor.follow(*streams, workspace.progress()).awaitTermination()
    return monitor.unanswered.read()

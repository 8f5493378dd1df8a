"""Queries that record healing actions for failed checks or report on healing outcomes."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakewarden.jobs.healer import Healer
from lakewarden.operators import healing, healing_review
from lakewarden.operators.healing import ACTION_KEY
from lakewarden.plans.workspace import Workspace
from lakewarden.schemas import (
    FINAL_STATUSES,
    HEALING_ACTIONS,
    HEALING_RULES,
    LEDGERS,
    QUALITY_RESULTS,
    RUN_EVENTS,
)
from lakewarden.sources.inputs import read_table, read_tables


def heal_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heal every run in the run ledger and return the newly recorded actions.

    This is an idempotent backfill for runs that missed their healing step.
    """
    events, results = read_tables(spark, data_dir, RUN_EVENTS, QUALITY_RESULTS)
    actions = _build_healer(spark, data_dir).heal_runs(events, results)
    return actions.select(*ACTION_KEY, "details", "created_at")


def heal_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected healing actions per run and whether each is already recorded.

    Use this as a dry run to preview healing without writing anything.
    """
    events, results, actions = read_tables(spark, data_dir, *LEDGERS)
    plan = healing.mark_recorded(healing.plan_healing(events, results), actions)
    return plan.select(*ACTION_KEY, "recorded")


def heal_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one background sweep over up to ten pending runs and return their actions.

    Sweeps work in small batches to process runs that missed their healing step.
    """
    actions = _build_healer(spark, data_dir).sweep(
        read_table(spark, data_dir, QUALITY_RESULTS)
    )
    return actions.select(*ACTION_KEY, "details", "created_at")


def heal_concurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heal finished runs and the backlog concurrently, and return the appended actions.

    The workflow and background healers share a ledger without duplicating actions or IDs.
    """
    events, results, existing_actions = read_tables(spark, data_dir, *LEDGERS)
    workspace = Workspace(spark)
    ledger = workspace.ledger(HEALING_ACTIONS)
    ledger.load(existing_actions)
    last_id = ledger.last_id()
    terminal_events = events.filter(col("status").isin(*FINAL_STATUSES))
    run_healer, sweeper = (
        Healer(workspace.ledger(HEALING_ACTIONS)).as_of_now() for _ in range(2)
    )
    with ThreadPoolExecutor() as pool:
        sweep_future = pool.submit(sweeper.sweep, results, size=None)
        run_healer.heal_runs(terminal_events, results)
        sweep_future.result()
    appended = (
        ledger.read() if last_id is None else ledger.read().filter(col("id") > last_id)
    )
    return appended.drop("created_at")


def heal_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heal all pending runs using the user-defined rules table and return the actions.

    Adding an action only requires a new row, and multiple checks can map to the same action.
    """
    results, rules = read_tables(spark, data_dir, QUALITY_RESULTS, HEALING_RULES)
    return (
        _build_healer(spark, data_dir, rules)
        .sweep(results, size=None)
        .select(*ACTION_KEY, "checks")
    )


def heal_backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the backlog as repeated sweeps would, and report which sweep heals each run.

    The final wait time measures the background healer's lag.
    """
    return _build_healer(spark, data_dir).drain(
        read_table(spark, data_dir, QUALITY_RESULTS)
    )


def failed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each failed check result and whether a later attempt passed the check.

    This distinguishes transient failures from unresolved ones.
    """
    return healing_review.get_failed_results(
        read_table(spark, data_dir, QUALITY_RESULTS)
    )


def pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the healing backlog: runs with a failed check and no resolving action.

    A growing backlog means healing is falling behind.
    """
    return healing.get_backlog(
        *read_tables(spark, data_dir, QUALITY_RESULTS, HEALING_ACTIONS)
    )


def unmapped_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's failed checks that have no built-in healing rule.

    These need manual intervention, and frequent ones are candidates for a new rule.
    """
    return healing_review.find_failures_without_rule(
        read_table(spark, data_dir, QUALITY_RESULTS)
    )


def masked_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failures that sweeps skip because another action already resolved their run.

    They are excluded from the backlog and would otherwise go unnoticed.
    """
    tables = read_tables(spark, data_dir, QUALITY_RESULTS, HEALING_ACTIONS)
    return healing_review.find_masked_failures(*tables)


def time_to_heal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of failures that received an action and their latency, per check.

    This is the healer's service level indicator.
    """
    tables = read_tables(spark, data_dir, QUALITY_RESULTS, HEALING_ACTIONS)
    return healing_review.compute_healing_latency(*tables)


def healing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often a failed check passes in the DAG's next run, with and without an action.

    Similar recovery rates mean the recorded actions are not leading to fixes.
    """
    return healing_review.compute_recovery_rates(
        *read_tables(spark, data_dir, *LEDGERS)
    )


def _build_healer(
    spark: SparkSession, data_dir: str, rules: DataFrame | None = None
) -> Healer:
    """Build a healer that appends to a copy of the input action ledger."""
    ledger = Workspace(spark).ledger(HEALING_ACTIONS)
    ledger.load(read_table(spark, data_dir, HEALING_ACTIONS))
    return Healer(ledger, rules)

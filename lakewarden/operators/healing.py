"""Map failed checks to remediation actions. Healing records actions but does not repair data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    format_string,
    isnotnull,
    lit,
    try_element_at,
    when,
)

from lakewarden.functions.numbers import floor_divide
from lakewarden.operators.joins import lookup
from lakewarden.operators.ordering import number_rows
from lakewarden.schemas import FAIL, FAILED, SETTLING_STATUSES, SKIPPED, SUCCESS

# Action names: the built-in remediation per check, the prefix for checks without a rule, and
# the no-op action for runs with no failures.
REFRESH_ACTION = "gold_table_refresh_required"
BUILT_IN_RULES = {
    "gold_has_rows": REFRESH_ACTION,
    "bronze_min_records": "source_volume_alert",
}
MANUAL_REVIEW_PREFIX = "manual_review_"
NO_OP_ACTION = "quality_gate"

# Number of runs per background sweep, and the interval between sweeps.
SWEEP_SIZE = 10
SWEEP_INTERVAL = timedelta(seconds=60)

ACTION_KEY = ["run_id", "action_name", "status"]


def get_failed_checks(results: DataFrame) -> DataFrame:
    """Return one row per run and check that ever failed, even if it later passed."""
    return (
        results.filter(col("status") == FAIL)
        .groupBy("run_id", "check_name")
        .agg(count("*").alias("failures"), F.min("created_at").alias("first_failed_at"))
    )


def get_resolved_runs(actions: DataFrame) -> DataFrame:
    """Return the runs that have a successful or skipped action."""
    return (
        actions.filter(col("status").isin(*SETTLING_STATUSES))
        .select("run_id")
        .distinct()
    )


def get_pending_failures(results: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the failed checks of unresolved runs. A failed action does not resolve a run."""
    return lookup(
        get_failed_checks(results), get_resolved_runs(actions), ["run_id"], "left_anti"
    )


def get_backlog(results: DataFrame, actions: DataFrame) -> DataFrame:
    """Return one row per pending run, with counts of failed checks and failed healing actions."""
    failed_results = results.filter(col("status") == FAIL)
    failing_runs = failed_results.groupBy("run_id").agg(
        count_distinct("check_name").alias("failed_checks"),
        F.min("created_at").alias("first_failed_at"),
    )
    action_counts = actions.groupBy("run_id").agg(
        count_if(col("status").isin(*SETTLING_STATUSES)).alias("settling_actions"),
        count_if(col("status") == FAILED).alias("failed_actions"),
    )
    return (
        failing_runs.join(action_counts, "run_id", "left")
        .fillna(0, ["settling_actions", "failed_actions"])
        .filter(col("settling_actions") == 0)
        .drop("settling_actions")
    )


def get_next_sweep(
    results: DataFrame, actions: DataFrame, size: int = SWEEP_SIZE
) -> DataFrame:
    """Return the failed checks of the ``size`` pending runs with the highest ids.

    Run ids sort lexicographically, not chronologically.
    """
    run_ids = (
        get_backlog(results, actions)
        .select("run_id")
        .orderBy(desc("run_id"))
        .limit(size)
    )
    return get_failed_checks(results.join(broadcast(run_ids), "run_id", "left_semi"))


def build_sweep_schedule(
    failures: DataFrame, size: int = SWEEP_SIZE, interval: timedelta = SWEEP_INTERVAL
) -> DataFrame:
    """Assign each run to the sweep that would heal it, using one ranking instead of a loop."""
    runs = failures.groupBy("run_id").agg(count("*").alias("actions"))
    sweep_index = floor_divide(col("position") - 1, size)
    return number_rows(runs, ["run_id"], descending=True).select(
        "run_id",
        (sweep_index + 1).alias("sweep"),
        (sweep_index * int(interval.total_seconds())).alias("wait_seconds"),
        "actions",
    )


def with_action(failures: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Add each check's ``action_name`` and ``has_rule``, which is false if it needs manual review.

    ``rules`` maps ``check_name`` to ``action_name`` and replaces the built-in rules.
    """
    if rules is None:
        rule_map = create_map(
            *(lit(name) for rule in BUILT_IN_RULES.items() for name in rule)
        )
        mapped = failures.withColumn(
            "action_name", try_element_at(rule_map, "check_name")
        )
    else:
        mapped = lookup(
            failures, rules.select("check_name", "action_name"), ["check_name"]
        )
    manual_review = concat(lit(MANUAL_REVIEW_PREFIX), "check_name")
    return mapped.withColumns(
        {
            "has_rule": isnotnull("action_name"),
            "action_name": coalesce("action_name", manual_review),
        }
    )


def plan_remediations(failures: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Plan one action per run and remediation; ``checks`` counts the failed checks it covers."""
    remediations = (
        with_action(failures, rules)
        .groupBy("run_id", "action_name")
        .agg(
            count("*").alias("checks"),
            F.min("check_name").alias("check_name"),
            bool_or("has_rule").alias("has_rule"),
        )
    )
    more_checks = when(
        col("checks") > 1, format_string("and %d more", col("checks") - 1)
    )
    reason = when(col("has_rule"), "failed; a rule asks for this action.").otherwise(
        "failed and has no rule; a person should look into it."
    )
    details = concat_ws(" ", lit("Check"), "check_name", more_checks, reason)
    return remediations.select(
        "run_id",
        "action_name",
        lit(SUCCESS).alias("status"),
        details.alias("details"),
        "checks",
    )


def plan_healing(
    runs: DataFrame, results: DataFrame, rules: DataFrame | None = None
) -> DataFrame:
    """Plan the remediations for each run in ``runs``, or a no-op action if no check failed."""
    remediations = plan_remediations(get_failed_checks(results), rules)
    no_op = {
        "action_name": NO_OP_ACTION,
        "status": SKIPPED,
        "details": "None of the run's checks failed.",
        "checks": 0,
    }
    return (
        runs.select("run_id")
        .distinct()
        .join(remediations, "run_id", "left")
        .fillna(no_op)
    )


def mark_recorded(plan: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``recorded``: whether the planned action already exists in the ledger."""
    existing = actions.select(*ACTION_KEY).distinct().withColumn("recorded", lit(True))
    return plan.join(existing, ACTION_KEY, "left").fillna(False, "recorded")

"""Measure healing effectiveness: coverage gaps, latency and recovery rates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from lakewarden.functions.numbers import floor_divide
from lakewarden.functions.times import period_index, seconds_between, shift
from lakewarden.operators.healing import SWEEP_INTERVAL, get_failed_checks, with_action
from lakewarden.operators.hot_keys import lookup_skewed
from lakewarden.operators.joins import lookup
from lakewarden.operators.ordering import (
    Following,
    GroupSum,
    Ordering,
    RunningSum,
    scan,
)
from lakewarden.schemas import CHECK_STATUSES, FAIL, PASS, SETTLING_STATUSES, SUCCESS
from lakewarden.session import materialize


def get_failed_results(results: DataFrame) -> DataFrame:
    """Return every failed result, flagging whether the same run later passed that check."""
    keys = ["run_id", "check_name"]
    order = struct("created_at", "id")
    passes = (
        results.filter(col("status") == PASS)
        .groupBy(*keys)
        .agg(F.max(order).alias("last"))
    )
    return lookup_skewed(results.filter(col("status") == FAIL), passes, keys).select(
        "id",
        *keys,
        "observed_value",
        "threshold_value",
        "created_at",
        (col("last") > order).eqNullSafe(True).alias("passed_later"),
    )


def find_failures_without_rule(
    results: DataFrame, rules: DataFrame | None = None
) -> DataFrame:
    """Return failed checks with no matching rule, numbered by check name within each run."""
    unmapped = with_action(get_failed_checks(results), rules).filter(~col("has_rule"))
    ordering = Ordering.of(
        results.filter(col("status") == FAIL), ["run_id"], ["check_name"]
    )
    numbered = ordering.scan(unmapped, position=RunningSum(lit(1)))
    return numbered.select("run_id", "check_name", "position", "failures")


def find_masked_failures(
    results: DataFrame, actions: DataFrame, rules: DataFrame | None = None
) -> DataFrame:
    """Return failures in resolved runs whose expected action never succeeded."""
    is_success = col("status") == SUCCESS
    successful_actions = (
        actions.filter(is_success).select("run_id", "action_name").distinct()
    )
    resolved_runs = (
        actions.filter(col("status").isin(*SETTLING_STATUSES))
        .groupBy("run_id")
        .agg(
            when(bool_or(is_success), "other_action")
            .otherwise("skipped")
            .alias("masked_by")
        )
    )
    expected = with_action(get_failed_checks(results), rules)
    unmatched = lookup(
        expected, successful_actions, ["run_id", "action_name"], "left_anti"
    )
    return lookup(unmatched, resolved_runs, ["run_id"], "inner").select(
        "run_id",
        "check_name",
        col("action_name").alias("expected_action"),
        "masked_by",
        "first_failed_at",
    )


def compute_healing_latency(
    results: DataFrame, actions: DataFrame, rules: DataFrame | None = None
) -> DataFrame:
    """Compute failure counts, healed counts and exact latency percentiles per check."""
    failures = with_action(get_failed_checks(results), rules)
    successes = actions.filter(col("status") == SUCCESS).select(
        "run_id", "action_name", "created_at"
    )
    delays = materialize(
        lookup(successes.distinct(), failures, ["run_id", "action_name"], "inner")
        .filter(col("created_at") >= col("first_failed_at"))
        .groupBy("run_id", "check_name")
        .agg(F.min(seconds_between("first_failed_at", "created_at")).alias("wait"))
    )
    one = lit(1)
    ranked = scan(
        delays,
        ["check_name"],
        ["wait", "run_id"],
        rank=RunningSum(one),
        n=GroupSum(one),
    )

    def percentile(percent: int) -> Column:
        nearest_rank = floor_divide(col("n") * percent + 99, 100)
        return F.max(when(col("rank") == nearest_rank, col("wait")))

    latency_stats = ranked.groupBy("check_name").agg(
        count("*").alias("healed"),
        percentile(50).alias("p50_seconds"),
        percentile(95).alias("p95_seconds"),
        F.max("wait").alias("max_seconds"),
    )
    failure_counts = failures.groupBy("check_name").agg(count("*").alias("failures"))
    return failure_counts.join(latency_stats, "check_name", "left").fillna(0, "healed")


def compute_recovery_rates(
    events: DataFrame, results: DataFrame, actions: DataFrame
) -> DataFrame:
    """Compute how often a failed check passes in the DAG's next run, with and without an action."""
    run_starts = (
        events.groupBy("run_id")
        .agg(F.min(struct("started_at", "id", "dag_id")).alias("first"))
        .select("run_id", "first.dag_id", "first.started_at")
    )
    has_action = actions.groupBy("run_id").agg(
        bool_or(col("status") == SUCCESS).alias("acted")
    )
    runs = run_starts.join(has_action, "run_id", "left").fillna(False, "acted")
    check_outcomes = (
        results.filter(col("status").isin(*CHECK_STATUSES))
        .groupBy("run_id", "check_name")
        .agg(bool_and(col("status") == PASS).alias("passed"))
    )
    with_next_outcome = scan(
        materialize(lookup(check_outcomes, runs, ["run_id"], "inner")),
        ["dag_id", "check_name"],
        ["started_at", "run_id"],
        next_passed=Following(col("passed")),
    )
    return (
        with_next_outcome.filter(~col("passed") & isnotnull("next_passed"))
        .groupBy("check_name", "acted")
        .agg(count("*").alias("cases"), count_if("next_passed").alias("recovered"))
        .withColumn("recovery_rate", col("recovered") / col("cases"))
    )


def get_failures_with_deadline(
    results: DataFrame, grace: timedelta = SWEEP_INTERVAL
) -> DataFrame:
    """Return failed results with the ``deadline`` by which an action is expected."""
    return results.filter(col("status") == FAIL).select(
        "id",
        "run_id",
        "check_name",
        col("created_at").alias("failed_at"),
        shift("created_at", grace).alias("deadline"),
    )


def flag_answered_failures(
    failures: DataFrame, actions: DataFrame, grace: timedelta = SWEEP_INTERVAL
) -> DataFrame:
    """Add ``answered``: whether the run has an action created from ``failed_at`` to ``deadline``.

    A range join would pair every failure of a run with every action. Instead, time is bucketed by
    the grace period, so each failure needs a single-row lookup. It is answered if its bucket's last
    action is at or after ``failed_at``, or the next bucket's first is at or before ``deadline``.
    """
    created_at = col("created_at")
    periods_back = col("periods_back")
    action_bounds = (
        actions.withColumn("periods_back", explode(lit([0, 1])))
        .groupBy(
            "run_id", (period_index(created_at, grace) - periods_back).alias("period")
        )
        .agg(
            F.max(when(periods_back == 0, created_at)).alias("last_in_period"),
            F.min(when(periods_back == 1, created_at)).alias("first_in_next"),
        )
    )
    is_answered = (col("last_in_period") >= col("failed_at")) | (
        col("first_in_next") <= col("deadline")
    )
    bucketed_failures = failures.withColumn("period", period_index("failed_at", grace))
    return lookup_skewed(bucketed_failures, action_bounds, ["run_id", "period"]).select(
        *failures.columns, is_answered.eqNullSafe(True).alias("answered")
    )

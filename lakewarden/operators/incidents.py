"""Detect incidents across runs: outages, failure streaks, common errors and volume anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from lakewarden.functions.numbers import floor_divide
from lakewarden.functions.text import error_signature
from lakewarden.functions.times import HOUR, period_index, period_start, seconds_between
from lakewarden.operators.hot_keys import lookup_skewed
from lakewarden.operators.joins import lookup
from lakewarden.operators.ordering import Following, RunningSum, number_rows, scan
from lakewarden.operators.runs import get_final_events
from lakewarden.schemas import CHECK_STATUSES, FAIL, FAILED, SUCCESS
from lakewarden.session import materialize

MIN_AFFECTED_DAGS = 2
BASELINE_EVENTS = 24
VOLUME_TOLERANCE = 2.0
EVENTS_PER_BLOCK = 1024


def find_outages(events: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed attempts per DAG, with the time to the next success."""
    return _find_streaks(
        get_final_events(events), ["dag_id"], "event_at", FAILED
    ).select(
        "first_id",
        "dag_id",
        col("first_failed_at").alias("began_at"),
        col("failures").alias("failed_events"),
        "runs",
        col("cleared_at").alias("recovered_at"),
        seconds_between("first_failed_at", "cleared_at").alias("recovery_seconds"),
    )


def find_failure_streaks(results: DataFrame, events: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed results per DAG and check."""
    run_dags = events.groupBy("run_id").agg(min_by("dag_id", "id").alias("dag_id"))
    check_results = results.filter(col("status").isin(*CHECK_STATUSES)).select(
        "id", "run_id", "check_name", "status", "created_at"
    )
    results_with_dag = materialize(
        lookup_skewed(check_results, run_dags, ["run_id"], "inner")
    )
    return _find_streaks(results_with_dag, ["dag_id", "check_name"], "created_at", FAIL)


def _find_streaks(
    df: DataFrame, keys: Sequence[str], time_col: str, fail_status: str
) -> DataFrame:
    """Group consecutive failures by the next non-failing row (gaps and islands)."""
    is_failure = col("status") == fail_status
    sort_key = struct(col(time_col).alias("at"), "id")
    return (
        scan(df, keys, [time_col, "id"], cleared=Following(when(~is_failure, sort_key)))
        .filter(is_failure)
        .groupBy(*keys, "cleared")
        .agg(
            F.min(sort_key)["id"].alias("first_id"),
            F.min(time_col).alias("first_failed_at"),
            F.max(time_col).alias("last_failed_at"),
            count("*").alias("failures"),
            count_distinct("run_id").alias("runs"),
        )
        .select(
            "first_id",
            *keys,
            "first_failed_at",
            "last_failed_at",
            "failures",
            "runs",
            col("cleared.at").alias("cleared_at"),
        )
    )


def find_widespread_incidents(events: DataFrame, results: DataFrame) -> DataFrame:
    """Find periods of consecutive hours in which most active DAGs failed an attempt or a check."""
    failing_runs = (
        results.filter(col("status") == FAIL)
        .select("run_id")
        .distinct()
        .withColumn("failed_a_check", lit(True))
    )
    run_hours = (
        get_final_events(events)
        .groupBy(period_index("event_at", HOUR).alias("hour"), "dag_id", "run_id")
        .agg(bool_or(col("status") == FAILED).alias("bad"))
    )
    is_failure = col("bad") | isnotnull("failed_a_check")
    flagged = materialize(
        lookup(run_hours, failing_runs, ["run_id"]).withColumn("bad", is_failure)
    )
    affected, active = count_if("bad"), count("*")
    incident_hours = materialize(
        flagged.groupBy("hour", "dag_id")
        .agg(bool_or("bad").alias("bad"))
        .groupBy("hour")
        .agg(
            ((affected >= MIN_AFFECTED_DAGS) & (affected * 2 > active)).alias(
                "troubled"
            )
        )
        .filter("troubled")
    )
    # Gaps and islands: hour minus row number is constant across consecutive hours.
    periods = number_rows(incident_hours, ["hour"]).select(
        "hour", (col("hour") - col("position")).alias("period")
    )
    return (
        lookup(flagged.filter("bad"), periods, ["hour"], "inner")
        .groupBy("period")
        .agg(
            period_start(F.min("hour"), HOUR).alias("began_at"),
            period_start(F.max("hour") + 1, HOUR).alias("ended_at"),
            count_distinct("dag_id").alias("affected_dags"),
            count_distinct("run_id").alias("affected_runs"),
        )
        .drop("period")
    )


def group_failures_by_signature(events: DataFrame) -> DataFrame:
    """Aggregate failed events by error message signature."""
    return (
        events.filter(col("status") == FAILED)
        .withColumn("signature", error_signature(col("error_message")))
        .groupBy("signature")
        .agg(
            count("*").alias("events"),
            count_distinct("run_id").alias("runs"),
            count_distinct("dag_id").alias("dags"),
            F.min("started_at").alias("first_seen_at"),
            F.max("started_at").alias("last_seen_at"),
        )
    )


def detect_volume_anomalies(
    events: DataFrame,
    window_size: int = BASELINE_EVENTS,
    tolerance: float = VOLUME_TOLERANCE,
    block_size: int = EVENTS_PER_BLOCK,
) -> DataFrame:
    """Find successful events whose input volume deviates from their DAG's rolling median.

    A volume is anomalous if it is off by more than a factor of ``tolerance``. Each DAG's events are
    numbered and partitioned into blocks. The preceding ``window_size`` events are replicated into
    each block, so its medians are exact without reading the DAG's other events.
    """
    successes = get_final_events(events).filter(
        (col("status") == SUCCESS) & isnotnull("records_in")
    )
    numbered = scan(
        successes, ["dag_id"], ["event_at", "id"], position=RunningSum(lit(1))
    )

    primary_block = floor_divide(col("position"), block_size)
    last_overlap_block = floor_divide(col("position") + window_size, block_size)
    window = (
        Window.partitionBy("dag_id", "block")
        .orderBy("position")
        .rowsBetween(-window_size, -1)
    )
    volume = col("records_in").cast("double")
    recent_volumes = col("recent")
    baseline = (
        recent_volumes[(window_size - 1) // 2] + recent_volumes[window_size // 2]
    ) / 2
    direction = (
        when(size(recent_volumes) < window_size, None)
        .when(volume * tolerance < baseline, "low")
        .when(volume > baseline * tolerance, "high")
    )
    return (
        numbered.withColumn(
            "block", explode(sequence(primary_block, last_overlap_block))
        )
        .withColumn("recent", sort_array(collect_list(volume).over(window)))
        .filter((col("block") == primary_block) & direction.isNotNull())
        .withColumns({"baseline": baseline, "direction": direction})
        .select("id", "run_id", "dag_id", "records_in", "baseline", "direction")
    )

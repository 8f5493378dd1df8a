"""Queries that report the status and history of runs and DAGs."""

from pyspark.sql import DataFrame, SparkSession

from lakewarden.operators import incidents, runs
from lakewarden.schemas import HEALING_ACTIONS, LEDGERS, QUALITY_RESULTS, RUN_EVENTS
from lakewarden.sources.inputs import read_table, read_tables


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its status, attempts, check results and actions.

    Start here when investigating a run.
    """
    return runs.build_run_overview(*read_tables(spark, data_dir, *LEDGERS))


def latest_run_by_dag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each DAG's latest finished run and the time since its last success.

    The gauges show only the latest run across all DAGs, which can hide a stalled DAG.
    """
    return runs.get_latest_run_per_dag(read_table(spark, data_dir, RUN_EVENTS))


def run_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair start and end events into attempts, with outcome and duration.

    Individual events do not record a duration, and killed attempts have no end event.
    """
    return runs.attempts(read_table(spark, data_dir, RUN_EVENTS)).drop("id")


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize success rates and durations of first attempts and retries per DAG.

    A DAG whose retries rarely succeed needs a fix rather than more retries.
    """
    return runs.summarize_attempt_outcomes(read_table(spark, data_dir, RUN_EVENTS))


def run_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attempts that started while another attempt of the same DAG was active.

    Overlapping runs race to write the mart, so the older run may overwrite newer data.
    """
    return runs.find_overlapping_attempts(read_table(spark, data_dir, RUN_EVENTS))


def schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which an hourly DAG did not start a scheduled run.

    Quality checks cannot detect runs that never started.
    """
    return runs.missed_hours(read_table(spark, data_dir, RUN_EVENTS))


def dag_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rate and volume per DAG and day, per DAG, and overall.

    This shows which DAGs are unreliable and when their problems began.
    """
    return runs.compute_reliability(read_table(spark, data_dir, RUN_EVENTS))


def rerun_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rerun candidates: runs that failed, timed out or are marked for a mart refresh.

    The healer only records required actions; use this list to trigger the reruns.
    """
    return runs.find_rerun_candidates(
        *read_tables(spark, data_dir, RUN_EVENTS, HEALING_ACTIONS)
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each DAG's consecutive failed attempts into outages and report time to recovery.

    Consecutive failures count as a single incident, measured by its duration.
    """
    return incidents.find_outages(read_table(spark, data_dir, RUN_EVENTS))


def shared_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which most DAGs had failures at the same time.

    These suggest a shared root cause in the platform rather than in an individual DAG.
    """
    return incidents.find_widespread_incidents(
        *read_tables(spark, data_dir, RUN_EVENTS, QUALITY_RESULTS)
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failure messages by signature, normalizing numbers, IDs, case and whitespace.

    This reduces thousands of distinct messages to a few root causes.
    """
    return incidents.group_failures_by_signature(
        read_table(spark, data_dir, RUN_EVENTS)
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs with input volume below half or above twice their DAG's recent median.

    A large feed can lose most of its rows and still pass the fixed minimum.
    """
    return incidents.detect_volume_anomalies(read_table(spark, data_dir, RUN_EVENTS))


def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failures per DAG and check, and when each was resolved.

    An unresolved streak indicates a persistent problem rather than noise.
    """
    return incidents.find_failure_streaks(
        *read_tables(spark, data_dir, QUALITY_RESULTS, RUN_EVENTS)
    )

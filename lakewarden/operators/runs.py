"""Query the run ledger for run and DAG state, attempts and schedule gaps.

The ledger has one row per event, not per run. An attempt writes ``running`` and later ``success``
or ``failed``, and a retry reuses the run ID. Event IDs are not chronological; they only break ties.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from lakewarden.functions.times import (
    HOUR,
    event_time,
    period_index,
    period_start,
    seconds_between,
    shift,
    utc_date,
)
from lakewarden.operators.healing import REFRESH_ACTION
from lakewarden.operators.ordering import Following, Ordering, Preceding, RunningSum
from lakewarden.schemas import (
    FAIL,
    FAILED,
    FINAL_STATUSES,
    PASS,
    RUN_STATUSES,
    RUNNING,
    SUCCESS,
)

# The timeout for each attempt, and the prefix of scheduler-generated run IDs.
RUN_TIMEOUT = timedelta(seconds=1800)
SCHEDULED_PREFIX = "scheduled__"


def get_final_events(events: DataFrame) -> DataFrame:
    """Return the ``success`` and ``failed`` events, with their event time as ``event_at``."""
    return events.filter(col("status").isin(*FINAL_STATUSES)).withColumn(
        "event_at", event_time()
    )


def latest_event(statuses: tuple[str, ...], *columns: str) -> Column:
    """Aggregate to a struct of ``event_at``, ``id`` and ``columns`` for the latest event in ``statuses``."""
    event = struct(event_time().alias("event_at"), "id", *columns)
    return F.max(when(col("status").isin(*statuses), event))


def get_current_states(events: DataFrame) -> DataFrame:
    """Return each run's latest event and attempt count. Also supports streaming DataFrames."""
    state_columns = ["dag_id", "status", "records_in", "records_out", "error_message"]
    return (
        events.filter(col("status").isin(*RUN_STATUSES))
        .groupBy("run_id")
        .agg(
            latest_event(RUN_STATUSES, *state_columns).alias("latest"),
            F.min("started_at").alias("first_started_at"),
            count_if(col("status") == RUNNING).alias("attempts"),
        )
        .select(
            "run_id",
            *(f"latest.{name}" for name in state_columns),
            "first_started_at",
            col("latest.event_at").alias("updated_at"),
            "attempts",
        )
    )


def build_run_overview(
    events: DataFrame, results: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return one row per run found in any ledger, pre-aggregating each ledger before the union."""
    status = col("status")
    last_activity_at = F.max("created_at").alias("last_activity_at")
    event_stats = events.groupBy("run_id").agg(
        latest_event(RUN_STATUSES, "dag_id", "status").alias("latest"),
        count_if(status == RUNNING).alias("attempts"),
        F.max(event_time()).alias("last_activity_at"),
    )
    check_stats = results.groupBy("run_id").agg(
        count_if(status == PASS).alias("checks_passed"),
        count_if(status == FAIL).alias("checks_failed"),
        last_activity_at,
    )
    action_stats = actions.groupBy("run_id").agg(
        count("*").alias("actions"), last_activity_at
    )
    count_columns = ["attempts", "checks_passed", "checks_failed", "actions"]
    return (
        event_stats.unionByName(check_stats, allowMissingColumns=True)
        .unionByName(action_stats, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.max("latest.dag_id").alias("dag_id"),
            F.max("latest.status").alias("status"),
            *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            F.max("last_activity_at").alias("last_activity_at"),
        )
    )


def summarize_workflow(
    events: DataFrame, results: DataFrame, actions: DataFrame
) -> DataFrame:
    """Summarize each run's record counts, failed checks and healing actions from the ledgers."""
    event_stats = events.groupBy("run_id").agg(
        latest_event(FINAL_STATUSES, "records_in", "records_out").alias("latest"),
        count("*").alias("events"),
    )
    check_stats = results.groupBy("run_id").agg(
        count_if(col("status") == FAIL).alias("failed")
    )
    action_stats = actions.groupBy("run_id").agg(
        max_by("status", "id").alias("heal_status"), count("*").alias("actions")
    )
    return (
        event_stats.join(check_stats, "run_id", "left")
        .join(action_stats, "run_id", "left")
        .select(
            "run_id",
            "latest.records_in",
            "latest.records_out",
            zeroifnull("failed").alias("failed_checks"),
            "heal_status",
            zeroifnull("actions").alias("actions"),
            "events",
        )
    )


def get_latest_run_per_dag(events: DataFrame) -> DataFrame:
    """Return each DAG's latest finished run and time since last success, as of the latest event."""
    as_of = events.agg(F.max(event_time())).scalar()
    latest = latest_event(
        FINAL_STATUSES, "run_id", "status", "records_in", "records_out"
    )
    last_success = F.max(when(col("status") == SUCCESS, event_time()))
    return (
        events.groupBy("dag_id")
        .agg(latest.alias("latest"), last_success.alias("last_success_at"))
        .select(
            "dag_id",
            "latest.run_id",
            "latest.status",
            zeroifnull("latest.records_in").alias("last_records_in"),
            zeroifnull("latest.records_out").alias("last_records_out"),
            "last_success_at",
            seconds_between("last_success_at", as_of).alias("stale_seconds"),
        )
    )


def attempts(
    events: DataFrame, timeout: timedelta = RUN_TIMEOUT, by_run: Ordering | None = None
) -> DataFrame:
    """Return one attempt per ``running`` event, identified by that event's ``id``.

    The run's next event ends the attempt if its status is final. An unfinished attempt is ``lost``
    once another starts or the timeout has elapsed as of the ledger's latest start time; until then
    it is ``open``. Pass ``by_run`` to avoid resampling the events.
    """
    is_start = col("status") == RUNNING
    windowed_df = (by_run or _build_run_ordering(events)).scan(
        events.filter(col("status").isin(*RUN_STATUSES)),
        attempt=RunningSum(is_start.cast("int")),
        next_status=Following(col("status")),
        next_at=Following(event_time()),
    )
    is_finished = col("next_status").isin(*FINAL_STATUSES)
    ended_at = when(is_finished, col("next_at"))
    timed_out = shift("started_at", timeout) < events.agg(F.max("started_at")).scalar()
    outcome = (
        when(is_finished, col("next_status"))
        .when(isnotnull("next_status") | timed_out, "lost")
        .otherwise("open")
    )
    return windowed_df.filter(is_start).select(
        "id",
        "run_id",
        "attempt",
        "dag_id",
        "started_at",
        ended_at.alias("ended_at"),
        outcome.alias("outcome"),
        seconds_between("started_at", ended_at).alias("duration_seconds"),
    )


def _build_run_ordering(events: DataFrame, size: int | None = None) -> Ordering:
    return Ordering.of(events, ["run_id"], ["started_at", "id"], size)


def summarize_attempt_outcomes(events: DataFrame) -> DataFrame:
    """Summarize the success rate and mean duration of first attempts and retries per DAG.

    Retries are grouped by the previous attempt's outcome, reported in ``after``.
    """
    by_run = _build_run_ordering(events)
    attempts_df = by_run.settle(attempts(events, by_run=by_run))
    lagged_df = by_run.scan(attempts_df, after=Preceding(col("outcome")))
    outcome = col("outcome")
    return (
        lagged_df.filter(outcome != "open")
        .groupBy("dag_id", coalesce("after", lit("nothing")).alias("after"))
        .agg(
            count("*").alias("attempts"),
            count_if(outcome == SUCCESS).alias("successes"),
            (count_if(outcome == SUCCESS) / count("*")).alias("success_rate"),
            avg("duration_seconds").alias("mean_seconds"),
        )
    )


def find_overlapping_attempts(events: DataFrame) -> DataFrame:
    """Find attempts that started while other attempts of the same DAG were active.

    Uses a sweep line to avoid a self-join. Starts increment a running count and ends decrement it.
    Each attempt reads the count from a probe row that sorts after all changes at its start time.
    """

    def build_point(time_col: str, delta: int) -> Column:
        is_probe = lit(delta == 0).alias("is_probe")
        return struct(col(time_col).alias("at"), is_probe, lit(delta).alias("change"))

    def explode_to_points(intervals: DataFrame, end_col: str) -> DataFrame:
        points = array(
            build_point("started_at", 1),
            build_point(end_col, -1),
            build_point("started_at", 0),
        )
        return intervals.select("id", "run_id", "dag_id", inline(points))

    event_count = events.count()
    attempts_df = attempts(events, by_run=_build_run_ordering(events, event_count))
    intervals = attempts_df.filter(col("ended_at") > col("started_at"))
    # Start events are distributed like the intervals and can be sampled without first pairing them
    # with end events. About half of all events are starts, and each produces three points.
    proxy_points = explode_to_points(
        events.filter(col("status") == RUNNING), "started_at"
    )
    ordering = Ordering.of(
        proxy_points, ["dag_id"], ["at", "is_probe", "id"], 3 * event_count // 2
    )
    points = explode_to_points(ordering.settle(intervals), "ended_at")
    active_counts = ordering.scan(points, active=RunningSum(col("change")))
    return active_counts.filter(col("is_probe") & (col("active") > 1)).select(
        "id",
        "run_id",
        "dag_id",
        col("at").alias("started_at"),
        (col("active") - 1).alias("active_others"),
    )


def missed_hours(events: DataFrame) -> DataFrame:
    """Find gaps of consecutive clock hours in which an hourly DAG started no scheduled run."""
    hour = col("hour")
    previous_hour = col("previous")
    covered_hours = (
        events.filter(col("run_id").startswith(SCHEDULED_PREFIX))
        .groupBy("dag_id", "run_id")
        .agg(period_index(F.min("started_at"), HOUR).alias("hour"))
        .select("dag_id", "hour")
        .distinct()
    )
    # Window partitions stay small: a DAG has at most one row per hour, regardless of its run count.
    return (
        covered_hours.withColumn(
            "previous", lag(hour).over(Window.partitionBy("dag_id").orderBy(hour))
        )
        .filter(hour - previous_hour > 1)
        .select(
            "dag_id",
            period_start(previous_hour + 1, HOUR).alias("gap_start"),
            period_start(hour, HOUR).alias("gap_end"),
            (hour - previous_hour - 1).alias("missed_hours"),
        )
    )


def compute_reliability(events: DataFrame) -> DataFrame:
    """Compute success rate and volume per DAG and day, per DAG, and overall."""
    succeeded = col("status") == SUCCESS
    level = (
        when(isnull("dag_id"), "all").when(isnull("event_date"), "dag").otherwise("day")
    )
    return (
        get_final_events(events)
        .withColumn("event_date", utc_date("event_at"))
        .rollup("dag_id", "event_date")
        .agg(
            count_distinct("run_id").alias("runs"),
            count_if(succeeded).alias("successes"),
            count_if(~succeeded).alias("failures"),
            (count_if(succeeded) / count("*")).alias("success_rate"),
            zeroifnull(F.sum(when(succeeded, col("records_in")))).alias("records_in"),
        )
        .select(level.alias("level"), "*")
    )


def find_rerun_candidates(
    events: DataFrame, actions: DataFrame, timeout: timedelta = RUN_TIMEOUT
) -> DataFrame:
    """Find runs that failed, timed out, or were marked for a mart refresh since their last success."""
    as_of = events.agg(F.max(event_time())).scalar()
    status = col("status")
    event_at = col("event_at")
    refreshes = (
        actions.filter((col("action_name") == REFRESH_ACTION) & (status == SUCCESS))
        .groupBy("run_id")
        .agg(F.max("created_at").alias("refresh_asked_at"))
    )
    reason = (
        when(status == FAILED, "failed")
        .when((status == RUNNING) & (shift(event_at, timeout) < as_of), "timed_out")
        .when((status == SUCCESS) & (col("refresh_asked_at") >= event_at), "refresh")
    )
    return (
        events.groupBy("run_id")
        .agg(latest_event(RUN_STATUSES, "dag_id", "status").alias("latest"))
        .select("run_id", "latest.*")
        .join(refreshes, "run_id", "left")
        .select(
            "run_id", "dag_id", reason.alias("reason"), event_at.alias("last_event_at")
        )
        .filter(isnotnull("reason"))
    )

"""Compute current and historical health gauges from the ledgers."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    stack,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from lakewarden.functions.times import event_time, period_start, ceil_step_index
from lakewarden.schemas import ACTION_STATUSES, FAIL, FINAL_STATUSES, RUN_STATUSES

# Metric names, scrape interval and sample retention period.
RUNS_TOTAL = "pipeline_runs_total"
LAST_RECORDS_IN = "last_records_in"
LAST_RECORDS_OUT = "last_records_out"
QUALITY_FAILURES_TOTAL = "quality_failures_total"
ACTIONS_TOTAL = "healing_actions_total"
MART_ROWS = "mart_daily_sales_rows"
SCRAPE_INTERVAL = timedelta(seconds=15)
RETENTION = timedelta(days=7)

# Metrics with this suffix are counters; they decrease only on a reset.
COUNTER_SUFFIX = "_total"

Series = tuple[str, str | None]

COUNTERS: Sequence[Series] = (
    *((RUNS_TOTAL, status) for status in RUN_STATUSES),
    (QUALITY_FAILURES_TOTAL, None),
    *((ACTIONS_TOTAL, status) for status in ACTION_STATUSES),
)
_COUNTER_COLUMNS = [f"{metric}_{status or 'all'}" for metric, status in COUNTERS]


def ledger_totals(
    events: DataFrame, results: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return one row with every counter and the latest final event. Supports streaming inputs."""
    return _union_ledger_entries(events, results, actions).agg(*_totals())


def build_gauge_snapshot(
    totals: DataFrame, mart: DataFrame, prefix: str = ""
) -> DataFrame:
    """Return the ten gauges as ``metric``, ``status`` and ``value``; missing values become 0."""
    all_totals = totals.withColumn("mart_rows", mart.agg(count("*")).scalar())
    values = {**_ledger_values(), (MART_ROWS, None): col("mart_rows")}
    return all_totals.select(_unpivot_series(values, prefix)).fillna(0, "value")


def current_gauges(
    events: DataFrame,
    results: DataFrame,
    actions: DataFrame,
    mart: DataFrame,
    prefix: str = "",
) -> DataFrame:
    """Compute the ten gauges in a single pass over each table."""
    return build_gauge_snapshot(ledger_totals(events, results, actions), mart, prefix)


def rebuild_history(
    events: DataFrame,
    results: DataFrame,
    actions: DataFrame,
    step: timedelta = SCRAPE_INTERVAL,
    span: timedelta = RETENTION,
) -> DataFrame:
    """Backfill the nine ledger gauges at every step of the ``span`` ending at the latest row.

    The ledgers are aggregated to one row per step and series before sorting, and rows older than
    the span go into its first step, so the span bounds each window partition. Values are then
    forward-filled to the next change. The mart keeps no history, so its gauge cannot be rebuilt.
    """
    step_index = ceil_step_index("at", timestamp_micros(lit(0)), step)
    created_times = results.select("created_at").union(actions.select("created_at"))
    timestamps = events.select(event_time().alias("at")).union(created_times)
    last_step = timestamps.agg(F.max(step_index)).first()[0]
    first_step = (last_step or 0) - (span // step - 1)

    # Seed rows make every series start at the first step without affecting the counts.
    seeds = events.sparkSession.range(
        0 if last_step is None else len(COUNTERS), numPartitions=1
    )
    clamped_step = greatest(step_index, lit(first_step)).alias("step")
    window = Window.partitionBy("series").orderBy("step")
    counters = (
        _union_ledger_entries(events, results, actions)
        .unionByName(seeds.toDF("counter"), allowMissingColumns=True)
        .groupBy(clamped_step, col("counter").alias("series"))
        .agg(count("at").alias("value"))
    )
    latest_record_counts = (
        events.filter(col("status").isin(*FINAL_STATUSES))
        .select(event_time().alias("at"), _final_event_struct().alias("outcome"))
        .unionByName(seeds, allowMissingColumns=True)
        .groupBy(clamped_step)
        .agg(F.max("outcome").alias("latest"))
        .select("step", posexplode(array("latest.records_in", "latest.records_out")))
        .select("step", col("pos") + len(COUNTERS), zeroifnull("col"))
    )
    index = col("series").cast("int")
    value = col("value")
    gauge_value = when(index < len(COUNTERS), F.sum(value).over(window)).otherwise(
        value
    )
    fill_until = coalesce(lead("step").over(window) - 1, lit(last_step))
    metrics, statuses = map(list, zip(*_ledger_values()))
    return (
        counters.union(latest_record_counts)
        .withColumns({"value": gauge_value.cast("double"), "until": fill_until})
        .withColumn("step", explode(sequence("step", "until")))
        .select(
            period_start(col("step"), step).alias("ts"),
            lit(metrics)[index].alias("metric"),
            lit(statuses)[index].alias("status"),
            "value",
        )
    )


def _final_event_struct() -> Column:
    """Build a struct of a final event's record counts that sorts by event time, then id."""
    return struct(event_time().alias("at"), "id", "records_in", "records_out")


def _union_ledger_entries(
    events: DataFrame, results: DataFrame, actions: DataFrame
) -> DataFrame:
    """Union the ledger rows that increment a counter, with their timestamp and counter index."""

    def to_entries(
        df: DataFrame, metric: str, labels: Mapping[str, str | None], *cols: Column
    ):
        index = lit(None).cast("int")
        for status, label in labels.items():
            position = COUNTERS.index((metric, label))
            index = when(col("status") == status, position).otherwise(index)
        return df.filter(col("status").isin(*labels)).select(
            index.alias("counter"), *cols
        )

    outcome = when(col("status").isin(*FINAL_STATUSES), _final_event_struct()).alias(
        "outcome"
    )
    event_at = event_time().alias("at")
    created_at = col("created_at").alias("at")
    event_rows = to_entries(
        events, RUNS_TOTAL, {s: s for s in RUN_STATUSES}, event_at, outcome
    )
    result_rows = to_entries(results, QUALITY_FAILURES_TOTAL, {FAIL: None}, created_at)
    action_rows = to_entries(
        actions, ACTIONS_TOTAL, {s: s for s in ACTION_STATUSES}, created_at
    )
    return event_rows.unionByName(
        result_rows.unionByName(action_rows), allowMissingColumns=True
    )


def _totals() -> list[Column]:
    counts = [
        count_if(col("counter") == index).alias(name)
        for index, name in enumerate(_COUNTER_COLUMNS)
    ]
    return [*counts, F.max("outcome").alias("latest")]


def _ledger_values() -> dict[Series, Column]:
    """Map each ledger series to its column in the ``_totals`` output."""
    return {
        **dict(zip(COUNTERS, map(col, _COUNTER_COLUMNS), strict=True)),
        (LAST_RECORDS_IN, None): col("latest.records_in"),
        (LAST_RECORDS_OUT, None): col("latest.records_out"),
    }


def _unpivot_series(values: Mapping[Series, Column], prefix: str) -> Column:
    stack_args = [
        expr
        for (metric, status), value in values.items()
        for expr in (lit(prefix + metric), lit(status), value.cast("double"))
    ]
    return stack(lit(len(values)), *stack_args).alias("metric", "status", "value")

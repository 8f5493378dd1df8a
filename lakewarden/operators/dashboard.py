"""Dashboard queries for stat panels and time series charts.

A time range ends at the given time, or at the latest sample by default. It is pushed down as
filters on ``ts`` and, in a sample store, on the date partition column to prune other days.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from lakewarden.functions.numbers import is_finite
from lakewarden.functions.thresholds import Bands
from lakewarden.functions.times import to_micros, shift, ceil_step_index, utc_date
from lakewarden.operators import gauges

SERIES_KEY = ["instance", "metric", "status"]

# Dashboard defaults: panel metrics, failure colour thresholds, time range and staleness limit.
STAT_METRICS = (
    gauges.QUALITY_FAILURES_TOTAL,
    gauges.LAST_RECORDS_IN,
    gauges.LAST_RECORDS_OUT,
    gauges.MART_ROWS,
)
CHART_METRICS = (gauges.RUNS_TOTAL, gauges.ACTIONS_TOTAL)
FAILURE_BANDS = Bands("green", ((1, "red"),))
PANEL_BANDS = {gauges.QUALITY_FAILURES_TOTAL: FAILURE_BANDS}
TIME_RANGE = timedelta(hours=6)
LOOKBACK = timedelta(minutes=5)


def latest_sample_time(samples: DataFrame) -> Column:
    """Return the maximum sample ``ts`` as a scalar subquery."""
    return samples.agg(F.max("ts")).scalar()


def recent_samples(
    samples: DataFrame,
    metrics: Sequence[str],
    span: timedelta = TIME_RANGE,
    end: datetime | None = None,
) -> DataFrame:
    """Return the finite samples of ``metrics`` from ``end - span`` to ``end``, inclusive."""

    def bound_from_end(transform: Callable[[Column], Column]) -> Column:
        # Only a literal or a complete subquery can be pushed down to the scan.
        return (
            samples.agg(transform(F.max("ts"))).scalar()
            if end is None
            else transform(lit(end))
        )

    predicate = col("metric").isin(*metrics) & is_finite(col("value"))
    predicate &= col("ts") >= bound_from_end(lambda end_ts: shift(end_ts, -span))
    if end is not None:
        predicate &= col("ts") <= lit(end)
    if "sample_date" in samples.columns:
        start_date = bound_from_end(lambda end_ts: utc_date(shift(end_ts, -span)))
        predicate &= col("sample_date").between(start_date, bound_from_end(utc_date))
    return samples.filter(predicate)


def build_dashboard(
    samples: DataFrame, span: timedelta = TIME_RANGE, end: datetime | None = None
) -> DataFrame:
    """Return all dashboard data as of ``end``; ``panel`` is ``stat`` or ``chart``."""
    stats = stat_panels(samples, span=span, end=end).select(
        lit("stat").alias("panel"), "*"
    )
    charts = chart_points(samples, span=span, end=end).withColumn("panel", lit("chart"))
    return stats.unionByName(charts, allowMissingColumns=True)


def stat_panels(
    samples: DataFrame,
    metrics: Sequence[str] = STAT_METRICS,
    span: timedelta = TIME_RANGE,
    bands: Mapping[str, Bands] = PANEL_BANDS,
    end: datetime | None = None,
) -> DataFrame:
    """Return the latest finite sample per series in the range, with its threshold band if any."""
    band = lit(None).cast("string")
    for metric, metric_bands in bands.items():
        band = when(col("metric") == metric, metric_bands.of(col("value"))).otherwise(
            band
        )
    return (
        recent_samples(samples, metrics, span, end)
        .groupBy(*SERIES_KEY)
        .agg(F.max("ts").alias("ts"), max_by("value", "ts").alias("value"))
        .withColumn("band", band)
    )


def chart_points(
    samples: DataFrame,
    metrics: Sequence[str] = CHART_METRICS,
    span: timedelta = TIME_RANGE,
    step: timedelta = gauges.SCRAPE_INTERVAL,
    lookback: timedelta = LOOKBACK,
    end: datetime | None = None,
) -> DataFrame:
    """Resample each series at every step, using its latest sample less than ``lookback`` old.

    To avoid joining a time grid, the latest sample per step is forward-filled until it goes stale
    or is superseded. The number of steps in the range therefore bounds each window partition.
    """
    start = shift(latest_sample_time(samples) if end is None else lit(end), -span)
    first_step = greatest(ceil_step_index("ts", start, step), lit(0))
    latest = (
        recent_samples(samples, metrics, span + lookback, end)
        .withColumn("first_step", first_step)
        .groupBy(*SERIES_KEY, "first_step")
        .agg(F.max("ts").alias("ts"), max_by("value", "ts").alias("value"))
    )
    next_step = lead("first_step").over(
        Window.partitionBy(*SERIES_KEY).orderBy("first_step")
    )
    stale_step = ceil_step_index(shift("ts", lookback), start, step)
    chart_time = timestamp_micros(unix_micros(start) + col("step") * to_micros(step))
    return (
        latest.withColumn(
            "last_step", least(next_step - 1, stale_step - 1, lit(span // step))
        )
        .filter(col("first_step") <= col("last_step"))
        .withColumn("step", explode(sequence("first_step", "last_step")))
        .select(*SERIES_KEY, chart_time.alias("ts"), "value")
    )

"""Time series analysis of gauges: health rules, threshold bands, alerts, rollups and scrape gaps.

Non-finite samples are ignored, and duplicate samples are counted once.
"""

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, max_by, when

from lakewarden.functions.numbers import is_finite
from lakewarden.functions.thresholds import Bands
from lakewarden.functions.times import (
    HOUR,
    period_index,
    period_start,
    seconds_between,
    shift,
)
from lakewarden.operators import gauges
from lakewarden.operators.dashboard import FAILURE_BANDS, SERIES_KEY, latest_sample_time
from lakewarden.operators.ordering import Following, Ordering, Preceding, RunningSum
from lakewarden.schemas import SUCCESS

# Exclusive lower bound for a healthy run. Unlike this rule, the volume check passes at exactly 100.
HEALTHY_RECORDS_IN = 100
ALERT_QUIET_TIME = timedelta(minutes=5)
MAX_SCRAPE_GAP = gauges.SCRAPE_INTERVAL * 1.5


def judge_health(samples: DataFrame) -> DataFrame:
    """Evaluate the four health rules per instance and scrape. Missing samples give null flags."""

    def metric_value(metric: str, status: str | None = None) -> Column:
        return F.max(when(_is_sample_of(metric, status), F.col("value")))

    scrapes = samples.groupBy("instance", "ts").agg(
        metric_value(gauges.QUALITY_FAILURES_TOTAL).alias("failures"),
        metric_value(gauges.LAST_RECORDS_IN).alias("records_in"),
        metric_value(gauges.LAST_RECORDS_OUT).alias("records_out"),
        metric_value(gauges.MART_ROWS).alias("mart_rows"),
        metric_value(gauges.RUNS_TOTAL, SUCCESS).alias("successes"),
    )
    failures = F.col("failures")
    mart_rows = F.col("mart_rows")
    no_new_failures = (failures == 0) | (
        failures == coalesce("earlier_failures", failures)
    )
    awaiting_first_success = mart_rows.isNotNull() & F.col("successes").eqNullSafe(0)
    flags = {
        "failures_ok": no_new_failures,
        "records_in_ok": F.col("records_in") > HEALTHY_RECORDS_IN,
        "records_out_ok": F.col("records_out") > 0,
        "mart_ok": (mart_rows > 0) | awaiting_first_success,
    }
    return (
        Ordering.of(samples, ["instance"], ["ts"])
        .scan(scrapes, earlier_failures=Preceding(failures))
        .withColumns({**flags, "healthy": reduce(and_, flags.values())})
        .select("instance", "ts", *flags, "healthy")
    )


def find_band_periods(
    samples: DataFrame,
    metric: str = gauges.QUALITY_FAILURES_TOTAL,
    bands: Bands = FAILURE_BANDS,
) -> DataFrame:
    """Return the contiguous periods a gauge spent in each threshold band, per instance."""
    ordering, metric_samples = _get_metric_samples(samples, metric)
    band = F.col("band")
    # Gaps and islands: the running count of samples outside a band identifies each period in it.
    band_by_col = {f"outside_{index}": name for index, name in enumerate(bands.names)}
    with_counts = ordering.scan(
        metric_samples.withColumn("band", bands.of(F.col("value"))),
        **{
            col: RunningSum((band != name).cast("int"))
            for col, name in band_by_col.items()
        },
    )
    period_id = coalesce(
        *(when(band == name, F.col(col)) for col, name in band_by_col.items())
    )
    return (
        with_counts.groupBy("instance", "band", period_id)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("samples"),
            F.max("value").alias("max_value"),
        )
        .select("instance", "first_ts", "last_ts", "band", "samples", "max_value")
    )


def failure_alerts(
    samples: DataFrame, quiet_time: timedelta = ALERT_QUIET_TIME
) -> DataFrame:
    """Sessionize new quality failures into alerts, split on gaps longer than ``quiet_time``."""
    ordering, metric_samples = _get_metric_samples(
        samples, gauges.QUALITY_FAILURES_TOTAL
    )
    triggers = (
        ordering.scan(metric_samples, previous=Preceding(F.col("value")))
        .select("instance", "ts", _counter_increase().alias("rise"))
        .filter(F.col("rise") > 0)
    )
    with_previous = ordering.scan(
        ordering.settle(triggers), previous_ts=Preceding(F.col("ts"))
    )
    is_new_alert = (F.col("ts") > shift("previous_ts", quiet_time)).eqNullSafe(True)
    return (
        ordering.scan(
            ordering.settle(with_previous), alert=RunningSum(is_new_alert.cast("int"))
        )
        .groupBy("instance", "alert")
        .agg(
            F.min("ts").alias("fired_at"),
            F.max("ts").alias("last_trigger_at"),
            count("*").alias("triggers"),
            F.sum("rise").alias("new_failures"),
        )
        .drop("alert")
    )


def compute_hourly_rollup(samples: DataFrame) -> DataFrame:
    """Aggregate each series by hour: min, max, mean, last value and, for counters, the increase."""
    finite = samples.filter(is_finite(F.col("value")))
    with_previous = Ordering.of(finite, SERIES_KEY, ["ts"]).scan(
        finite.select(*SERIES_KEY, "ts", "value").distinct(),
        previous=Preceding(F.col("value")),
    )
    hour_start = period_start(period_index("ts", HOUR), HOUR)
    return with_previous.groupBy(*SERIES_KEY, hour_start.alias("hour_start")).agg(
        count("*").alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        max_by("value", "ts").alias("last_value"),
        when(
            F.col("metric").endswith(gauges.COUNTER_SUFFIX), F.sum(_counter_increase())
        ).alias("increase"),
    )


def find_scrape_gaps(
    samples: DataFrame, max_gap: timedelta = MAX_SCRAPE_GAP
) -> DataFrame:
    """Find gaps over ``max_gap`` in each instance's samples. ``resumed_at`` is null if ongoing."""
    scrape_times = samples.filter(is_finite(F.col("value"))).select(
        "instance", F.col("ts").alias("last_seen_at")
    )
    gap_end = coalesce("resumed_at", latest_sample_time(samples))
    return (
        Ordering.of(scrape_times, ["instance"], ["last_seen_at"])
        .scan(scrape_times.distinct(), resumed_at=Following(F.col("last_seen_at")))
        .filter(gap_end > shift("last_seen_at", max_gap))
        .withColumn("gap_seconds", seconds_between("last_seen_at", gap_end))
    )


def _is_sample_of(metric: str, status: str | None = None) -> Column:
    in_series = (F.col("metric") == metric) & F.col("status").eqNullSafe(status)
    return in_series & is_finite(F.col("value"))


def _get_metric_samples(samples: DataFrame, metric: str) -> tuple[Ordering, DataFrame]:
    """Return the per-instance ordering and deduplicated samples of a metric with no status."""
    metric_samples = samples.filter(_is_sample_of(metric)).select(
        "instance", "ts", "value"
    )
    return Ordering.of(metric_samples, ["instance"], ["ts"]), metric_samples.distinct()


def _counter_increase() -> Column:
    """Return the increase since the ``previous`` sample, treating a decrease as a reset to zero."""
    value = F.col("value")
    previous = F.col("previous")
    return when(value < previous, value).otherwise(coalesce(value - previous, lit(0.0)))

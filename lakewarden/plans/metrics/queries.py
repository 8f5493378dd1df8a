"""Queries that compute, store and read the health gauges."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from lakewarden.operators import dashboard, gauges, series
from lakewarden.plans.workspace import Workspace
from lakewarden.schemas import DAILY_MART, LEDGERS, METRIC_SAMPLES
from lakewarden.sources.inputs import read_table, read_tables
from lakewarden.sources.samples import SampleStore


def metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten health gauges from the three ledgers and the mart.

    Together they summarize the health of the deployment.
    """
    return gauges.current_gauges(*read_tables(spark, data_dir, *LEDGERS, DAILY_MART))


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store seven days of ledger gauge history at 15-second intervals.

    Use this to backfill charts when samples were lost or never collected.
    """
    history = gauges.rebuild_history(*read_tables(spark, data_dir, *LEDGERS))
    return Workspace(spark).store(history, "metric_history")


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid sample and colour for each instance's four stat panels.

    If the latest sample is invalid, the panel falls back to the last valid one.
    """
    return dashboard.stat_panels(read_table(spark, data_dir, METRIC_SAMPLES))


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart points for runs and actions by status over the past six hours.

    All series are aligned to one time grid, and real gaps in the data are left unfilled.
    """
    return dashboard.chart_points(read_table(spark, data_dir, METRIC_SAMPLES))


def dashboard_replay(
    spark: SparkSession,
    data_dir: str,
    end: datetime | None = None,
    time_range: timedelta = dashboard.TIME_RANGE,
) -> DataFrame:
    """Rebuild all six panels as of ``end``, which defaults to six hours before the latest sample.

    This shows what operators saw during an incident and reads only the relevant date partitions.
    """
    store = SampleStore(spark, Workspace(spark).path("samples"))
    store.add(read_table(spark, data_dir, METRIC_SAMPLES))
    if end is None and (latest_ts := store.newest_time()):
        end = latest_ts - dashboard.TIME_RANGE
    return dashboard.build_dashboard(store.read(), time_range, end)


def metric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw samples for the two charts with their original timestamps.

    Use this to export chart data without gap filling.
    """
    samples = read_table(spark, data_dir, METRIC_SAMPLES)
    return dashboard.recent_samples(samples, dashboard.CHART_METRICS).distinct()


def metric_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store samples partitioned by date, apply seven-day retention and summarize what remains.

    Retention limits the store to one week of data.
    """
    store = SampleStore(spark, Workspace(spark).path("samples"))
    store.add(read_table(spark, data_dir, METRIC_SAMPLES))
    store.expire()
    return (
        store.read()
        .groupBy("sample_date", "metric")
        .agg(
            count("*").alias("samples"),
            count_distinct(struct("instance", "status")).alias("series"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def metric_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green and red periods of each instance's quality failure gauge.

    These show when a panel last changed colour.
    """
    return series.find_band_periods(read_table(spark, data_dir, METRIC_SAMPLES))


def health_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every scrape against the four health rules.

    This automates the operator's manual checklist across the full history.
    """
    return series.judge_health(read_table(spark, data_dir, METRIC_SAMPLES))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per burst of new quality failures on an instance.

    Operators are notified once per incident rather than once per scrape.
    """
    return series.failure_alerts(read_table(spark, data_dir, METRIC_SAMPLES))


def metric_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store hourly rollups, including counter increases adjusted for resets.

    Rollups preserve trends beyond the seven-day sample retention period.
    """
    hourly = series.compute_hourly_rollup(read_table(spark, data_dir, METRIC_SAMPLES))
    return Workspace(spark).store(hourly, "hourly_metrics")


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an instance reported no data.

    Missing data can make a dashboard look healthy.
    """
    return series.find_scrape_gaps(read_table(spark, data_dir, METRIC_SAMPLES))

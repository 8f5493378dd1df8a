"""Storage for gauge samples, partitioned by UTC date."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, unix_micros

from lakewarden.functions.times import utc_date
from lakewarden.operators.gauges import RETENTION
from lakewarden.operators.joins import lookup
from lakewarden.schemas import DATE, METRIC_SAMPLES
from lakewarden.sources import files
from lakewarden.sources.inputs import empty_df

_DATE_PARTITION_PREFIX = "sample_date="


class SampleStore:
    """A sample store that deduplicates on write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Return the stored samples, including the ``sample_date`` partition column."""
        if not files.exists(self.spark, self.path):
            return _with_sample_date(empty_df(self.spark, METRIC_SAMPLES))
        schema = METRIC_SAMPLES.schema.add("sample_date", DATE)
        return files.read_folders(self.spark, schema, [self.path])

    def newest_time(self) -> datetime | None:
        """Return the latest sample timestamp, scanning only the latest date partition."""
        names = files.list_names(self.spark, self.path)
        dates = [
            name.removeprefix(_DATE_PARTITION_PREFIX)
            for name in names
            if name.startswith(_DATE_PARTITION_PREFIX)
        ]
        if not dates:
            return None
        latest_day_df = self.read().filter(
            col("sample_date") == date.fromisoformat(dates[-1])
        )
        latest_micros = latest_day_df.agg(unix_micros(F.max("ts"))).first()[0]
        return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=latest_micros)

    def add(self, samples: DataFrame) -> None:
        """Append samples not yet stored, scanning only the partitions in their date range."""
        new_df = _with_sample_date(samples.select(*METRIC_SAMPLES.columns).distinct())
        if files.exists(self.spark, self.path):
            min_date, max_date = (
                samples.agg(utc_date(agg_fn("ts"))).scalar()
                for agg_fn in (F.min, F.max)
            )
            stored_df = self.read().filter(
                col("sample_date").between(min_date, max_date)
            )
            new_df = lookup(
                new_df,
                stored_df.select(*METRIC_SAMPLES.key),
                METRIC_SAMPLES.key,
                "left_anti",
            )
        files.claim_store_folder(self.spark, self.path)
        new_df.write.partitionBy("sample_date").parquet(self.path, mode="append")

    def expire(self, retention: timedelta = RETENTION) -> None:
        """Delete samples that are more than ``retention`` older than the latest sample.

        Only the partition containing the cutoff is rewritten. Older partitions are overwritten
        with an empty DataFrame, and newer ones are left unchanged.
        """
        if not files.exists(self.spark, self.path):
            return
        files.claim_store_folder(self.spark, self.path)
        if (latest_ts := self.newest_time()) is None:
            return
        stored_df = self.read()
        cutoff = lit(latest_ts - retention)
        is_retained = col("ts") >= cutoff
        expiring_partitions = (
            stored_df.filter(col("sample_date") <= utc_date(cutoff))
            .groupBy("sample_date")
            .agg(
                bool_or(is_retained).alias("some_stay"),
                bool_and(is_retained).alias("all_stay"),
            )
            .filter(~col("all_stay"))
        )
        for partition in expiring_partitions.collect():
            if partition.some_stay:
                retained_df = stored_df.filter(
                    (col("sample_date") == partition.sample_date) & is_retained
                )
                writer = retained_df.write.option("partitionOverwriteMode", "dynamic")
                writer.partitionBy("sample_date").parquet(self.path, "overwrite")
            else:
                partition_path = f"{self.path}/{_DATE_PARTITION_PREFIX}{partition.sample_date.isoformat()}"
                empty_df(self.spark, METRIC_SAMPLES).write.parquet(
                    partition_path, "overwrite"
                )


def _with_sample_date(samples: DataFrame) -> DataFrame:
    return samples.withColumn("sample_date", utc_date("ts"))

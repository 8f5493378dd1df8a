"""Tables that merge runs incrementally: the merged mart, current orders and gold history."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from lakewarden.functions.times import Clock, utc_now
from lakewarden.operators import merges
from lakewarden.operators.conform import conform_to_schema
from lakewarden.operators.joins import join_skewed, build_key_filter
from lakewarden.operators.refine import compute_requested_totals
from lakewarden.schemas import TEXT, TableSpec, required
from lakewarden.session import materialize
from lakewarden.sources.parquet import ParquetTable

MERGED_RUNS = TableSpec(
    "merged_runs", (required("run_id", TEXT), required("merge", TEXT))
)


class MergedMart:
    """A mart maintained by upserts, which retains dates that later runs no longer cover."""

    def __init__(self, spark: SparkSession, path: str, clock: Clock = utc_now) -> None:
        self.table = ParquetTable(spark, path, merges.MERGED_MART)
        self.clock = clock

    def start_from(self, mart: DataFrame) -> None:
        """Overwrite the table with a published mart."""
        self.table.replace(conform_to_schema(mart, merges.MERGED_MART, self.clock()))

    def merge(self, requests: DataFrame, silver: DataFrame) -> None:
        """Upsert the daily totals of the requested runs."""
        gold = compute_requested_totals(requests, silver)
        self.table.upsert(
            merges.compute_mart_changes(self.table.read(), gold, self.clock())
        )


class GoldHistory:
    """SCD Type 2 history of each DAG's daily totals, with a validity interval per version.

    The totals of all runs are stored alongside the versions, including runs that changed nothing.
    This lets a late-arriving run be inserted in order by rebuilding only the dates it covers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable(spark, f"{path}/versions", merges.GOLD_HISTORY)
        self._totals = ParquetTable(spark, f"{path}/run_totals", merges.RUN_TOTALS)

    def merge(self, requests: DataFrame, silver: DataFrame) -> None:
        """Merge the requested runs idempotently. Runs may arrive in any order."""
        gold = materialize(compute_requested_totals(requests, silver))
        self._totals.upsert(gold)
        keys = materialize(gold.select("dag_id", "sale_date").distinct())
        date_filter = build_key_filter(keys.select("sale_date"))
        totals = materialize(
            self._totals.read(date_filter).join(keys, keys.columns, "left_semi")
        )
        changes = merges.compute_history_changes(self.table.read(date_filter), totals)
        self.table.upsert(changes, remove_if=isnull("run_id"))


class CurrentOrders:
    """One row per order, with the values from the latest run that contains it.

    Each run must be counted exactly once. A merge first logs its runs and then upserts under the
    same label, so a run counts as merged if and only if that upsert has completed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable(spark, f"{path}/orders", merges.CURRENT_ORDERS)
        self._log = ParquetTable(spark, f"{path}/merged_runs", MERGED_RUNS)

    def merge(self, requests: DataFrame, silver: DataFrame) -> None:
        """Merge the requested runs that have not been merged before."""
        merged_runs = self._log.read()
        last_merge_id = self._log.last_label()
        if last_merge_id and not self.table.has(last_merge_id):
            merged_runs = merged_runs.filter(col("merge") != last_merge_id)
        new_runs = materialize(requests.join(merged_runs, "run_id", "left_anti"))
        if new_runs.isEmpty():
            return
        merge_id = uuid.uuid4().hex
        self._log.replace(
            merged_runs.union(new_runs.select("run_id", lit(merge_id))), merge_id
        )
        incoming = join_skewed(silver, new_runs, "run_id", "order_id")
        self.table.upsert(
            merges.compute_order_changes(self.table.read(), incoming), label=merge_id
        )

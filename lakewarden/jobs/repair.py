"""Audit the silver layer against bronze and rebuild only the corrupted runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when, zeroifnull

from lakewarden.jobs.sales import SalesJob
from lakewarden.operators.refine import clean_orders
from lakewarden.operators.schedule import last_request
from lakewarden.schemas import ORDER
from lakewarden.session import materialize
from lakewarden.sources.lake import RunSet
from lakewarden.sources.warehouse import Warehouse

SOUND, LOST, WRONG = "sound", "lost", "wrong"


def audit_silver(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Reconcile each requested run's silver rows with the rows recomputed from bronze.

    Returns ``missing_rows``, ``surplus_rows``, the stored ``silver_rows`` count and a ``verdict``:
    ``sound``, ``lost`` if no rows are stored, or ``wrong``. Both sides are counted in a single
    aggregation, where nulls compare equal and each extra copy of a row counts as one surplus row.
    """
    runs = RunSet.of(requests)
    order_columns = ["run_id", *ORDER.columns]
    cleaned = clean_orders(warehouse.bronze.read(runs))
    expected = cleaned.select(*order_columns, lit(False).alias("is_stored"))
    actual = warehouse.silver.read(runs).select(*order_columns, lit(True))
    count_diff = 2 * col("stored") - col("seen")
    counts = (
        expected.union(actual)
        .groupBy(*order_columns)
        .agg(count_if("is_stored").alias("stored"), count("*").alias("seen"))
        .groupBy("run_id")
        .agg(
            F.sum(greatest(-count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("surplus_rows"),
            F.sum("stored").alias("silver_rows"),
        )
    )
    verdict = (
        when(col("missing_rows") + col("surplus_rows") == 0, SOUND)
        .when(col("silver_rows") == 0, LOST)
        .otherwise(WRONG)
    )
    audited = requests.select("run_id").join(counts, "run_id", "left").fillna(0)
    return audited.select("run_id", verdict.alias("verdict"), *counts.columns[1:])


def repair_lake(job: SalesJob, requests: DataFrame) -> DataFrame:
    """Rebuild silver for corrupted runs, then rebuild the mart from the last request's silver.

    Bronze and runs that pass the audit are not rewritten. Returns the pre-repair audit with
    ``silver_rows`` set to the post-repair count. When many runs on a mounted disk are corrupted,
    their previous directories are kept in a hidden ``.replaced-<id>`` directory of the silver layer.
    """
    warehouse = job.warehouse
    audit = materialize(audit_silver(warehouse, requests))
    is_valid = col("verdict") == SOUND
    expected_rows = col("silver_rows") + col("missing_rows") - col("surplus_rows")
    corrupted_runs = RunSet.of(
        audit.filter(~is_valid).withColumn("right_rows", expected_rows), "right_rows"
    )
    job.refine(
        warehouse.bronze.read(corrupted_runs),
        corrupted_runs,
        warehouse.bronze,
        set_aside=True,
    )
    rebuilt = warehouse.silver.read_columns(corrupted_runs, "run_id")
    if last_run := last_request(requests).select("run_id").first():
        job.publish(last_run.run_id)
    recounted = audit.join(rebuilt.groupBy("run_id").count(), "run_id", "left")
    silver_rows = when(is_valid, col("silver_rows")).otherwise(zeroifnull("count"))
    return recounted.withColumn("silver_rows", silver_rows).drop("count")

"""Tests for the query plan properties required to run at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, when
from lakewarden.operators.dashboard import build_dashboard
from lakewarden.operators.dedup import keep_first, flag_duplicates
from lakewarden.operators.gauges import rebuild_history
from lakewarden.operators.hot_keys import lookup_skewed
from lakewarden.operators.joins import lookup, salted_join
from lakewarden.plans.metrics.queries import dashboard_stats
from lakewarden.plans.sales.queries import daily_sales_by_run
from lakewarden.schemas import LEDGERS, METRIC_SAMPLES, RAW_ORDERS
from lakewarden.session import checkpoint_root, session_default
from lakewarden.sources.inputs import read_table, read_tables
from lakewarden.sources.lake import RunLake
from lakewarden.sources.samples import SampleStore
from tests.support import at, make_df, get_physical_plan, settings, collect_tuples

# Lower the size thresholds so that a few thousand rows count as an oversized partition.
SMALL_TASKS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}
ROWS = 120_000


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with settings(spark, SMALL_TASKS):
        yield spark.range(ROWS, numPartitions=16).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text", "id"
        )


def make_synthetic_orders(spark, order_id_expr):
    """Generate valid orders spread across three runs."""
    exprs = (
        "id AS seq",
        "string(id % 3) AS run_id",
        f"{order_id_expr} AS order_id",
        "1D AS amount",
    )
    df = spark.range(ROWS).selectExpr(*exprs)
    return make_df(spark, RAW_ORDERS, "").unionByName(df, allowMissingColumns=True)


def max_rows_per_task(df):
    task_pdf = df.withColumn("task", spark_partition_id()).toPandas()
    return task_pdf.task.value_counts().max()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_distributes_hot_key_across_partitions(skewed, how):
    counts_df = skewed.groupBy("key").count()
    assert max_rows_per_task(lookup(skewed, counts_df, ["key"], how)) < ROWS / 10


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_skewed_handles_skew_without_aqe(spark, skewed, how):
    df = skewed.select("key")
    lookup_df = skewed.where("key % 2 = 0").groupBy("key").count()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_skewed(df, lookup_df, ["key"], how)
        assert max_rows_per_task(joined_df) < ROWS / 10
        assert collect_tuples(joined_df) == collect_tuples(
            df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_handles_skew_without_aqe(spark, skewed, how):
    df = skewed.select("key", "id")
    lookup_df = skewed.where("key % 2 = 0").groupBy("key").count()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(df, lookup_df, "key", "id", how=how)
        assert max_rows_per_task(joined_df) < ROWS / 10
        assert collect_tuples(joined_df) == collect_tuples(
            df.join(lookup_df, "key", how)
        )


def test_flag_duplicates_distributes_identical_rows_across_partitions(spark, skewed):
    flagged_df = flag_duplicates(skewed.select("key"), ["key"], ["key"])
    # These duplicates compress so well that AQE would otherwise coalesce their partitions.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert max_rows_per_task(flagged_df) < ROWS / 10
    assert flagged_df.where("is_repeat").count() == ROWS / 3 - 1


@pytest.mark.parametrize(
    ("columns", "reducer"),
    [(["key", "id"], "partial_min_by"), (["*"], "WindowGroupLimit")],
)
def test_keep_first_deduplicates_before_shuffle(skewed, columns, reducer):
    plan = get_physical_plan(keep_first(skewed.select(*columns), ["key"], ["id"]))
    assert reducer in plan.partition("Exchange")[2]


def test_small_runs_write_one_file_and_large_runs_write_multiple(
    spark, data_root, tmp_path
):
    orders_df = read_table(spark, data_root / "sf0.1", RAW_ORDERS)
    run_id = when(col("seq") % 3 == 0, "huge").otherwise(
        (col("seq") % 50).cast("string")
    )
    lake = RunLake(spark, str(tmp_path), RAW_ORDERS)
    lake.replace(orders_df.withColumn("run_id", run_id))
    assert len(lake.read_run("1").inputFiles()) == 1
    assert len(lake.read_run("huge").inputFiles()) > 2


def test_scans_prune_columns_and_push_down_filters(spark, data_root):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        sales_plan = get_physical_plan(
            daily_sales_by_run(spark, str(data_root / "sf0.001"))
        )
        dashboard_plan = get_physical_plan(
            dashboard_stats(spark, str(data_root / "sf0.001"))
        )
    assert "customer_id" not in sales_plan and "Sort" not in sales_plan
    assert "GreaterThanOrEqual(ts," in dashboard_plan and "In(metric," in dashboard_plan


def test_rebuild_history_pushes_down_filters_and_hash_aggregates_counts(
    spark, data_root
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            rebuild_history(*read_tables(spark, data_root / "sf0.001", *LEDGERS))
        )
    assert "EqualTo(status,fail)" in plan and "PushedFilters: []" not in plan
    assert re.search("HashAggregate.*count", plan) and not re.search(
        "SortAggregate.*count", plan
    )


def test_historical_dashboard_prunes_date_partitions(spark, tmp_path):
    store = SampleStore(spark, str(tmp_path))
    hour = 3600
    samples = [
        (at(hours * hour), "i", "last_records_in", hours)
        for hours in (-1, 6, 12, 13, 24)
    ]
    store.add(make_df(spark, METRIC_SAMPLES, "ts instance metric value", *samples))
    for day in ("2026-04-30", "2026-05-02"):
        # Add a deliberately corrupt file so the read fails unless this partition is pruned.
        (tmp_path / f"sample_date={day}" / "damaged.parquet").write_text("not Parquet")
    assert collect_tuples(
        build_dashboard(store.read(), end=at(12 * hour)), "value"
    ) == [(12.0,)]


def test_session_default_respects_user_config_and_resets_on_exit(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with session_default(spark, key, 5):
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
    with settings(spark, {key: "7"}), session_default(spark, key, 5):
        assert spark.conf.get(key) == "7"


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))

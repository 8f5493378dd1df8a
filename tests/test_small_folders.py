"""Tests for reading and writing a lake with many small run partitions."""

import math
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import broadcast, col, lit
from lakewarden.operators.refine import clean_orders
from lakewarden.schemas import RAW_ORDERS, RUN_REQUESTS, SILVER_ORDERS
from lakewarden.sources import files
from lakewarden.sources.lake import RunLake, RunSet
from tests.awkward_tables import RUN_IDS
from tests.support import at, make_df, settings, collect_tuples, watching

MANY_IDS = sorted({*RUN_IDS, "a_.:+/=%~@ -", *map(str, range(40))})


@pytest.fixture
def lake(spark, tmp_path):
    return RunLake(spark, str(tmp_path / "a lake"), SILVER_ORDERS)


@pytest.fixture
def orders(spark):
    values = [
        (1, "é", date(1, 1, 1), math.inf, at(0.000001)),
        (2, None, None, None, at(1)),
    ]
    rows = [(run_id, *order) for run_id in MANY_IDS for order in values]
    return make_df(
        spark, SILVER_ORDERS, "run_id seq order_id sale_date amount ingested_at", *rows
    )


@pytest.fixture
def requests(spark):
    rows = [(run_id, "dag", at(0)) for run_id in MANY_IDS]
    return make_df(spark, RUN_REQUESTS, "run_id dag_id requested_at", *rows)


@pytest.fixture
def sales(spark):
    rows = [(run_id, 1, "o", date(2026, 5, 1), 2.0) for run_id in MANY_IDS]
    return make_df(spark, RAW_ORDERS, "run_id seq order_id sale_date amount", *rows)


def count_arrow_files(layer):
    """Count the layer's visible Parquet files that were written by Arrow."""
    parquet_files = Path(layer.path).glob("run_id=*/*.parquet")
    return sum("arrow" in pq.read_metadata(file).created_by for file in parquet_files)


def test_new_runs_are_written_directly_by_tasks_and_round_trip(spark, lake, orders):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        with watching(spark) as metrics:
            lake.replace(orders)
    assert metrics.rows_written == 0
    assert collect_tuples(lake.read()) == collect_tuples(orders)
    assert len(lake.read().inputFiles()) == len(MANY_IDS)
    assert [path.name for path in Path(lake.path).rglob(".*")] == ["._LAKEWARDEN.crc"]


def test_file_index_includes_only_large_runs(spark, lake, orders):
    exprs = "id AS seq", "'large' AS run_id", "md5(string(id)) AS order_id"
    orders = orders.unionByName(
        spark.range(20_000).selectExpr(*exprs), allowMissingColumns=True
    )
    lake.replace(orders)
    stored_df = lake.read(RunSet.found_in(orders))
    assert {Path(file).parent.name for file in stored_df.inputFiles()} == {
        "run_id=large"
    }
    assert collect_tuples(stored_df) == collect_tuples(orders)


@pytest.mark.parametrize("times", ["INT96", "TIMESTAMP_MICROS"])
def test_replace_adds_overwrites_and_clears_runs_in_one_call(
    spark, lake, orders, times
):
    lake.replace(orders.filter(col("run_id") != "1").withColumn("seq", lit(9)))
    replacement_df = orders.filter(col("run_id") != "2")
    runs = RunSet.found_in(orders)
    with settings(spark, {"spark.sql.parquet.outputTimestampType": times}):
        lake.replace(replacement_df, runs)
    assert (
        collect_tuples(lake.read(runs))
        == collect_tuples(lake.read())
        == collect_tuples(replacement_df)
    )


def test_retried_write_is_idempotent_and_failed_write_leaves_no_data(lake, orders):
    original_write = DataFrameWriter.parquet

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("no room")

    def write_twice(*args, **kwargs):
        original_write(*args, **kwargs)
        original_write(*args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", write_then_fail), pytest.raises(
        OSError
    ):
        lake.replace(orders)
    assert not list(Path(lake.path).rglob("*.parquet"))
    with mock.patch.object(DataFrameWriter, "parquet", write_twice):
        lake.replace(orders)
    assert collect_tuples(lake.read()) == collect_tuples(orders)


def test_amount_filter_matches_nan(spark, lake):
    rows = ("a", 1, 1.0), ("a", 2, math.nan), ("b", 3, 1.0)
    lake.replace(make_df(spark, SILVER_ORDERS, "run_id seq amount", *rows))
    assert collect_tuples(lake.read().filter("amount > 5"), "seq") == [(2,)]


def test_unmounted_file_systems_fall_back_to_spark(lake, orders, monkeypatch):
    monkeypatch.setattr(files, "mounted_path", lambda spark, path: None)
    lake.replace(orders)
    assert collect_tuples(lake.read(RunSet.found_in(orders))) == collect_tuples(orders)
    assert (
        "parquet-mr"
        in pq.read_metadata(next(Path(lake.path).rglob("*.parquet"))).created_by
    )


def test_read_columns_decodes_only_selected_columns(lake, orders):
    runs = RunSet.found_in(orders)
    subset_df = orders.filter(col("run_id") != "2")
    lake.replace(subset_df, runs)
    # Deliberately corrupt one run's order_id column so that decoding it would fail.
    (file,) = Path(lake.path, "run_id=1").iterdir()
    footer = pq.read_metadata(file)
    order_id_chunk = footer.row_group(0).column(footer.schema.names.index("order_id"))
    with file.open("r+b") as handle:
        handle.seek(order_id_chunk.data_page_offset)
        handle.write(b"\xff" * 8)
    assert collect_tuples(
        lake.read_columns(runs, "amount", "run_id")
    ) == collect_tuples(subset_df, "amount", "run_id")


def capture_write_plan(write_fn):
    """Call ``write_fn`` and return the physical plan of its single Parquet write."""
    original_write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as spy:
        write_fn()
    return spy.call_args.args[0]._df._jdf.queryExecution().executedPlan().toString()


def test_run_id_regex_is_evaluated_per_run_not_per_row(spark, lake, orders):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        plan = capture_write_plan(lambda: lake.replace(orders))
    rows_plan, runs_plan = plan.split("BroadcastExchange")
    assert "RLIKE" in runs_plan and "RLIKE" not in rows_plan
    assert collect_tuples(lake.read()) == collect_tuples(orders)


def make_numbered_orders(spark, requests_df, count):
    """Generate ``count`` valid orders for each run request."""
    exprs = "id AS seq", "md5(string(id)) AS order_id", "1D AS amount"
    df = (
        spark.range(count)
        .selectExpr(*exprs)
        .crossJoin(broadcast(requests_df.select("run_id")))
    )
    return make_df(spark, RAW_ORDERS, "").unionByName(df, allowMissingColumns=True)


def test_small_runs_are_combined_into_size_limited_arrow_batches(
    lake, orders, monkeypatch
):
    lake.replace(orders)
    df_class = type(orders)
    runs = RunSet.found_in(orders)
    with mock.patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as spy:
        lake.read(runs)
    read_batches = spy.call_args.args[1]
    id_batches = [pa.record_batch({"run_id": MANY_IDS})]
    assert [len(batch) for batch in read_batches(id_batches)] == [2 * len(MANY_IDS)]
    monkeypatch.setattr("lakewarden.sources.small_folders.BATCH_BYTES", 1)
    assert [len(batch) for batch in read_batches(id_batches)] == [2] * len(MANY_IDS)


@pytest.mark.parametrize("chosen", [None, "1000"])
def test_write_limits_arrow_batch_bytes_only_when_configured(
    spark, lake, orders, chosen
):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_write = DataFrameWriter.parquet
    limits = []

    def record_limit_and_write(*args, **kwargs):
        limits.append(spark.conf.get(key))
        original_write(*args, **kwargs)

    with settings(spark, {key: chosen}):
        with mock.patch.object(DataFrameWriter, "parquet", record_limit_and_write):
            lake.replace(orders)
        assert spark.conf.get(key, None) == chosen
    assert limits == [chosen or str(2**31 - 1)]
    assert collect_tuples(lake.read()) == collect_tuples(orders)

"""Tests that a single-row micro-batch does not shuffle or rewrite a large table."""

import pytest
from pyspark.sql.functions import col, format_string, lit

from lakewarden.jobs.healer import Healer
from lakewarden.schemas import (
    HEALING_ACTIONS,
    ORDER_MESSAGES,
    QUALITY_RESULTS,
)
from lakewarden.sources.inputs import stream_path
from lakewarden.streaming.batches import StreamConfig
from lakewarden.streaming.healing import DeadlineWatch, heal_continuously
from lakewarden.streaming.orders import LiveMart
from tests.support import at, make_df, collect_tuples, watching

STORED_ROW_COUNT = 400_000
SMALL_BATCH_SIZE = 100


@pytest.fixture
def history(spark):
    """Generate rows to seed any table in this module, each with a unique run and order ID."""
    range_df = spark.range(STORED_ROW_COUNT, numPartitions=2)
    padded_id = format_string("%06d", "id")
    timestamp = lit(at(0))
    columns = dict.fromkeys(
        ["run_id", "order_id", "check_name", "action_name", "details"], padded_id
    )
    columns |= dict.fromkeys(
        ["created_at", "failed_at", "deadline", "sale_date"], timestamp
    )
    columns |= dict.fromkeys(
        ["seq", "amount", "observed_value", "threshold_value"], col("id")
    )
    return range_df.withColumns(columns)


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a factory that builds a streaming DataFrame from ``make_df``-style arguments."""

    def make_stream(spec, *columns_and_rows):
        make_df(spark, spec, *columns_and_rows).write.parquet(str(tmp_path / spec.name))
        return stream_path(spark, str(tmp_path / spec.name), spec)

    return make_stream


@pytest.fixture
def progress(tmp_path):
    return StreamConfig(str(tmp_path / "progress"))


@pytest.fixture
def full_warehouse(warehouse, history):
    warehouse.quality_results.load(history.withColumn("status", lit("fail")))
    warehouse.healing_actions.load(history.withColumn("status", lit("success")))
    return warehouse


def assert_avoids_full_scan(spark, start_query):
    with watching(spark) as metrics:
        start_query().awaitTermination()
    assert (
        metrics.rows_shuffled < SMALL_BATCH_SIZE
        and 0 < metrics.rows_written < SMALL_BATCH_SIZE
    )
    assert metrics.rows_read < STORED_ROW_COUNT / 2


def test_healing_one_failure_avoids_full_scan(
    spark, full_warehouse, arriving, progress
):
    results_df = arriving(
        QUALITY_RESULTS, "run_id check_name status", ("000007x", "x", "fail")
    )
    healer = Healer(full_warehouse.healing_actions)
    healer.heal_run("first", make_df(spark, QUALITY_RESULTS, ""))
    assert_avoids_full_scan(
        spark, lambda: heal_continuously(results_df, healer, progress)
    )
    assert healer.actions.read().count() == STORED_ROW_COUNT + 2


def test_ingesting_one_order_avoids_full_scan(
    spark, history, arriving, progress, tmp_path
):
    mart = LiveMart.open(spark, str(tmp_path / "live"))
    mart.first_copies.upsert(history)
    order = '"order_id": "000007x", "customer_id": "", "country": "", "sale_date": "2026-05-01"'
    payload = f'{{{order}, "amount": 5, "quantity": 1}}'
    messages_df = arriving(ORDER_MESSAGES, "message_id payload", (1, payload))
    assert_avoids_full_scan(spark, lambda: mart.follow(messages_df, progress))
    assert collect_tuples(mart.read(), "total_orders") == [(1,)]


def test_resolving_one_failure_avoids_full_scan(
    spark, history, arriving, progress, tmp_path
):
    monitor = DeadlineWatch.open(spark, str(tmp_path / "watch"))
    monitor.unanswered.upsert(history)
    monitor.answers.add(history.withColumn("created_at", lit(at(-100))))
    results_df = arriving(
        QUALITY_RESULTS, "id run_id status created_at", (-1, "r", "fail", at(0))
    )
    actions_df = arriving(
        HEALING_ACTIONS, "run_id status created_at", ("000007", "success", at(0))
    )
    assert_avoids_full_scan(
        spark, lambda: monitor.follow(results_df, actions_df, progress)
    )
    assert collect_tuples(
        monitor.unanswered.read().filter("id IN (-1, 7, 8)"), "id"
    ) == [(-1,), (8,)]

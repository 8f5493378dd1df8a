"""Tests that merging runs incrementally matches merging them in a single batch."""

import pytest
from pyspark.sql.functions import col, when

from lakewarden.jobs.ingest import ingest_messages
from lakewarden.jobs.merges import CurrentOrders, GoldHistory, MergedMart
from lakewarden.operators.messages import QUARANTINED_MESSAGES
from lakewarden.operators.refine import clean_orders
from lakewarden.plans.catalog import load_expected_sql
from lakewarden.plans.sales import queries
from lakewarden.schemas import DAILY_MART, ORDER_MESSAGES, RAW_ORDERS, RUN_REQUESTS
from lakewarden.sources.inputs import read_table
from lakewarden.sources.parquet import ParquetTable
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    at,
    failing,
    make_df,
    collect_tuples,
)


@pytest.fixture
def silver(spark, awkward_dir):
    return clean_orders(read_table(spark, awkward_dir, RAW_ORDERS))


@pytest.fixture
def thirds(spark, awkward_dir):
    """Split the run requests into three batches in chronological order."""
    requests_df = read_table(spark, awkward_dir, RUN_REQUESTS)
    requested_at = col("requested_at")
    batch_id = (
        when(requested_at < at(3 * 3600), 0)
        .when(requested_at < at(23 * 3600), 1)
        .otherwise(2)
    )
    return [requests_df.filter(batch_id == i) for i in range(3)]


def test_mart_merge_is_idempotent_in_any_order(
    spark, tmp_path, awkward_dir, silver, thirds
):
    early_df, middle_df, late_df = thirds
    mart = MergedMart(spark, str(tmp_path), clock=lambda: at(7))
    mart.start_from(read_table(spark, awkward_dir, DAILY_MART))
    for batch_df in (middle_df, late_df, early_df, late_df):
        mart.merge(batch_df, silver)
    assert_matches_sql(
        mart.table.read(), load_expected_sql(queries.mart_upsert), awkward_dir
    )
    outcome_timestamps = set(collect_tuples(mart.table.read(), "outcome", "updated_at"))
    assert outcome_timestamps == {
        ("kept", at(0)),
        ("updated", at(7)),
        ("inserted", at(7)),
    }


@pytest.mark.usefixtures("tiny_slices")
def test_history_merge_is_idempotent_in_any_order(
    spark, tmp_path, awkward_dir, silver, thirds
):
    early_df, middle_df, late_df = thirds
    history = GoldHistory(spark, str(tmp_path))
    for batch_df in (early_df, late_df, middle_df.union(late_df), early_df):
        history.merge(batch_df, silver)
    assert_matches_sql(
        history.table.read(), load_expected_sql(queries.gold_history), awkward_dir
    )


def test_late_arriving_run_is_versioned_chronologically(spark, tmp_path):
    history = GoldHistory(spark, str(tmp_path))

    def merge_runs(*runs):
        request_rows = [(run_id, "dag", at(ord(run_id))) for run_id, _ in runs]
        order_rows = [(run_id, at(0).date(), amount) for run_id, amount in runs]
        history.merge(
            make_df(spark, RUN_REQUESTS, "run_id dag_id requested_at", *request_rows),
            make_df(spark, RAW_ORDERS, "run_id sale_date amount", *order_rows),
        )
        return collect_tuples(history.table.read(), "version", "run_id", "valid_to")

    assert merge_runs(("A", 5.0), ("C", 5.0)) == [(1, "A", None)]
    assert merge_runs(("B", 9.0)) == [
        (1, "A", at(66)),
        (2, "B", at(67)),
        (3, "C", None),
    ]
    assert merge_runs(("B", 5.0)) == [(1, "A", None)]


def test_orders_merge_counts_each_run_once_after_crash(
    spark, tmp_path, awkward_dir, silver, thirds
):
    early_df, middle_df, late_df = thirds
    current_orders = CurrentOrders(spark, str(tmp_path))
    current_orders.merge(late_df, silver)
    with failing(current_orders.table, "upsert", SimulatedCrash()):
        current_orders.merge(early_df, silver)
    for batch_df in (middle_df, early_df.union(late_df), middle_df):
        CurrentOrders(spark, str(tmp_path)).merge(batch_df, silver)
    assert_matches_sql(
        current_orders.table.read(),
        load_expected_sql(queries.orders_merge),
        awkward_dir,
    )


def test_each_message_is_written_once_to_bronze_or_quarantine(
    spark, tmp_path, awkward_dir, warehouse
):
    messages_df = read_table(spark, awkward_dir, ORDER_MESSAGES)
    quarantine = ParquetTable(spark, str(tmp_path / "quarantine"), QUARANTINED_MESSAGES)
    for _ in range(2):
        ingest_messages(messages_df, "r", warehouse.bronze, quarantine)
    stored_ids_df = (
        warehouse.bronze.read()
        .select("seq")
        .union(quarantine.read().select("message_id"))
    )
    assert collect_tuples(stored_ids_df) == collect_tuples(
        messages_df.select("message_id").distinct()
    )
    assert quarantine.read().drop("outcome").subtract(messages_df).isEmpty()

"""Tests that streams match batch results for any arrival order, batching, restart or replay."""

import json
import os
from datetime import timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from lakewarden.jobs.healer import Healer
from lakewarden.plans.catalog import load_expected_sql
from lakewarden.plans.sales.queries import mart_database_publish, order_ingest
from lakewarden.plans.streams import queries
from lakewarden.schemas import (
    INPUT_TABLES,
    ORDER_MESSAGES,
    QUALITY_RESULTS,
)
from lakewarden.sources.inputs import read_table, stream_table
from lakewarden.streaming.batches import StreamConfig
from lakewarden.streaming.healing import heal_continuously
from lakewarden.streaming.orders import LiveMart
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    at,
    failing,
    make_df,
    collect_tuples,
)

PARTS = 3
MONTH_SECONDS = 30 * 86_400


class Feed:
    """A test input directory that receives streamed tables in randomly ordered chunks."""

    def __init__(self, spark, source_dir: Path, input_dir: Path):
        self.spark = spark
        self.source = source_dir
        self.folder = input_dir
        self.work_dir = input_dir / "work"
        self.progress = StreamConfig(str(self.work_dir / "progress"))
        self.streamed = []

    def stream(self, spec):
        self.streamed.append(spec)
        return stream_table(self.spark, str(self.folder), spec)

    def reader(self, spec):
        return partial(read_table, self.spark, str(self.source), spec)

    def deliver(self, chunk_index):
        """Write one chunk of each streamed table, with an mtime a month before the last chunk's."""
        for spec in self.streamed if chunk_index else INPUT_TABLES:
            table = pq.read_table(self.source / f"{spec.name}.parquet")
            if spec in self.streamed:
                table = table.take(
                    Random(0).sample(range(len(table)), len(table))[chunk_index::PARTS]
                )
            file = self.folder / f"{spec.name}.parquet" / f"{chunk_index}.parquet"
            file.parent.mkdir(exist_ok=True)
            pq.write_table(table, file)
            os.utime(file, (at(-chunk_index * MONTH_SECONDS).timestamp(),) * 2)

    def play(self, run_query):
        """Restart the query for each chunk, deleting each batch's commit once to force a replay."""
        for chunk_index in range(PARTS):
            self.deliver(chunk_index)
            run_query()
            for commit_file in (str(chunk_index), f".{chunk_index}.crc"):
                (self.work_dir / "progress" / "commits" / commit_file).unlink()
        return run_query()

    def expect(self, actual_df, query):
        assert_matches_sql(actual_df, load_expected_sql(query), self.source)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return Feed(spark, awkward_dir, tmp_path)


def test_healer_processes_ledger_stream_and_skips_handled_runs(spark, feed, warehouse):
    ledger = warehouse.quality_results
    healer = Healer(warehouse.healing_actions)
    stream_config = StreamConfig(feed.progress.checkpoint, timedelta(milliseconds=100))
    healer.heal_run("handled", ledger.read())
    query = heal_continuously(ledger.stream(), healer, stream_config)
    try:
        for check_name in ("x", "y"):
            failures = [(run_id, check_name, "fail") for run_id in ("r", "handled")]
            results_df = make_df(
                spark, QUALITY_RESULTS, "run_id check_name status", *failures
            )
            ledger.append(results_df.drop("id", "created_at"), at(0))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(healer.actions.read(), "run_id", "action_name") == [
        ("handled", "quality_gate"),
        ("r", "manual_review_x"),
        ("r", "manual_review_y"),
    ]


@pytest.mark.parametrize("arrival", [(1, 2), (2, 1)])
def test_late_message_corrects_amount_overflow(spark, tmp_path, arrival):
    order = {
        "order_id": "o",
        "customer_id": "c",
        "sale_date": "2026-05-01",
        "country": "BR",
    }
    mart = LiveMart.open(spark, str(tmp_path))
    amounts = {1: 5, 2: 1e17}
    for message_id in arrival:
        payload = json.dumps(
            {**order, "quantity": 1, "amount": amounts[message_id], "extra": 10**1001}
        )
        mart.apply(
            make_df(spark, ORDER_MESSAGES, "message_id payload", (message_id, payload)),
            str(message_id),
        )
        if message_id == arrival[0] == 2:
            with pytest.raises(Exception, match="money overflow"):
                mart.read().collect()
    assert collect_tuples(mart.read(), "total_orders", "total_amount") == [
        (1, Decimal("5.00"))
    ]


def test_order_mart_recovers_from_crash_between_writes(spark, feed, tmp_path):
    mart = LiveMart.open(spark, str(tmp_path / "output"))
    messages_df = feed.reader(ORDER_MESSAGES)()
    mart.apply(messages_df.filter("message_id >= 400"), "later")
    with failing(mart.first_copies, "upsert", SimulatedCrash()):
        mart.apply(messages_df.filter("message_id < 400"), "earlier")
    mart.apply(messages_df.filter("message_id < 400"), "earlier")
    feed.expect(mart.read(), queries.stream_order_mart)
    rejected_sql = (
        f"FROM ({load_expected_sql(order_ingest)}) WHERE outcome <> 'accepted'"
    )
    assert_matches_sql(
        mart.quarantine.read(), f"SELECT message_id {rejected_sql}", feed.source
    )

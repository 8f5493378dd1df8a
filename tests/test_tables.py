"""Tests that Parquet and database tables and ledgers behave the same, even when writes fail."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnull,
    lit,
    nullif,
    raise_error,
    spark_partition_id,
    when,
)

from lakewarden.functions.times import utc_now
from lakewarden.operators.conform import BatchValidationError
from lakewarden.schemas import DAILY_MART, HEALING_RULES, QUALITY_RESULTS, RUN_EVENTS
from lakewarden.sources import files, parquet
from lakewarden.sources.database import Database, DatabaseLedger, DatabaseTable
from lakewarden.sources.parquet import ParquetLedger, ParquetTable
from tests.support import SimulatedCrash, at, failing, make_df, collect_tuples


def mart(spark, *days):
    rows = [
        (date(2026, 5, day), 1, Decimal("1.25"), Decimal("1.25"), at(1e-6))
        for day in days
    ]
    return make_df(spark, DAILY_MART, " ".join(DAILY_MART.columns), *rows)


def starts(spark, *run_ids):
    rows = [(run_id, "dag", "running") for run_id in run_ids]
    columns = ["run_id", "dag_id", "status"]
    return make_df(spark, RUN_EVENTS, " ".join(columns), *rows).select(*columns)


def rules(spark, *rows):
    return make_df(spark, HEALING_RULES, "check_name action_name", *rows)


def test_failed_replace_preserves_existing_rows(spark, any_warehouse):
    table = any_warehouse.mart
    table.replace(mart(spark, 1, 2))
    failing_expr = when(F.day("sale_date") == 4, raise_error("stopped")).otherwise(1)
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            mart(spark, 3, 4).repartition(2).withColumn("total_orders", failing_expr)
        )
    assert collect_tuples(table.read()) == collect_tuples(mart(spark, 1, 2))
    table.replace(mart(spark))
    assert table.read().collect() == []


def test_append_fills_defaults_and_continues_id_sequence(spark, any_warehouse):
    ledger = any_warehouse.run_events
    ledger.create()
    columns = "id run_id dag_id status started_at"
    ledger.load(
        make_df(spark, RUN_EVENTS, columns, (41, "old", "dag", "failed", at(0)))
    )
    appended_df = ledger.append(starts(spark, "b", "a"), at(5), ["run_id"])
    assert collect_tuples(appended_df, "id") == [(42,), (43,)]
    assert collect_tuples(ledger.read()) == [
        (41, "old", "dag", None, "failed", at(0), None, None, None, None),
        (42, "a", "dag", None, "running", at(5), None, 0, 0, None),
        (43, "b", "dag", None, "running", at(5), None, 0, 0, None),
    ]
    with pytest.raises(ValueError, match="not empty"):
        ledger.load(appended_df)


def test_append_is_idempotent_per_batch_label(spark, any_warehouse):
    ledger = any_warehouse.run_events
    for label in ("one", "two", "one"):
        ledger.append(starts(spark, label), at(0), label=label)
        ledger.append(starts(spark), at(0))
    assert collect_tuples(ledger.read(), "id", "run_id") == [(1, "one"), (2, "two")]


def test_edge_case_values_round_trip(spark, any_warehouse):
    columns = (
        "id run_id check_name status observed_value threshold_value details created_at"
    )
    rows = [
        (-1, "é\U0001f600", "", "fail ", math.inf, 0.1, "x" * 100_000, at(0.000001)),
        (2**62, "'", "c", "fail", None, 5e-324, None, at(0)),
    ]
    any_warehouse.quality_results.load(make_df(spark, QUALITY_RESULTS, columns, *rows))
    assert collect_tuples(any_warehouse.quality_results.read()) == rows


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda df: df.drop("dag_id"), "requires"),
        (lambda df: df.withColumn("run_id", nullif("run_id", lit("b"))), "nulls"),
        (lambda df: df.withColumn("started_at", lit(None)), "nulls"),
        (lambda df: df.withColumn("record_in", lit(1)), "does not take the columns"),
    ],
)
def test_invalid_batch_is_rejected_without_partial_write(
    spark, warehouse, spoil, complaint
):
    with pytest.raises(BatchValidationError, match=complaint):
        warehouse.run_events.append(spoil(starts(spark, "a", "b")), at(0))
    assert warehouse.run_events.read().collect() == []


def streamed(ledger, checkpoint_dir):
    """Stream the entire ledger and return its sorted ``(id, run_id)`` pairs."""
    rows = []
    writer = ledger.stream().writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: rows.extend(collect_tuples(batch_df, "id", "run_id"))
    )
    writer.start(checkpointLocation=str(checkpoint_dir)).awaitTermination()
    return sorted(rows)


def test_uncommitted_write_is_invisible_to_batch_and_streaming_reads(spark, tmp_path):
    ledger = ParquetLedger(spark, str(tmp_path / "ledger"), RUN_EVENTS)
    with failing(files, "rename_if_free", SimulatedCrash()):
        ledger.append(starts(spark, "stopped"), at(0), label="stopped")
    assert ledger.read().collect() == []
    for run_id in ("a", "b"):
        ledger.append(starts(spark, run_id), at(0))
    assert not ledger.has("stopped")
    assert collect_tuples(ledger.read(), "id", "run_id") == [(1, "a"), (2, "b")]
    assert streamed(ledger, tmp_path / "progress") == [(1, "a"), (2, "b")]


def test_compaction_preserves_rows_labels_ids_and_stream_output(spark, tmp_path):
    ledger = ParquetLedger(spark, str(tmp_path / "ledger"), RUN_EVENTS)
    for run_id in "ab":
        ledger.append(starts(spark, run_id), at(0), label=run_id)
    ledger.compact()
    assert len(ledger.read().inputFiles()) == 1 and len(ledger.superseded()) == 2
    for run_id in "abc":
        ledger.append(starts(spark, run_id), at(0), label=run_id)
    assert collect_tuples(ledger.read(), "id", "run_id") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert streamed(ledger, tmp_path / "progress") == [(1, "a"), (2, "b"), (3, "c")]


@pytest.mark.parametrize("untouched", [0, 5000])
def test_compaction_preserves_upserts_and_deletes(
    spark, tmp_path, monkeypatch, untouched
):
    monkeypatch.setattr(parquet, "MAX_LIVE_FOLDERS", 3)
    table, expected = ParquetTable(spark, str(tmp_path), HEALING_RULES), {}
    initial = {"a": "1", "b": "1"} | {f"k{i}": "0" for i in range(untouched)}
    for changes in [
        initial,
        {"a": "2", None: "2"},
        {"a": None, "b": None},
        {None: "4"},
        {"a": "5"},
    ]:
        table.upsert(rules(spark, *changes.items()), remove_if=isnull("action_name"))
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_tuples(table.read()) == collect_tuples(
            rules(spark, *expected.items())
        )
    # Compacting small changes does not rewrite a large base directory.
    assert len(table.superseded()) == (3 if untouched else 4)
    assert not any(
        old_dir in file
        for old_dir in table.superseded()
        for file in table.read().inputFiles()
    )


def test_database_mart_enforces_primary_key_after_replace(spark, database):
    table = DatabaseTable(database, DAILY_MART, "mart.daily_sales")
    table.replace(mart(spark, 1))
    table.replace(mart(spark, 2))
    with pytest.raises(BatchValidationError, match="repeat their key"):
        table.replace(mart(spark, 3, 3))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute("INSERT INTO mart.daily_sales SELECT * FROM mart.daily_sales")
    assert collect_tuples(table.read()) == collect_tuples(mart(spark, 2))


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_fill = DatabaseTable._fill
    write_counts = iter([2, 1])

    def fill_twice_on_first_call(self, staging_table, df):
        for _ in range(next(write_counts)):
            original_fill(self, staging_table, df)

    monkeypatch.setattr(DatabaseTable, "_fill", fill_twice_on_first_call)
    ledger = DatabaseLedger(database, RUN_EVENTS)
    ledger.append(starts(spark, "a", "b"), at(0))
    assert collect_tuples(ledger.read(), "run_id") == [("a",), ("b",)]


def test_database_ledger_read_returns_partitioned_snapshot(spark, database):
    jdbc_options = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    ledger = DatabaseLedger(
        Database(spark, database.url, jdbc_options, connections=4), RUN_EVENTS
    )
    ledger.append(starts(spark, *map(str, range(40))), at(0))
    snapshot_df = ledger.read()
    ledger.append(starts(spark, "later"), at(0))
    assert snapshot_df.count() == 40
    assert snapshot_df.select(spark_partition_id()).distinct().count() == 4


def test_ledger_supports_concurrent_writers(spark, any_warehouse):
    ledger = any_warehouse.run_events
    ledger.create()
    batches = [[f"{writer}-{i}" for i in range(5)] for writer in "abc"]
    with ThreadPoolExecutor() as pool:
        appended_dfs = list(
            pool.map(lambda ids: ledger.append(starts(spark, *ids), at(0)), batches)
        )
    assert [collect_tuples(df, "run_id") for df in appended_dfs] == [
        list(zip(ids)) for ids in batches
    ]
    assert ledger.read().select("id").distinct().count() == 15


def test_external_inserts_get_defaults_and_are_read_incrementally(spark, database):
    ledger = DatabaseLedger(database, RUN_EVENTS)
    ledger.append(starts(spark, "a", "b"), at(0))
    database.execute(
        "INSERT INTO run_events (run_id, dag_id, status) VALUES ('c', 'd', 'running')"
    )
    new_df = ledger.read(after_id=2)
    ((*row, started_at),) = collect_tuples(
        new_df, "id", "run_id", "records_in", "records_out", "started_at"
    )
    assert row == [3, "c", 0, 0] and abs(utc_now() - started_at) < timedelta(minutes=10)
    assert ledger.read(after_id=3).collect() == []

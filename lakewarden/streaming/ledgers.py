"""Streaming views of the ledgers: gauges, run states and windowed failure rates.

Each is a streaming aggregation without a watermark, because late rows must still be counted.
Spark's state store holds the totals, so a replayed batch rewrites the same absolute values.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from lakewarden.functions.times import HOUR, Clock, to_micros, utc_now
from lakewarden.operators import gauges
from lakewarden.operators.refine import add_audit_timestamp
from lakewarden.operators.runs import get_current_states
from lakewarden.schemas import (
    CHECK_STATUSES,
    DOUBLE,
    FAIL,
    LONG,
    TEXT,
    TIMESTAMP,
    TableSpec,
    optional,
    required,
)
from lakewarden.sources.inputs import TableReader
from lakewarden.sources.parquet import ParquetTable
from lakewarden.streaming.batches import StreamConfig, start_foreach_batch

FAILURE_WINDOW = timedelta(hours=6)

LIVE_GAUGES = TableSpec(
    "live_gauges",
    (
        required("metric", TEXT),
        optional("status", TEXT),
        required("value", DOUBLE),
        required("ts", TIMESTAMP),
    ),
    key=("metric", "status"),
)

RUN_STATES = TableSpec(
    "run_states",
    (
        required("run_id", TEXT),
        required("dag_id", TEXT),
        required("status", TEXT),
        optional("records_in", LONG),
        optional("records_out", LONG),
        optional("error_message", TEXT),
        required("first_started_at", TIMESTAMP),
        required("updated_at", TIMESTAMP),
        required("attempts", LONG),
    ),
    key=("run_id",),
)

CHECK_WINDOWS = TableSpec(
    "check_windows",
    (
        required("window_start", TIMESTAMP),
        required("window_end", TIMESTAMP),
        required("check_name", TEXT),
        required("results", LONG),
        required("failures", LONG),
        required("failure_rate", DOUBLE),
    ),
    key=("window_start", "check_name"),
)


def track_gauges(
    events: DataFrame,
    results: DataFrame,
    actions: DataFrame,
    read_mart: TableReader,
    table: ParquetTable,
    config: StreamConfig,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Write all ten gauges to a ``LIVE_GAUGES`` table after each batch, using one row of state."""

    def write_gauges(totals: DataFrame, _label: str) -> None:
        table.replace(
            add_audit_timestamp(
                gauges.build_gauge_snapshot(totals, read_mart()), "ts", clock()
            )
        )

    totals = gauges.ledger_totals(events, results, actions)
    return start_foreach_batch(totals, config, write_gauges, "complete")


def track_run_states(
    events: DataFrame, table: ParquetTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert the runs updated by each batch into a ``RUN_STATES`` table."""
    return _upsert_updates(get_current_states(events), table, config)


def track_failure_rates(
    results: DataFrame,
    table: ParquetTable,
    config: StreamConfig,
    window_duration: timedelta = FAILURE_WINDOW,
    slide_duration: timedelta = HOUR,
) -> StreamingQuery:
    """Upsert each check's failure rate per sliding window into a ``CHECK_WINDOWS`` table."""
    window = F.window(
        "created_at",
        *(
            f"{to_micros(duration)} microseconds"
            for duration in (window_duration, slide_duration)
        ),
    )
    failure_rates = (
        results.filter(col("status").isin(*CHECK_STATUSES))
        .groupBy(window, "check_name")
        .agg(
            count("*").alias("results"),
            count_if(col("status") == FAIL).alias("failures"),
        )
        .withColumn("failure_rate", col("failures") / col("results"))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return _upsert_updates(failure_rates, table, config)


def _upsert_updates(
    updates: DataFrame, table: ParquetTable, config: StreamConfig
) -> StreamingQuery:
    return start_foreach_batch(
        updates, config, lambda batch_df, _label: table.upsert(batch_df), "update"
    )

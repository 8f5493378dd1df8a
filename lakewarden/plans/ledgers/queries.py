"""Queries that list, append to, audit and transfer the ledgers and the mart."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from lakewarden.operators.schedule import RUN_ORDER
from lakewarden.plans.workspace import Workspace
from lakewarden.schemas import (
    DAILY_MART,
    HEALING_ACTIONS,
    LEDGERS,
    QUALITY_RESULTS,
    RUN_EVENTS,
    RUN_REQUESTS,
    RUNNING,
)
from lakewarden.session import materialize
from lakewarden.sources.database import Database, DatabaseLedger, resolve_database
from lakewarden.sources.inputs import read_table, read_tables

# A fixed default timestamp keeps the appended rows deterministic.
DEFAULT_START_TIME = datetime(2026, 5, 4, tzinfo=UTC)


def ledger_conform_append(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_START_TIME
) -> DataFrame:
    """Append a start event with column defaults for each requested run and return the ledger.

    Writers provide only the columns they have; the table fills in IDs, timestamps and zero counts.
    """
    ledger = Workspace(spark).ledger(RUN_EVENTS)
    ledger.load(read_table(spark, data_dir, RUN_EVENTS))
    start_events = read_table(spark, data_dir, RUN_REQUESTS).withColumn(
        "status", lit(RUNNING)
    )
    ledger.append(start_events, now, RUN_ORDER)
    return ledger.read()

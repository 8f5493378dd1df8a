"""Ingest raw order messages, writing valid ones to bronze and quarantining the rest."""

from pyspark.sql import DataFrame

from lakewarden.operators.messages import split_messages, validate_messages
from lakewarden.sources.lake import RunLake
from lakewarden.sources.parquet import ParquetTable


def ingest_messages(
    messages: DataFrame, run_id: str, bronze: RunLake, quarantine: ParquetTable
) -> DataFrame:
    """Write valid messages to bronze as one run and return each distinct message with its outcome.

    Only rejected payloads are shuffled. Both the bronze and quarantine writes are idempotent.
    """
    validated = validate_messages(messages)
    orders, rejected = split_messages(validated)
    bronze.replace_run(orders, run_id)
    quarantine.upsert(rejected)
    return validated

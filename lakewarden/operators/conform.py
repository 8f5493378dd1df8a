"""Conform incoming rows to a table spec: types, defaults, not-null constraints and ids."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from lakewarden.operators.ordering import number_rows
from lakewarden.schemas import TableSpec
from lakewarden.session import materialize


class BatchValidationError(ValueError):
    """Raised when a batch violates its table spec. No rows from the batch are written."""


def conform_to_schema(df: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Cast all table columns except ``id`` and add missing columns with their defaults.

    Explicit nulls are never replaced by defaults. Other columns of ``df`` pass through.
    """
    defaults = {**spec.defaults, spec.clock_column: now}
    column_exprs = {}
    for field in spec.fields:
        if field.name == "id":
            continue
        if field.name in df.columns:
            column_exprs[field.name] = col(field.name).cast(field.dataType)
        elif field.nullable or field.name in defaults:
            column_exprs[field.name] = lit(defaults.get(field.name)).cast(
                field.dataType
            )
        else:
            raise BatchValidationError(f"{spec.name} requires the column {field.name}")
    return df.withColumns(column_exprs)


def prepare_ledger_batch(
    df: DataFrame, spec: TableSpec, now: datetime, order_by: Sequence[str] = ()
) -> DataFrame | None:
    """Conform and validate a ledger batch and assign ids from 1. Return None if it is empty.

    Ids are assigned in ``order_by`` order, which defaults to all input columns and may include
    columns outside the table. The batch is materialized so the validated rows are the ones written.
    """
    unknown_cols = set(df.columns) - (set(spec.columns) - {"id"}) - set(order_by)
    if unknown_cols:
        raise BatchValidationError(
            f"{spec.name} does not take the columns {sorted(unknown_cols)}"
        )
    batch = materialize(conform_to_schema(df, spec, now))

    required = [f.name for f in spec.fields if not f.nullable and f.name in df.columns]
    row_count, *non_null_counts = batch.agg(count("*"), *map(count, required)).first()
    null_cols = [
        name for name, n in zip(required, non_null_counts, strict=True) if n < row_count
    ]
    if null_cols:
        raise BatchValidationError(f"{spec.name} does not take nulls in {null_cols}")
    if row_count == 0:
        return None
    return number_rows(batch, order_by or df.columns, "id", size=row_count).select(
        *spec.columns
    )

"""Shared helpers for building test tables and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout, suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from lakewarden.schemas import TableSpec

START = datetime(2026, 5, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after ``START``."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``spec``. Omitted columns are null."""
    schema = pa.schema(
        [(column.name, to_arrow_type(column.dataType)) for column in spec.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, spec: TableSpec, columns: str, *rows: tuple
) -> DataFrame:
    """Build a DataFrame with the schema of ``spec`` from values for the space-separated ``columns``."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(spec, records))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    return _sorted_tuples((df.select(*columns) if columns else df).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@dataclass
class SparkActivity:
    """The physical plan of each Spark action run in a block, and their aggregate metrics."""

    plans: list[str] = field(default_factory=list)
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0


@contextmanager
def watching(spark: SparkSession) -> Iterator[SparkActivity]:
    """Yield a ``SparkActivity`` that is populated from Spark's status stores when the block exits."""
    context = spark._jsc.sc()
    sql_store = spark._jsparkSession.sharedState().statusStore()

    def get_next_ids() -> tuple[int, int, int]:
        context.listenerBus().waitUntilEmpty()
        latest = sql_store.executionsList(max(sql_store.executionsCount() - 1, 0), 1)
        next_execution_id = 0 if latest.isEmpty() else latest.head().executionId() + 1
        scheduler = context.dagScheduler()
        return next_execution_id, scheduler.numTotalJobs(), scheduler.nextStageId()

    activity = SparkActivity()
    start_ids = get_next_ids()
    yield activity
    execution_ids, job_ids, stage_ids = map(range, start_ids, get_next_ids())
    executions = (
        option.get()
        for option in map(sql_store.execution, execution_ids)
        if option.isDefined()
    )
    activity.plans = [execution.physicalPlanDescription() for execution in executions]
    activity.jobs = len(job_ids)
    for stage_id in stage_ids:
        # Skipped stages may already have been evicted from the status store.
        with suppress(Py4JJavaError):
            stage = context.statusStore().lastStageAttempt(stage_id)
            activity.rows_read += stage.inputRecords()
            activity.rows_shuffled += stage.shuffleWriteRecords()
            activity.rows_written += stage.outputRecords()


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that types and rows match the DuckDB result for every column that ``sql`` returns."""
    expected = run_sql(sql, data_dir)
    actual = result_df.select(
        *(c for c in result_df.columns if c in expected.column_names)
    ).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns:
        return
    for row, expected_row in zip(
        _sorted_tuples(actual), _sorted_tuples(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | None]) -> Iterator[None]:
    """Temporarily override the Spark session configuration. A value of None unsets the key."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(BaseException):
    """A simulated process crash that ``except Exception`` does not catch."""


@contextmanager
def failing(owner: object, method: str, error: BaseException) -> Iterator[None]:
    """Patch a method to raise ``error`` and assert that the block raises that same instance."""
    with mock.patch.object(owner, method, side_effect=error), pytest.raises(
        type(error)
    ) as exc_info:
        yield
    assert exc_info.value is error


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (1, value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

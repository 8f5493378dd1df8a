"""Table definitions: schemas, nullability, primary keys, defaults and status values."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampType()

# Status values for the three ledgers, matched exactly. Checks use "fail"; the others use "failed".
RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"
PASS, FAIL = "pass", "fail"
RUN_STATUSES = (RUNNING, SUCCESS, FAILED)
FINAL_STATUSES = (SUCCESS, FAILED)
CHECK_STATUSES = (PASS, FAIL)
ACTION_STATUSES = (SUCCESS, SKIPPED, FAILED)
SETTLING_STATUSES = (SUCCESS, SKIPPED)


@dataclass(frozen=True)
class TableSpec:
    """A storage-independent table definition.

    ``defaults`` fill columns missing from an appended batch; ``clock_column`` defaults to the
    append timestamp.
    """

    name: str
    fields: tuple[StructField, ...]
    key: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    clock_column: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) `{c.name}`"
            for c in self.fields
        ]


def required(name: str, data_type: DataType) -> StructField:
    """Define a non-nullable column."""
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType) -> StructField:
    """Define a nullable column."""
    return StructField(name, data_type, nullable=True)


# The data contract for orders. Bronze stores unvalidated data, so these columns are nullable there.
ORDER = TableSpec(
    "order",
    (
        required("order_id", TEXT),
        required("customer_id", TEXT),
        required("sale_date", DATE),
        required("amount", DOUBLE),
        required("quantity", INT),
        required("country", TEXT),
    ),
    key=("order_id",),
)
ORDER_VALUES = [name for name in ORDER.columns if name not in ORDER.key]
DELIVERED_ORDER_FIELDS = tuple(
    optional(column.name, column.dataType) for column in ORDER.fields
)

RAW_ORDERS = TableSpec(
    "raw_orders",
    (required("seq", LONG), required("run_id", TEXT), *DELIVERED_ORDER_FIELDS),
)

SILVER_ORDERS = TableSpec(
    "silver_orders", (*RAW_ORDERS.fields, required("ingested_at", TIMESTAMP))
)

ORDER_MESSAGES = TableSpec(
    "order_messages",
    (
        required("message_id", LONG),
        required("sent_at", TIMESTAMP),
        optional("payload", TEXT),
    ),
)

RUN_REQUESTS = TableSpec(
    "run_requests",
    (
        required("run_id", TEXT),
        required("dag_id", TEXT),
        required("requested_at", TIMESTAMP),
    ),
    key=("run_id",),
)

DAILY_MART = TableSpec(
    "daily_mart",
    (
        required("sale_date", DATE),
        required("total_orders", LONG),
        required("total_amount", MONEY),
        required("avg_amount", MONEY),
        required("updated_at", TIMESTAMP),
    ),
    key=("sale_date",),
    clock_column="updated_at",
)

RUN_EVENTS = TableSpec(
    "run_events",
    (
        required("id", LONG),
        required("run_id", TEXT),
        required("dag_id", TEXT),
        optional("task_id", TEXT),
        required("status", TEXT),
        required("started_at", TIMESTAMP),
        optional("finished_at", TIMESTAMP),
        optional("records_in", LONG),
        optional("records_out", LONG),
        optional("error_message", TEXT),
    ),
    key=("id",),
    defaults={"records_in": 0, "records_out": 0},
    clock_column="started_at",
)

QUALITY_RESULTS = TableSpec(
    "quality_results",
    (
        required("id", LONG),
        required("run_id", TEXT),
        required("check_name", TEXT),
        required("status", TEXT),
        optional("observed_value", DOUBLE),
        optional("threshold_value", DOUBLE),
        optional("details", TEXT),
        required("created_at", TIMESTAMP),
    ),
    key=("id",),
    clock_column="created_at",
)

HEALING_ACTIONS = TableSpec(
    "healing_actions",
    (
        required("id", LONG),
        required("run_id", TEXT),
        required("action_name", TEXT),
        required("status", TEXT),
        optional("details", TEXT),
        required("created_at", TIMESTAMP),
    ),
    key=("id",),
    clock_column="created_at",
)

METRIC_SAMPLES = TableSpec(
    "metric_samples",
    (
        required("ts", TIMESTAMP),
        required("instance", TEXT),
        required("metric", TEXT),
        optional("status", TEXT),
        optional("value", DOUBLE),
    ),
    key=("instance", "metric", "status", "ts"),
)

CHECK_SPECS = TableSpec(
    "check_specs",
    (
        required("check_name", TEXT),
        required("measure", TEXT),
        optional("column_name", TEXT),
        required("comparator", TEXT),
        required("threshold", DOUBLE),
    ),
    key=("check_name",),
)

HEALING_RULES = TableSpec(
    "healing_rules",
    (required("check_name", TEXT), required("action_name", TEXT)),
    key=("check_name",),
)

TASK_ERRORS = TableSpec(
    "task_errors",
    (
        required("id", LONG),
        required("run_id", TEXT),
        required("logged_at", TIMESTAMP),
        optional("message", TEXT),
    ),
    key=("id",),
)

LEDGERS = (RUN_EVENTS, QUALITY_RESULTS, HEALING_ACTIONS)

INPUT_TABLES = (
    RAW_ORDERS,
    RUN_REQUESTS,
    ORDER_MESSAGES,
    *LEDGERS,
    METRIC_SAMPLES,
    DAILY_MART,
    CHECK_SPECS,
    HEALING_RULES,
    TASK_ERRORS,
)

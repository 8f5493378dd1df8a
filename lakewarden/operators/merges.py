"""Merge overlapping runs into a single mart, order table or version history.

Each function takes the stored table and new runs, and returns only the rows to upsert.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from lakewarden.operators.dedup import keep_last
from lakewarden.operators.joins import lookup
from lakewarden.operators.ordering import Following, Ordering, Preceding, RunningSum
from lakewarden.operators.schedule import RUN_ORDER
from lakewarden.schemas import (
    DAILY_MART,
    DATE,
    DELIVERED_ORDER_FIELDS,
    LONG,
    MONEY,
    ORDER_VALUES,
    TEXT,
    TIMESTAMP,
    TableSpec,
    optional,
    required,
)

MERGED_MART = TableSpec(
    "merged_mart",
    (
        *DAILY_MART.fields,
        optional("source_run_id", TEXT),
        optional("source_requested_at", TIMESTAMP),
        required("outcome", TEXT),
    ),
    key=DAILY_MART.key,
    defaults={"outcome": "kept"},
)

CURRENT_ORDERS = TableSpec(
    "current_orders",
    (
        *DELIVERED_ORDER_FIELDS,
        required("first_run_id", TEXT),
        required("last_run_id", TEXT),
        required("runs", LONG),
        required("first_requested_at", TIMESTAMP),
        required("last_requested_at", TIMESTAMP),
    ),
    key=("order_id",),
)

RUN_TOTALS = TableSpec(
    "run_totals",
    (
        required("dag_id", TEXT),
        required("sale_date", DATE),
        required("requested_at", TIMESTAMP),
        required("run_id", TEXT),
        required("total_orders", LONG),
        required("total_amount", MONEY),
    ),
    key=("sale_date", "dag_id", "run_id"),
)

GOLD_HISTORY = TableSpec(
    "gold_history",
    (
        required("dag_id", TEXT),
        required("sale_date", DATE),
        required("version", LONG),
        required("run_id", TEXT),
        required("total_orders", LONG),
        required("total_amount", MONEY),
        required("valid_from", TIMESTAMP),
        optional("valid_to", TIMESTAMP),
    ),
    key=("sale_date", "dag_id", "version"),
)


def compute_mart_changes(mart: DataFrame, gold: DataFrame, now: datetime) -> DataFrame:
    """Return the daily rows to upsert into the merged mart.

    ``gold`` holds the run requests and their daily totals. Runs redeliver the same orders, so each
    date takes the totals of its latest run and is never summed across runs. A run older than the
    one that wrote the stored row is ignored.
    """
    existing_df = mart.select(
        "sale_date", _run_rank("source").alias("held_by"), "outcome"
    )
    was_published = col("outcome").isin("kept", "updated")
    return (
        keep_last(gold, ["sale_date"], RUN_ORDER)
        .withColumnsRenamed({name: f"source_{name}" for name in RUN_ORDER})
        .join(existing_df, "sale_date", "left")
        .filter(isnull("held_by") | (_run_rank("source") >= col("held_by")))
        .withColumn("outcome", when(was_published, "updated").otherwise("inserted"))
        .withColumn("updated_at", lit(now))
        .select(*MERGED_MART.columns)
    )


def compute_order_changes(orders: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the updated state of each order in ``silver``.

    ``silver`` must include each run's ``requested_at``, and its runs must not already be merged
    into ``orders``. Runs may arrive out of order: the latest run's values take precedence, and the
    first run and run count remain correct.
    """
    run_columns = {
        f"{prefix}_{name}": col(name)
        for prefix in ("first", "last")
        for name in RUN_ORDER
    }
    incoming_df = (
        silver.filter(isnotnull("order_id"))
        .withColumns({**run_columns, "runs": lit(1)})
        .select(*CURRENT_ORDERS.columns)
    )
    matched_df = lookup(
        orders, incoming_df.select("order_id").distinct(), ["order_id"], "left_semi"
    )
    first_run = struct("first_requested_at", "first_run_id")
    last_run = struct("last_requested_at", "last_run_id", *ORDER_VALUES)
    return (
        incoming_df.unionByName(matched_df)
        .groupBy("order_id")
        .agg(
            F.min(first_run).alias("first"),
            F.max(last_run).alias("last"),
            F.sum("runs").alias("runs"),
        )
        .select("order_id", "first.*", "last.*", "runs")
    )


def compute_history_changes(history: DataFrame, totals: DataFrame) -> DataFrame:
    """Recompute the SCD Type 2 versions for the dates in ``totals``.

    ``totals`` is a stored table with the ``RUN_TOTALS`` of every run that ever covered these dates.
    A run starts a new version when its totals differ from the previous run's. Stored versions that
    are now obsolete are returned with a null ``run_id``.
    """
    day_keys = ["dag_id", "sale_date"]
    metrics = struct("total_orders", "total_amount")
    ordering = Ordering.of(totals, day_keys, RUN_ORDER)
    lagged_df = ordering.scan(totals, previous=Preceding(metrics))
    changes = ordering.settle(lagged_df.filter(~col("previous").eqNullSafe(metrics)))
    versions = ordering.scan(
        changes, version=RunningSum(lit(1)), valid_to=Following(col("requested_at"))
    )
    existing_df = history.join(
        totals.select(*day_keys).distinct(), day_keys, "left_semi"
    )
    merged_df = versions.join(
        existing_df.select(*GOLD_HISTORY.key), list(GOLD_HISTORY.key), "full"
    )
    return merged_df.withColumnRenamed("requested_at", "valid_from").select(
        *GOLD_HISTORY.columns
    )


def _run_rank(prefix: str) -> Column:
    return struct(*(f"{prefix}_{name}" for name in RUN_ORDER))

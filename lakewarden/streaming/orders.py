"""Incrementally update daily sales from a stream of raw order messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from lakewarden.functions.numbers import round_to_cents, is_valid_amount
from lakewarden.functions.times import Clock, utc_now
from lakewarden.operators.dedup import keep_first
from lakewarden.operators.joins import build_key_filter
from lakewarden.operators.messages import (
    QUARANTINED_MESSAGES,
    split_messages,
    validate_messages,
)
from lakewarden.operators.refine import add_audit_timestamp, with_money_columns
from lakewarden.schemas import (
    DAILY_MART,
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    TIMESTAMP,
    TableSpec,
    required,
)
from lakewarden.session import materialize
from lakewarden.sources.parquet import ParquetTable
from lakewarden.streaming.batches import StreamConfig, start_foreach_batch

FIRST_COPIES = TableSpec(
    "first_copies",
    (
        required("order_id", TEXT),
        required("seq", LONG),
        required("sale_date", DATE),
        required("amount", DOUBLE),
    ),
    key=("order_id",),
)

DAY_TOTALS = TableSpec(
    "day_totals",
    (
        required("sale_date", DATE),
        required("total_orders", LONG),
        required("total_amount", DecimalType(32, 2)),
        required("updated_at", TIMESTAMP),
    ),
    key=("sale_date",),
)


@dataclass(frozen=True)
class LiveMart:
    """A daily sales mart built from each order's earliest valid message, even if it arrives late.

    When a message with a lower ``seq`` arrives for an existing order, the previous amount is
    retracted from its sale date and the new amount is added to the new message's date. Totals are
    never recomputed from scratch. They are stored with higher precision than the money type, so an
    oversized amount does not block the stream while it awaits correction.
    """

    days: ParquetTable
    first_copies: ParquetTable
    quarantine: ParquetTable
    clock: Clock = utc_now

    @classmethod
    def open(cls, spark: SparkSession, root: str, clock: Clock = utc_now) -> "LiveMart":
        """Open the three tables under ``root``."""
        specs = (DAY_TOTALS, FIRST_COPIES, QUARANTINED_MESSAGES)
        return cls(
            *(ParquetTable(spark, f"{root}/{spec.name}", spec) for spec in specs), clock
        )

    def read(self) -> DataFrame:
        """Return the mart. Reads fail while any daily total overflows the money type."""
        return with_money_columns(self.days.read()).select(*DAILY_MART.columns)

    def follow(self, messages: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start a query that applies each micro-batch of the message stream."""
        return start_foreach_batch(messages, config, self.apply)

    def apply(self, messages: DataFrame, label: str) -> None:
        """Apply one micro-batch idempotently.

        ``first_copies`` is written last. Until that commit, a replay derives the same changes, and
        the label prevents them from being applied to the daily totals twice.
        """
        if self.first_copies.has(label):
            return
        orders, rejected_df = split_messages(validate_messages(messages))
        self.quarantine.upsert(rejected_df, label=label)
        changes = materialize(
            self._new_first_copies(orders.select(*FIRST_COPIES.columns))
        )
        self.days.upsert(self._changed_days(changes), col("total_orders") == 0, label)
        self.first_copies.upsert(changes, label=label)

    def _new_first_copies(self, orders: DataFrame) -> DataFrame:
        """Return the orders that are new or have a lower ``seq`` than their ``stored`` record."""
        deduped_df = materialize(keep_first(orders, ["order_id"], ["seq"]))
        existing_df = self.first_copies.read(
            build_key_filter(deduped_df.select("order_id"))
        )
        stored_df = existing_df.select(
            "order_id", struct("seq", "sale_date", "amount").alias("stored")
        )
        is_earliest = isnull("stored") | (col("seq") < col("stored.seq"))
        return deduped_df.join(stored_df, "order_id", "left").filter(is_earliest)

    def _changed_days(self, changes: DataFrame) -> DataFrame:
        def build_deltas(orders: DataFrame, sign: int) -> DataFrame:
            return orders.filter(is_valid_amount(col("amount"))).select(
                "sale_date",
                lit(sign).alias("total_orders"),
                (round_to_cents(col("amount")) * sign).alias("total_amount"),
            )

        deltas = build_deltas(changes, 1).unionByName(
            build_deltas(changes.select("stored.*"), -1)
        )
        previous_totals = self.days.read().join(
            deltas.select("sale_date").distinct(), "sale_date", "semi"
        )
        totals = (
            deltas.unionByName(previous_totals.select(*deltas.columns))
            .groupBy("sale_date")
            .agg(
                *(F.sum(name).alias(name) for name in ("total_orders", "total_amount"))
            )
        )
        return add_audit_timestamp(totals, "updated_at", self.clock())

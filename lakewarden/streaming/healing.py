"""Remediate check failures as they arrive, and track those not remediated by their deadline."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from lakewarden.functions.times import shift
from lakewarden.jobs.healer import Healer
from lakewarden.operators.healing import (
    SWEEP_INTERVAL,
    get_failed_checks,
    get_resolved_runs,
)
from lakewarden.operators.healing_review import (
    get_failures_with_deadline,
    flag_answered_failures,
)
from lakewarden.operators.joins import build_key_filter, lookup
from lakewarden.schemas import FAIL, LONG, SUCCESS, TEXT, TIMESTAMP, TableSpec, required
from lakewarden.session import materialize
from lakewarden.sources.parquet import ParquetLog, ParquetTable
from lakewarden.streaming.batches import StreamConfig, start_foreach_batch

ADOPTED_RUNS = TableSpec("adopted_runs", (required("run_id", TEXT),), key=("run_id",))

ANSWERS = TableSpec(
    "answers", (required("run_id", TEXT), required("created_at", TIMESTAMP))
)

UNANSWERED_FAILURES = TableSpec(
    "unanswered_failures",
    (
        required("id", LONG),
        required("run_id", TEXT),
        required("check_name", TEXT),
        required("failed_at", TIMESTAMP),
        required("deadline", TIMESTAMP),
    ),
    key=("run_id", "id"),
)


def heal_continuously(
    results: DataFrame,
    healer: Healer,
    config: StreamConfig,
    prior_actions: DataFrame | None = None,
) -> StreamingQuery:
    """Record each healing action once, for all runs not already resolved by another writer.

    A run is resolved by ``prior_actions`` or, if omitted, by other writers' actions in the healer's
    ledger. This job's own actions do not resolve a run, so later failures in the same run are also
    remediated. Actions already in the ledger are skipped, which makes replays idempotent.
    Each batch uses only the ledger rows for its own runs.
    """
    adopted_path = f"{config.checkpoint}/{ADOPTED_RUNS.name}"
    adopted_runs = ParquetTable(results.sparkSession, adopted_path, ADOPTED_RUNS)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        failures = materialize(get_failed_checks(batch_df))
        run_filter = build_key_filter(failures.select("run_id"))
        if prior_actions is None:
            resolved_runs = get_resolved_runs(
                run_filter(healer.actions.read())
            ).subtract(adopted_runs.read(run_filter))
            adopted_runs.upsert(
                failures.select("run_id").subtract(resolved_runs), label=label
            )
        else:
            resolved_runs = get_resolved_runs(run_filter(prior_actions))
        healer.heal_failures(
            lookup(failures, resolved_runs, ["run_id"], "left_anti"), run_filter
        )

    failed_results = results.filter(col("status") == FAIL)
    return start_foreach_batch(
        failed_results.select("run_id", "check_name", "status", "created_at"),
        config,
        process_batch,
    )


@dataclass(frozen=True)
class DeadlineWatch:
    """Maintains a table of failures with no successful action within the ``grace`` period.

    A stream-stream join requires a watermark and would drop late rows, so both sides are persisted
    in tables instead. A failure is inserted immediately and deleted when a matching action arrives.
    """

    unanswered: ParquetTable
    answers: ParquetLog
    grace: timedelta = SWEEP_INTERVAL

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, grace: timedelta = SWEEP_INTERVAL
    ) -> "DeadlineWatch":
        """Open the two tables under ``root``."""
        unanswered = ParquetTable(
            spark, f"{root}/{UNANSWERED_FAILURES.name}", UNANSWERED_FAILURES
        )
        return cls(
            unanswered, ParquetLog(spark, f"{root}/{ANSWERS.name}", ANSWERS), grace
        )

    def follow(
        self, results: DataFrame, actions: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start a query that applies each micro-batch of the two ledger streams."""
        successful_actions = actions.filter(col("status") == SUCCESS).select(
            *ANSWERS.columns
        )
        failures = get_failures_with_deadline(results, self.grace)
        combined_df = failures.unionByName(successful_actions, allowMissingColumns=True)
        return start_foreach_batch(combined_df, config, self.apply)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch of failures and successful actions (rows with a null ``id``).

        Both stored tables are filtered to the batch's runs and its time range, padded by ``grace``.
        """
        batch_df = materialize(batch_df)
        new_actions = batch_df.filter(isnull("id")).select(*ANSWERS.columns)
        new_failures = batch_df.filter(isnotnull("id")).select(
            *UNANSWERED_FAILURES.columns
        )
        self.answers.add(
            new_actions.distinct().sortWithinPartitions("created_at"), label
        )

        run_filter = build_key_filter(batch_df.select("run_id"))
        event_time = coalesce("failed_at", "created_at")
        bounds = shift(F.min(event_time), -self.grace), shift(
            F.max(event_time), self.grace
        )
        bounds_micros = batch_df.agg(*map(unix_micros, bounds)).first()
        start_ts, end_ts = (
            timestamp_micros(lit(bound).cast("long")) for bound in bounds_micros
        )

        def filter_to_batch(time_column: str, df: DataFrame) -> DataFrame:
            return run_filter(df.filter(col(time_column).between(start_ts, end_ts)))

        actions = filter_to_batch("created_at", self.answers.read())
        pending_df = self.unanswered.read(partial(filter_to_batch, "failed_at"))
        unresolved_df = flag_answered_failures(
            new_failures, actions, self.grace
        ).filter(~col("answered"))
        resolved_df = flag_answered_failures(
            materialize(pending_df), new_actions, self.grace
        ).filter("answered")
        self.unanswered.upsert(
            unresolved_df.unionByName(resolved_df), col("answered"), label
        )

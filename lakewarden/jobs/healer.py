"""Record remediation actions for failed checks, either for specific runs or for the backlog."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakewarden.functions.times import Clock, utc_now
from lakewarden.operators import healing
from lakewarden.operators.joins import RowFilter, build_key_filter
from lakewarden.operators.refine import add_audit_timestamp
from lakewarden.schemas import FAIL, RUN_REQUESTS, SKIPPED, SUCCESS
from lakewarden.session import materialize
from lakewarden.sources.inputs import single_row_df
from lakewarden.sources.tables import Ledger, retry_on_conflict


class _LedgerSnapshot(NamedTuple):
    version: int
    rows: DataFrame


@dataclass(frozen=True)
class Healer:
    """Appends healing actions to a ledger, using one atomic append per call.

    Multiple healers can share a ledger through optimistic concurrency control: an append commits
    only if the ledger is unchanged since it was read; otherwise the healer rereads and replans.
    ``rules`` maps checks to actions and replaces the built-in rules. Unless documented otherwise,
    methods return the actions they appended.
    """

    actions: Ledger
    rules: DataFrame | None = None
    clock: Clock = utc_now
    first_reading: _LedgerSnapshot | None = None

    def as_of_now(self) -> "Healer":
        """Return a copy that uses the current ledger snapshot for each call's first attempt."""
        return replace(self, first_reading=self._read())

    def heal_run(self, run_id: str, results: DataFrame) -> str:
        """Heal one run. Return ``success`` if it has failed checks, else ``skipped``."""
        run_results = results.filter(col("run_id") == run_id)
        run_df = single_row_df(results.sparkSession, RUN_REQUESTS, {"run_id": run_id})
        self.heal_runs(run_df, run_results)
        return (
            SKIPPED if run_results.filter(col("status") == FAIL).isEmpty() else SUCCESS
        )

    def heal_runs(self, runs: DataFrame, results: DataFrame) -> DataFrame:
        """Heal every run in ``runs.run_id``, recording a no-op for runs needing no remediation."""
        runs = materialize(runs.select("run_id").distinct())
        run_filter = build_key_filter(runs)
        return self._record_new(
            healing.plan_healing(runs, run_filter(results), self.rules), run_filter
        )

    def heal_failures(self, failures: DataFrame, run_filter: RowFilter) -> DataFrame:
        """Record remediations missing from the ledger for distinct (run, failed check) pairs.

        ``run_filter`` comes from ``build_key_filter`` and must keep at least these runs' rows.
        """
        return self._record_new(
            healing.plan_remediations(failures, self.rules), run_filter
        )

    def sweep(
        self, results: DataFrame, size: int | None = healing.SWEEP_SIZE
    ) -> DataFrame:
        """Heal the ``size`` pending runs with the highest ids, or all if ``size`` is None."""

        def plan_actions(existing: DataFrame) -> DataFrame:
            if size is None:
                return healing.plan_remediations(
                    healing.get_pending_failures(results, existing), self.rules
                )
            return healing.plan_remediations(
                healing.get_next_sweep(results, existing, size), self.rules
            )

        return self._record(plan_actions)

    def drain(self, results: DataFrame, size: int = healing.SWEEP_SIZE) -> DataFrame:
        """Heal the backlog in the same order as repeated sweeps and return each run's sweep."""

        def plan_actions(existing: DataFrame) -> DataFrame:
            failures = materialize(healing.get_pending_failures(results, existing))
            schedule = materialize(healing.build_sweep_schedule(failures, size))
            return healing.plan_remediations(failures, self.rules).join(
                schedule, "run_id"
            )

        recorded = self._record(plan_actions, "sweep")
        return recorded.select("run_id", "sweep", "wait_seconds", "actions").distinct()

    def _read(self) -> _LedgerSnapshot:
        return _LedgerSnapshot(self.actions.version(), self.actions.read())

    def _record_new(
        self, candidate_actions: DataFrame, run_filter: RowFilter
    ) -> DataFrame:
        """Append only actions not already in the ledger, so that healing is idempotent."""

        def plan_actions(existing: DataFrame) -> DataFrame:
            flagged = healing.mark_recorded(candidate_actions, run_filter(existing))
            return flagged.filter(~col("recorded")).drop("recorded")

        return self._record(plan_actions)

    def _record(
        self, plan_actions: Callable[[DataFrame], DataFrame], *leading_cols: str
    ) -> DataFrame:
        sort_cols = [*leading_cols, *healing.ACTION_KEY]
        snapshots = iter([self.first_reading])

        def try_append() -> DataFrame:
            (version, existing), now = (
                next(snapshots, None) or self._read(),
                self.clock(),
            )
            planned = materialize(plan_actions(existing))
            self.actions.append(
                planned.select(*sort_cols, "details"),
                now,
                sort_cols,
                if_version=version,
            )
            return add_audit_timestamp(planned, "created_at", now)

        return retry_on_conflict(try_append)

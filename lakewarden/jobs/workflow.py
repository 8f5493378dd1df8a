"""Scheduled workflow: run the sales job, then the healer, whether or not the job succeeded."""

from pyspark.sql import DataFrame

from lakewarden.jobs.healer import Healer
from lakewarden.jobs.sales import OrderSource, SalesJob


def run_and_heal(
    job: SalesJob,
    requests: DataFrame,
    orders: OrderSource,
    rules: DataFrame | None = None,
    publish: bool = True,
    label: str | None = None,
) -> DataFrame:
    """Process the requested runs, heal them from stored quality results, and return new actions.

    If the sales job fails, the healer still runs and the exception is re-raised. If ``label`` has
    already finished, successfully or not, the job is skipped and only missing actions are added.
    """
    warehouse = job.warehouse
    healer = Healer(warehouse.healing_actions, rules, job.clock)
    try:
        if not job.has_finished(label):
            job.backfill(requests, orders, publish, label)
    except Exception:
        healer.heal_runs(requests, warehouse.quality_results.read())
        raise
    return healer.heal_runs(requests, warehouse.quality_results.read())

"""Scheduling helpers for run requests, ordered by requested time and then run ID."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, zeroifnull

from lakewarden.schemas import RUNNING, SUCCESS

RUN_ORDER = ["requested_at", "run_id"]


def last_request(requests: DataFrame) -> DataFrame:
    """Return the latest request, whose totals the mart should show. Empty if there are none."""
    return requests.orderBy(*RUN_ORDER, ascending=False).limit(1)


def includes_last_request(requests: DataFrame, schedule: DataFrame) -> bool:
    """Return whether ``requests`` contains the latest request in the full ``schedule``."""
    return not requests.join(last_request(schedule), "run_id", "left_semi").isEmpty()


def get_unfinished_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return requests with no successful run, along with their next ``attempt`` number."""
    status = col("status")
    run_history = (
        events.filter(status.isin(RUNNING, SUCCESS))
        .groupBy("run_id")
        .agg(
            count_if(status == RUNNING).alias("starts"),
            bool_or(status == SUCCESS).alias("done"),
        )
    )
    return (
        requests.join(run_history, "run_id", "left")
        .filter(~col("done").eqNullSafe(True))
        .select(*requests.columns, (zeroifnull("starts") + 1).alias("attempt"))
    )

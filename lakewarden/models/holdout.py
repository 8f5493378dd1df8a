"""Time-based train/test split of run events, for evaluating models on unseen data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from lakewarden.functions.times import shift

HOLDOUT = timedelta(hours=72)


def is_held_out(events: DataFrame, holdout: timedelta = HOLDOUT) -> Column:
    """Return a predicate for ``started_at`` at most ``holdout`` before the latest event's start."""
    max_start_micros = events.agg(unix_micros(F.max("started_at"))).first()[0]
    return col("started_at") >= shift(
        timestamp_micros(lit(max_start_micros or 0)), -holdout
    )

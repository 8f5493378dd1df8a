"""Queries that train and apply models. ``model_path`` is a new directory to save the model in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from lakewarden.models.anomalies import score_runs
from lakewarden.models.errors import cluster_errors, cluster_messages
from lakewarden.models.failure import FailureModel, extract_attempt_features
from lakewarden.models.holdout import is_held_out
from lakewarden.models.volume import VolumeModel
from lakewarden.schemas import (
    RAW_ORDERS,
    RUN_EVENTS,
    RUN_REQUESTS,
    SUCCESS,
    TASK_ERRORS,
)
from lakewarden.session import materialize, scratch_path
from lakewarden.sources.inputs import read_table, read_tables


def volume_baseline_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a baseline model and predict input volume for successful runs in the last 72 hours.

    A single fixed minimum cannot account for volume varying by DAG and time of day.
    """
    events = read_table(spark, data_dir, RUN_EVENTS)
    is_holdout = is_held_out(events)
    path = model_path or scratch_path(spark, "volume_model")
    VolumeModel.fit(events.filter(~is_holdout)).save(path)
    holdout = events.filter(
        is_holdout & (col("status") == SUCCESS) & isnotnull("records_in")
    )
    predictions = VolumeModel.load(spark, path).predict(holdout)
    return predictions.select("id", "dag_id", "records_in", "expected_records")


def run_failure_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a failure probability model and score the attempts from the last 72 hours.

    Operators can investigate high-risk attempts before they fail.
    """
    events = read_table(spark, data_dir, RUN_EVENTS)
    is_holdout = is_held_out(events)
    features = materialize(extract_attempt_features(events))
    model = FailureModel.fit(features.filter(~is_holdout))
    model.save(model_path or scratch_path(spark, "failure_model"))
    return model.predict(features.filter(is_holdout)).select(
        "id", "dag_id", "failed", "risk"
    )


def error_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster distinct failure messages by likely root cause.

    Each cluster can then be addressed with a single fix.
    """
    return cluster_errors(read_table(spark, data_dir, RUN_EVENTS))


def task_error_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster distinct worker error messages by likely root cause.

    Worker logs contain many variants of the same error, and rare errors absent from the ledger.
    """
    return cluster_messages(
        read_table(spark, data_dir, TASK_ERRORS), "message", "logged_at"
    )


def run_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested run's orders for anomalies and report the most anomalous feature.

    This detects issues that existing checks do not cover.
    """
    return score_runs(*read_tables(spark, data_dir, RUN_REQUESTS, RAW_ORDERS))

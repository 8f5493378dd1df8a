"""Predict an attempt's failure probability from its DAG's run history."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lakewarden.functions.times import seconds_between
from lakewarden.operators.hot_keys import lookup_skewed
from lakewarden.operators.ordering import Ordering, Preceding, RunningSum
from lakewarden.operators.runs import get_final_events
from lakewarden.schemas import FAILED

FEATURES = (
    "log_odds",
    "last_failed",
    "is_retry",
    "failure_streak",
    "success_streak",
    "recency",
)

# A DAG with no history starts from a prior of one failure in ten attempts.
PRIOR_FAILURES, PRIOR_SUCCESSES = 1, 9
RECENCY_SECONDS = 3600
REGULARIZATION = 0.01


def extract_attempt_features(events: DataFrame) -> DataFrame:
    """Return one row per final event, with the ``failed`` label and the ``FEATURES`` columns.

    Events are aggregated by DAG and start time, and features use only strictly earlier timestamps.
    This prevents label leakage from the event itself or from a duplicate with the same timestamp.
    """
    attempts = get_final_events(events).select(
        "id",
        "run_id",
        "dag_id",
        "started_at",
        (col("status") == FAILED).alias("failed"),
    )
    outcome_counts = attempts.groupBy("dag_id", "started_at").agg(
        count_if("failed").alias("failures"),
        count_if(~col("failed")).alias("successes"),
        F.max(when(col("failed"), xxhash64("run_id"))).alias("failed_run"),
    )
    ordering = Ordering.of(attempts, ["dag_id"], ["started_at"])
    failures = col("failures")
    successes = col("successes")
    running_totals = ordering.scan(
        outcome_counts,
        all_failures=RunningSum(failures),
        all_successes=RunningSum(successes),
    )
    state = struct("started_at", "failed_run", "all_failures", "all_successes")
    history = ordering.scan(
        ordering.settle(running_totals),
        last_failure=Preceding(when(failures > 0, state)),
        last_success=Preceding(when(successes > 0, state)),
    )

    past_failures = col("all_failures") - failures
    past_successes = col("all_successes") - successes
    failure_streak = past_failures - zeroifnull("last_success.all_failures")
    success_streak = past_successes - zeroifnull("last_failure.all_successes")
    seconds_since_failure = seconds_between("last_failure.started_at", "started_at")
    features = {
        "log_odds": log(
            (past_failures + PRIOR_FAILURES) / (past_successes + PRIOR_SUCCESSES)
        ),
        "last_failed": failure_streak > 0,
        "is_retry": col("last_failure.failed_run").eqNullSafe(xxhash64("run_id")),
        "failure_streak": log1p(failure_streak),
        "success_streak": log1p(success_streak),
        "recency": zeroifnull(exp(-seconds_since_failure / RECENCY_SECONDS)),
    }
    return lookup_skewed(attempts, history, ["dag_id", "started_at"], "inner").select(
        *attempts.columns,
        *(features[name].cast("double").alias(name) for name in FEATURES)
    )


@dataclass(frozen=True)
class FailureModel:
    """A logistic regression model trained on the output of ``extract_attempt_features``."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, attempts: DataFrame) -> "FailureModel":
        """Fit the model on attempts with extracted features.

        Features are rounded to one decimal and identical examples are aggregated into weighted
        rows, so the training set stays small regardless of ledger size. One all-zero row per class
        is added so that the model can be fitted even if the ledger is empty or has no failures.
        """
        rounded_features = array(*(F.round(name, 1) for name in FEATURES))
        placeholder_rows = attempts.sparkSession.range(2, numPartitions=1).select(
            lit([0.0] * len(FEATURES)), col("id") == 1
        )
        training_df = (
            attempts.select(rounded_features.alias("values"), "failed")
            .union(placeholder_rows)
            .groupBy("values", col("failed").cast("double").alias("label"))
            .agg(count("*").alias("weight"))
            .withColumn("features", array_to_vector("values"))
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=REGULARIZATION, tol=1e-4
        )
        return cls(estimator.fit(training_df))

    def predict(self, attempts: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of failure, to attempts with extracted features."""
        vectors = attempts.withColumn("features", array_to_vector(array(*FEATURES)))
        risk = vector_to_array(col("probability"))[1]
        return self.regression.transform(vectors).select(
            *attempts.columns, risk.alias("risk")
        )

    def save(self, path: str) -> None:
        """Save the model to a new folder."""
        self.regression.save(path)

    @classmethod
    def load(cls, path: str) -> "FailureModel":
        """Load a saved model."""
        return cls(LogisticRegressionModel.load(path))

"""Predict a run's input volume from its DAG, hour of day and day of week."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    exp,
    lit,
    log,
    pmod,
    zeroifnull,
)

from lakewarden.functions.times import DAY, HOUR, period_index
from lakewarden.operators.joins import broadcast_if_small, lookup
from lakewarden.schemas import SUCCESS
from lakewarden.session import materialize

# Runs below this volume had too little input to be representative and are excluded from training.
# This is also the default prediction when there is no training data.
MIN_NORMAL_RECORDS = 100


@dataclass(frozen=True)
class Term:
    """A categorical term with one factor per level, smoothed by ``prior`` no-effect pseudo-runs."""

    name: str
    columns: tuple[str, ...]
    prior: float

    def level(self) -> Column:
        """Concatenate the term's columns into a single key."""
        return concat_ws("/", *(col(name).cast("string") for name in self.columns))


# The DAG effect is fitted twice because the first estimate is confounded by each DAG's run hours.
TERMS = (
    Term("dag", ("dag_id",), prior=0),
    Term("hour", ("hour",), prior=1),
    Term("weekday", ("weekday",), prior=2),
    Term("dag_adjustment", ("dag_id",), prior=0),
    Term("dag_hour", ("hour", "dag_id"), prior=30),
)


@dataclass(frozen=True)
class VolumeModel:
    """A multiplicative model whose terms are fitted sequentially on log volume.

    The log scale lets small and large DAGs share daily seasonality and dampens spikes. Effects are
    stored in a DataFrame and applied with joins, so there is no limit on the number of DAGs.
    """

    effects: DataFrame

    @classmethod
    def fit(cls, events: DataFrame) -> "VolumeModel":
        """Fit the model on successful runs of normal volume, scanning ``events`` once."""
        is_normal = (col("status") == SUCCESS) & (
            col("records_in") >= MIN_NORMAL_RECORDS
        )
        log_ratio = log(col("records_in") / MIN_NORMAL_RECORDS)
        residuals = materialize(
            _with_calendar_features(events.filter(is_normal))
            .groupBy("dag_id", "weekday", "hour")
            .agg(count("*").alias("runs"), avg(log_ratio).alias("rest"))
        )
        intercept = residuals.agg(_smoothed_mean_residual(prior=0)).first()[0] or 0.0
        residuals = residuals.withColumn("rest", col("rest") - intercept)
        effect_tables = [
            events.sparkSession.range(1).select(
                lit("").alias("level"),
                lit(intercept).alias("effect"),
                lit("all").alias("term"),
            )
        ]
        for term in TERMS:
            residuals = residuals.withColumn("level", term.level())
            term_effects = materialize(
                residuals.groupBy("level").agg(
                    _smoothed_mean_residual(term.prior).alias("effect")
                )
            )
            joined = lookup(residuals, broadcast_if_small(term_effects), ["level"])
            residuals = joined.withColumn("rest", col("rest") - col("effect")).drop(
                "effect"
            )
            effect_tables.append(term_effects.withColumn("term", lit(term.name)))
        return cls(reduce(DataFrame.unionByName, effect_tables))

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``expected_records``, predicted from ``dag_id`` and ``started_at``.

        Unseen levels use a factor of 1.
        """
        intercept = self.effects.filter(col("term") == "all").select("effect").scalar()
        scored = _with_calendar_features(runs).withColumn("excess", intercept)
        for term in TERMS:
            term_effects = broadcast_if_small(
                self.effects.filter(col("term") == term.name).drop("term")
            )
            scored = (
                lookup(
                    scored.withColumn("level", term.level()), term_effects, ["level"]
                )
                .withColumn("excess", col("excess") + zeroifnull("effect"))
                .drop("effect")
            )
        expected = exp("excess") * MIN_NORMAL_RECORDS
        return scored.select(*runs.columns, expected.alias("expected_records"))

    def save(self, path: str) -> None:
        """Save the model to a new folder."""
        self.effects.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VolumeModel":
        """Load a saved model."""
        return cls(
            spark.read.schema("level string, effect double, term string").parquet(path)
        )


def _with_calendar_features(runs: DataFrame) -> DataFrame:
    hour = pmod(period_index("started_at", HOUR), lit(24))
    weekday = pmod(period_index("started_at", DAY), lit(7))
    return runs.withColumns({"hour": hour, "weekday": weekday})


def _smoothed_mean_residual(prior: float) -> Column:
    return F.sum(col("rest") * col("runs")) / (F.sum("runs") + prior)

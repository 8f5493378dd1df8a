"""Multivariate anomaly scoring for runs, based on features of their orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from lakewarden.functions.numbers import is_valid_amount
from lakewarden.functions.times import utc_date
from lakewarden.operators.distinct import with_distinct_counts
from lakewarden.operators.joins import join_skewed, lookup
from lakewarden.operators.profiling import EXPECTED_DAYS, QUANTILE_ACCURACY
from lakewarden.schemas import ORDER
from lakewarden.session import materialize

# DAGs with fewer runs than this use the global baseline instead of their own.
MIN_RUNS_PER_DAG = 5
# Features are ratios or logarithms, so a spread below 2% is noise for all of them.
MIN_SPREAD = 0.02
# Converts median absolute deviation (MAD) to standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826
ANOMALY_THRESHOLD = 6.0


def extract_run_features(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per requested run and non-null feature (``trait``).

    Empty runs have only the volume feature.
    """
    row_count, amount = count("*"), col("amount")
    log_amount = when(is_valid_amount(amount), log(amount))
    age_days = datediff(utc_date("requested_at"), "sale_date")
    features = {
        "volume": log1p(row_count),
        **{f"null_{name}": 1 - count(name) / row_count for name in ORDER.columns},
        "duplicates": count("order_id"),
        "dates_out_of_range": count_if(~age_days.between(0, EXPECTED_DAYS - 1))
        / row_count,
        "invalid_amounts": count_if(~is_valid_amount(amount)) / row_count,
        "amount_level": avg(log_amount),
        "amount_spread": stddev_pop(log_amount),
    }
    run_stats = (
        join_skewed(orders, requests, "run_id", "order_id")
        .groupBy("run_id")
        .agg(
            row_count.alias("rows"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    # The duplicate count is the number of non-null order IDs minus the number of distinct IDs.
    run_stats = with_distinct_counts(
        run_stats, orders, "run_id", {"ids": ["order_id"]}
    ).withColumn("duplicates", (col("duplicates") - col("ids")) / col("rows"))
    return (
        requests.join(run_stats, "run_id", "left")
        .fillna(0, "volume")
        .unpivot(["run_id", "dag_id"], list(features), "trait", "value")
        .filter(isnotnull("value"))
    )


def score_runs(
    requests: DataFrame, orders: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return one row per requested run with its anomaly ``score`` and top contributing feature.

    Each feature becomes a robust z-score: it is centred on its DAG's median and scaled by the MAD
    pooled across all runs. Medians keep outliers from shifting the baseline. The score is the L2
    norm of the z-scores, so it captures both one large deviation and several moderate ones.
    """
    features = materialize(extract_run_features(requests, orders))
    dag_medians = features.groupBy("dag_id", "trait").agg(
        when(count("*") >= MIN_RUNS_PER_DAG, _median(col("value"))).alias("of_dag")
    )
    # There are only twelve features, so per-feature aggregates are small enough to broadcast.
    global_medians = broadcast(
        features.groupBy("trait").agg(_median(col("value")).alias("of_all"))
    )
    with_baseline = materialize(
        lookup(
            lookup(features, dag_medians, ["dag_id", "trait"]),
            global_medians,
            ["trait"],
        ).withColumn("usual_value", coalesce("of_dag", "of_all"))
    )
    abs_deviation = F.abs(col("value") - col("usual_value"))
    spreads = with_baseline.groupBy("trait").agg(
        greatest(_median(abs_deviation) * MAD_TO_SIGMA, lit(MIN_SPREAD)).alias("spread")
    )
    z_score = col("deviation")
    return (
        lookup(with_baseline, broadcast(spreads), ["trait"])
        .withColumn("deviation", abs_deviation / col("spread"))
        .groupBy("run_id", "dag_id")
        .agg(
            sqrt(F.sum(z_score * z_score)).alias("score"),
            F.max(struct(z_score, "trait", "value", "usual_value")).alias("main"),
        )
        .withColumn("is_anomaly", col("score") >= threshold)
        .select("run_id", "dag_id", "score", "is_anomaly", "main.*")
    )


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5, QUANTILE_ACCURACY)

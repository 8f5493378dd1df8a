"""Run comparisons: ledger reconciliation, diffs, drift, lineage and linked runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
    zeroifnull,
)

from lakewarden.functions.times import event_time
from lakewarden.operators.components import connected_components
from lakewarden.operators.hot_keys import lookup_skewed
from lakewarden.operators.joins import join_skewed, lookup
from lakewarden.operators.ordering import (
    Following,
    Ordering,
    Preceding,
    RunningSum,
    scan,
)
from lakewarden.operators.schedule import RUN_ORDER
from lakewarden.schemas import ORDER_VALUES, SUCCESS
from lakewarden.session import materialize


def reconcile_counts(
    requests: DataFrame, bronze: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare each run's bronze row count with the count recorded by its latest success event."""
    landed_counts = bronze.groupBy("run_id").agg(count("*").alias("landed_rows"))
    recorded_counts = (
        events.filter(col("status") == SUCCESS)
        .groupBy("run_id")
        .agg(max_by("records_in", struct(event_time(), "id")).alias("recorded_rows"))
    )
    verdict = (
        when(isnull("requested_at"), "unrequested")
        .when(isnull("recorded_rows"), "unrecorded")
        .when(col("landed_rows") == col("recorded_rows"), "match")
        .when(col("landed_rows") > col("recorded_rows"), "surplus")
        .otherwise("short")
    )
    return (
        requests.join(landed_counts, "run_id", "full")
        .join(recorded_counts, "run_id", "left")
        .fillna(0, "landed_rows")
        .select("run_id", "landed_rows", "recorded_rows", verdict.alias("verdict"))
    )


def diff_consecutive_runs(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the orders added, removed, changed and unchanged since the DAG's previous run."""
    runs = scan(
        requests,
        ["dag_id"],
        RUN_ORDER,
        previous_run_id=Preceding(col("run_id")),
        next_run_id=Following(col("run_id")),
    ).transform(materialize)
    # Identical null filters on both join sides let Spark shuffle once and reuse the exchange.
    orders = silver.filter(isnotnull("run_id") & isnotnull("order_id")).select(
        "run_id", "order_id", struct(*ORDER_VALUES).alias("now")
    )
    next_runs = runs.select("run_id", "next_run_id").dropna()
    previous_orders = join_skewed(orders, next_runs, "run_id", "order_id").select(
        col("next_run_id").alias("run_id"), "order_id", col("now").alias("before")
    )
    current, previous = col("now"), col("before")
    change_types = {
        "added": previous.isNull(),
        "removed": current.isNull(),
        "changed": current != previous,
        "unchanged": current == previous,
    }
    counts = (
        orders.join(previous_orders, ["run_id", "order_id"], "full")
        .groupBy("run_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in change_types.items()
            )
        )
    )
    return (
        runs.filter(isnotnull("previous_run_id"))
        .select("run_id", "dag_id", "previous_run_id")
        .join(counts, "run_id", "left")
        .fillna(0, list(change_types))
    )


def drift_between_runs(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between amounts in a DAG's consecutive runs.

    Each run's histogram is used in two comparisons, as the current run and as the previous run.
    One ordered scan per comparison then computes both cumulative distributions.
    """
    histograms = materialize(
        silver.groupBy("run_id", "amount").agg(count("*").alias("weight"))
    )
    order_counts = histograms.groupBy("run_id").agg(F.sum("weight").alias("orders"))
    run_pairs = (
        Ordering.of(requests, ["dag_id"], RUN_ORDER)
        .scan(
            requests.join(order_counts, "run_id"),
            previous_run_id=Preceding(col("run_id")),
            previous_orders=Preceding(col("orders")),
        )
        .filter(isnotnull("previous_run_id"))
        .select("run_id", "previous_run_id", "orders", "previous_orders")
        .transform(materialize)
    )
    members = run_pairs.withColumn(
        "member", explode(array("run_id", "previous_run_id"))
    )
    current_weight = when(col("member") == col("run_id"), col("weight")).otherwise(0)
    member_histograms = histograms.withColumnRenamed("run_id", "member")
    points = join_skewed(member_histograms, members, "member", "amount").select(
        "run_id",
        "orders",
        "previous_orders",
        "amount",
        "weight",
        current_weight.alias("own"),
    )
    cumulative = Ordering.of(
        points, ["run_id"], ["amount"], size=2 * histograms.count()
    ).scan(
        points,
        up_to=RunningSum(col("own")),
        previous_up_to=RunningSum(col("weight") - col("own")),
        next_amount=Following(col("amount")),
    )
    cdf_diff = col("up_to") / col("orders") - col("previous_up_to") / col(
        "previous_orders"
    )
    distances = (
        cumulative.filter(~col("next_amount").eqNullSafe(col("amount")))
        .groupBy("run_id")
        .agg(F.max(F.abs(cdf_diff)).alias("distance"))
    )
    return run_pairs.join(distances, "run_id")


def trace_sale_dates(
    requests: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Count bronze and silver rows per sale date and run.

    ``is_latest`` flags the latest run that has silver rows for that date.
    """
    keys = ["run_id", "sale_date"]

    def count_rows(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.filter(isnotnull("sale_date"))
            .groupBy(*keys)
            .agg(count("*").alias(alias))
        )

    row_counts = materialize(
        count_rows(bronze, "bronze_rows")
        .join(count_rows(silver, "silver_rows"), keys, "left")
        .fillna(0, "silver_rows")
        .join(requests, "run_id")
    )
    latest_runs = (
        row_counts.filter(col("silver_rows") > 0)
        .groupBy("sale_date")
        .agg(max_by("run_id", struct(*RUN_ORDER)).alias("latest_run_id"))
    )
    is_latest = col("run_id").eqNullSafe(col("latest_run_id"))
    return lookup(row_counts, latest_runs, ["sale_date"]).select(
        "sale_date",
        "run_id",
        "dag_id",
        "bronze_rows",
        "silver_rows",
        is_latest.alias("is_latest"),
    )


def group_linked_runs(bronze: DataFrame) -> DataFrame:
    """Group runs that share orders, directly or transitively.

    Each run containing an order is linked only to that order's minimum run ID, so the edge count
    is linear rather than quadratic in the number of runs per order.
    """
    order_runs = bronze.filter(col("order_id") != "").select("order_id", "run_id")
    min_run_ids = materialize(
        order_runs.groupBy("order_id").agg(F.min("run_id").alias("home"))
    )
    edges = lookup_skewed(order_runs, min_run_ids, ["order_id"], "inner").select(
        "run_id", "home"
    )
    roots = connected_components(edges).withColumnRenamed("node", "run_id")

    # Attribute each order to its minimum run ID so it is counted only once in its group.
    order_counts = min_run_ids.groupBy(col("home").alias("run_id")).agg(
        count("*").alias("orders")
    )
    members = materialize(
        bronze.select("run_id")
        .distinct()
        .join(order_counts, "run_id", "left")
        .join(roots, "run_id", "left")
        .select("run_id", coalesce("root", "run_id").alias("group_id"), "orders")
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_runs"),
        F.sum(zeroifnull("orders")).alias("group_orders"),
    )
    return join_skewed(
        members.drop("orders"), materialize(group_sizes), "group_id", "run_id"
    ).select("run_id", *group_sizes.columns)

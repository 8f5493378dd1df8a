"""Tests for distinct count correctness and task sizing."""

import math
import re

import pytest
from pyspark.sql.functions import count_distinct

from lakewarden.models.anomalies import extract_run_features
from lakewarden.operators import distinct
from lakewarden.schemas import RAW_ORDERS, RUN_REQUESTS
from tests.support import at, make_df, get_physical_plan, collect_tuples, watching


@pytest.fixture
def orders(spark, monkeypatch):
    """Return one run with 1000 rows and 400 distinct order IDs, enough for 101 tasks."""
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 10)
    return make_df(
        spark,
        RAW_ORDERS,
        "run_id order_id",
        *(("a", str(n % 400)) for n in range(1000)),
    )


@pytest.fixture
def requests(spark):
    request_rows = [(run_id, "dag", at(0)) for run_id in "ab"]
    return make_df(spark, RUN_REQUESTS, "run_id dag_id requested_at", *request_rows)


def assert_ids_shuffled_before_aggregation(df):
    plan = get_physical_plan(df)
    repartition_match = re.search(r"order_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    assert repartition_match and int(repartition_match[1]) > 100
    assert not re.search(r"keys=\[run_id#\d+, order_id", plan)


@pytest.mark.usefixtures("tiny_slices")
def test_counts_match_builtin_count_distinct(spark):
    amounts = [0.0, -0.0, math.nan, -math.nan, math.inf, 0.3, 0.1 + 0.2, None]
    rows = [
        (run, order_id, n)
        for run in ("a", None)
        for order_id in ("", " ", None)
        for n in amounts
    ]
    rows += [("a", "hot", 1.0)] * 200 + [("b", None, None)]
    df = make_df(spark, RAW_ORDERS, "run_id order_id amount", *rows)
    count_specs = {
        "ids": ["order_id"],
        "amounts": ["amount"],
        "pairs": ["order_id", "amount"],
    }
    actual_df = distinct.with_distinct_counts(
        df.select("run_id").distinct(), df, "run_id", count_specs
    )
    expected_df = df.groupBy("run_id").agg(
        *(count_distinct(*cols) for cols in count_specs.values())
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)


def test_hot_value_is_deduplicated_before_shuffle(spark):
    df = spark.range(100_000).selectExpr(
        "id % 2 AS run_id", "if(id % 2 = 0, 0, id) AS value"
    )
    groups_df = df.select("run_id").distinct()
    with watching(spark) as activity:
        actual = collect_tuples(
            distinct.with_distinct_counts(groups_df, df, "run_id", {"n": ["value"]})
        )
    assert actual == [(0, 1), (1, 50_000)] and activity.rows_shuffled < 55_000


def test_run_features_count_duplicates_with_bounded_task_size(orders, requests):
    features_df = extract_run_features(requests, orders)
    assert_ids_shuffled_before_aggregation(features_df)
    assert collect_tuples(
        features_df.filter("trait = 'duplicates'"), "run_id", "value"
    ) == [("a", 0.6)]

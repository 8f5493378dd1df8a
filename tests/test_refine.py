"""Tests for cleaning, daily totals, sample orders and connected components on synthetic rows."""

from datetime import date
from decimal import Decimal
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, count_distinct

from lakewarden.operators import refine
from lakewarden.operators.components import connected_components
from lakewarden.operators.synthetic import SalesProfile, generate_sample_orders
from lakewarden.schemas import RAW_ORDERS, RUN_REQUESTS
from tests.support import at, make_df, collect_tuples

DAY_1, DAY_2, DAY_3 = (date(2026, 5, day) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def bronze(spark):
    return make_df(
        spark,
        RAW_ORDERS,
        "seq run_id order_id sale_date amount",
        (1, "r", "o1", DAY_1, 10.0),
        (1, "r", "o1", DAY_1, 10.0),
        (3, "r", "o2", DAY_1, 10.01),
        (5, "r", "o3", DAY_1, 50.0),
        (4, "r", "o3", DAY_1, -5.0),
        (6, "r", "o4", DAY_2, float("nan")),
        (7, "r", "o5", DAY_2, None),
        (8, "r", "o6", DAY_3, 0.01),
        (9, "r", None, DAY_3, 20.0),
        (10, "r", None, DAY_3, 30.0),
        (11, "r", "o7", None, 7.0),
        (12, "other", "o1", DAY_1, 1.0),
    )


@pytest.mark.parametrize("clean", [refine.clean_orders, refine.clean_sales])
def test_deduplicates_before_validating_amount(bronze, clean):
    assert collect_tuples(clean(bronze), "seq") == [
        (1,),
        (3,),
        (8,),
        (9,),
        (11,),
        (12,),
    ]
    assert collect_tuples(clean(clean(bronze.repartition(5)))) == collect_tuples(
        clean(bronze)
    )


def test_daily_totals(bronze):
    assert collect_tuples(refine.compute_daily_totals(refine.clean_orders(bronze))) == [
        ("other", DAY_1, 1, Decimal("1.00"), Decimal("1.00")),
        ("r", None, 1, Decimal("7.00"), Decimal("7.00")),
        ("r", DAY_1, 2, Decimal("20.01"), Decimal("10.01")),
        ("r", DAY_3, 2, Decimal("20.01"), Decimal("10.01")),
    ]


def test_overflow_raises_only_for_requested_totals(spark):
    rows = [("fine", 1, DAY_1, 9e15), ("huge", 2, DAY_1, 1e300)]
    silver_df = make_df(spark, RAW_ORDERS, "run_id seq sale_date amount", *rows)
    requests_df = make_df(spark, RUN_REQUESTS, "run_id", ("fine",))
    assert collect_tuples(
        refine.compute_requested_totals(requests_df, silver_df), "total_amount"
    ) == [(9 * 10**15,)]
    with pytest.raises(Exception, match="money overflow"):
        refine.compute_daily_totals(silver_df).collect()


def test_every_rejected_row_has_a_reason(bronze):
    assert collect_tuples(refine.find_rejected_orders(bronze), "seq", "reason") == [
        (1, "duplicate"),
        (4, "amount_not_positive"),
        (5, "duplicate"),
        (6, "amount_not_finite"),
        (7, "amount_null"),
        (10, "duplicate"),
    ]


def test_duplicate_order_with_invalid_first_record_is_reported_lost(bronze):
    assert collect_tuples(refine.find_conflicting_duplicates(bronze)) == [
        ("r", "o3", 2, 2, 4, True)
    ]


def test_large_sample_batch_has_unique_ids(spark):
    requests_df = make_df(spark, RUN_REQUESTS, "run_id requested_at", ("a", at(0)))
    orders_df = generate_sample_orders(requests_df, SalesProfile(orders=25_001))
    assert collect_tuples(orders_df.agg(count("*"), count_distinct("order_id"))) == [
        (25_001, 25_001)
    ]


def test_connected_components_on_shuffled_path_and_random_edges(spark):
    rng = Random(5)
    nodes = rng.sample(range(1000), 400)
    edges = [
        *pairwise(nodes[:200]),
        *(rng.choices(nodes[200:], k=2) for _ in range(150)),
    ]
    roots = {node: node for node in nodes}
    for _ in nodes:
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])

    edge_table = pa.Table.from_pylist([{"a": src, "b": dst} for src, dst in edges])
    actual = collect_tuples(connected_components(spark.createDataFrame(edge_table)))
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )

"""Tests comparing sliced window functions with a pure Python reference implementation."""

from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from lakewarden.operators.ordering import (
    SLICE,
    Following,
    GroupSum,
    Ordering,
    Preceding,
    RunningSum,
    number_rows,
)
from tests.support import at, settings, collect_tuples

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture(scope="module")
def records():
    rng = Random(3)
    return [
        {
            "id": i,
            "key": rng.choice(["hot", "hot", None, f"cold {i % 40}"]),
            "at": at(rng.randrange(5) / 1e6),
            "weight": rng.randint(-3, 3),
            # Sparse enough that some slices contain only nulls in this column.
            "mark": i if rng.random() < 0.02 else None,
        }
        for i in range(600)
    ]


@pytest.fixture(scope="module")
def rows(spark, records):
    return spark.createDataFrame(pa.Table.from_pylist(records))


def reference_scan(records, partition_cols):
    groups = defaultdict(list)
    for record in sorted(records, key=lambda record: (record["at"], record["id"])):
        groups[tuple(record[name] for name in partition_cols)].append(record)

    def get_first_non_null_mark(frame):
        return next(
            (record["mark"] for record in frame if record["mark"] is not None), None
        )

    return sorted(
        (
            record["id"],
            sum(row["weight"] for row in group[: index + 1]),
            sum(row["weight"] for row in group),
            get_first_non_null_mark(reversed(group[:index])),
            get_first_non_null_mark(group[index + 1 :]),
        )
        for group in groups.values()
        for index, record in enumerate(group)
    )


def scan_all(ordering, df):
    weight, mark = col("weight"), col("mark")
    result_df = ordering.scan(
        df,
        a=RunningSum(weight),
        b=GroupSum(weight),
        c=Preceding(mark),
        d=Following(mark),
    )
    return collect_tuples(result_df, "id", "a", "b", "c", "d")


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("tasks", ["5", "100"])
def test_sliced_window_matches_reference(spark, rows, records, by, tasks):
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        ordering = Ordering.of(rows, by, ["at", "id"])
    assert ordering.cuts
    assert scan_all(ordering, rows) == reference_scan(records, by)


def test_unsliced_window_matches_reference(rows, records):
    assert scan_all(Ordering(["key"], ["at", "id"]), rows) == reference_scan(
        records, ["key"]
    )


def test_unrepresentative_slice_boundaries_do_not_affect_results(rows, records):
    ordering = Ordering.of(rows.filter("id < 40"), ["key"], ["at", "id"])
    assert scan_all(ordering, rows) == reference_scan(records, ["key"])


def test_small_groups_are_not_split(rows):
    assert not Ordering.of(rows.filter("key LIKE 'cold%'"), ["key"], ["at", "id"]).cuts


def test_skewed_group_is_split_despite_identical_timestamps(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", "0 AS at"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "60"}):
        sliced_df = Ordering.of(df, ["key"], ["at", "id"]).with_slice(df)
    assert max(Counter(collect_tuples(sliced_df, "key", SLICE)).values()) < 1000


@pytest.mark.parametrize("descending", [False, True])
def test_numbered_rows_are_sorted_across_partitions(rows, records, descending):
    numbered_df = number_rows(rows, ["at", "id"], descending=descending)
    expected = sorted(
        records, key=lambda record: (record["at"], record["id"]), reverse=descending
    )
    assert [(row.position, row.id) for row in numbered_df.collect()] == [
        (position, record["id"]) for position, record in enumerate(expected, start=1)
    ]
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1


def test_downstream_transformations_preserve_row_numbers(rows):
    numbered_df = number_rows(rows, ["id"])
    assert collect_tuples(numbered_df.filter("id = 500"), "position") == [(501,)]
    assert collect_tuples(
        numbered_df.orderBy("weight").selectExpr("position - id").distinct()
    ) == [(1,)]

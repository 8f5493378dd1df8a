"""Skew-tolerant window calculations over ordered groups of any size.

A regular window sends each group to one task, which fails when one DAG, run or series holds a large
share of the rows, or when the whole table is one group. ``Ordering`` samples the data,
range-partitions oversized groups into consecutive slices, evaluates the window within each slice
and then adjusts the results using one summary row per slice. The sample only determines the split
points; results are exact for any split points. If no group needs splitting, the plan is a regular
window.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lakewarden.operators.joins import lookup
from lakewarden.session import materialize, get_shuffle_partitions

# Lower bound on the target rows per task (the row count divided by the shuffle partition count).
MIN_TASK_ROWS_SETTING = "spark.lakewarden.minTaskRows"
DEFAULT_MIN_TASK_ROWS = 1000

# The product of these three bounds the sample size. Slices are hash-partitioned across tasks, so
# several small slices per task balance better than one large slice.
MAX_TASKS = 5000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 20

SLICE = "_slice"
_ROW_IN_PARTITION_MASK = 2**33 - 1
_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


@dataclass(frozen=True)
class WindowCalculation(ABC):
    """A window calculation over ``value`` that can be computed per slice and then merged."""

    value: Column

    @abstractmethod
    def over(self, column: str, window: WindowSpec) -> Column:
        """Evaluate the calculation as if ``window`` covered the whole group."""

    @abstractmethod
    def summary(self, column: str, sort_key: Column) -> Column:
        """Return the partial aggregate of a slice that the group's other slices need."""

    def carried(self, column: str, cross_slice_window: WindowSpec) -> Column:
        """Return the value carried into a slice from the other slices' summaries."""
        return self.over(column, cross_slice_window)

    def combine(self, local_result: Column, carry: Column) -> Column:
        """Merge the slice-local result and the carried value into the whole-group result."""
        return coalesce(local_result, carry)


class Preceding(WindowCalculation):
    """The last non-null value before the current row."""

    def over(self, column: str, window: WindowSpec) -> Column:
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, column: str, sort_key: Column) -> Column:
        return max_by(column, when(isnotnull(column), sort_key))


class Following(WindowCalculation):
    """The first non-null value after the current row."""

    def over(self, column: str, window: WindowSpec) -> Column:
        return expr(f"lead({column}) IGNORE NULLS").over(window)

    def summary(self, column: str, sort_key: Column) -> Column:
        return min_by(column, when(isnotnull(column), sort_key))


class RunningSum(WindowCalculation):
    """The sum of a non-null value up to and including the current row."""

    frame_end = Window.currentRow

    def over(self, column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, self.frame_end)
        )

    def summary(self, column: str, sort_key: Column) -> Column:
        return F.sum(column)

    def carried(self, column: str, cross_slice_window: WindowSpec) -> Column:
        return self.over(column, cross_slice_window) - col(column)

    def combine(self, local_result: Column, carry: Column) -> Column:
        return local_result + coalesce(carry, lit(0))


class GroupSum(RunningSum):
    """The sum of a non-null value over the whole group."""

    frame_end = Window.unboundedFollowing


@dataclass(frozen=True)
class Ordering:
    """A window partitioned on ``by`` and sorted ascending on ``order``, with large groups split.

    ``cuts`` lists the split points in ascending order. Each holds a group hash (``group``) and a
    sort key within that group (``rank``), as JSON values.
    """

    by: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[dict] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        size: int | None = None,
    ) -> "Ordering":
        """Choose split points from a sample of about ``SAMPLES_PER_SLICE`` rows per slice.

        This counts ``df``, unless ``size`` gives an approximate row count, and reads its sort
        columns. ``df`` need not be the DataFrame passed to ``scan``: any similarly distributed
        DataFrame works, such as the input to an expensive transformation.
        """
        unsplit_ordering = cls(partition_by, order_by)
        spark = df.sparkSession
        min_rows = int(
            spark.conf.get(MIN_TASK_ROWS_SETTING, str(DEFAULT_MIN_TASK_ROWS))
        )
        size = df.count() if size is None else size
        num_tasks = min(get_shuffle_partitions(spark), size // min_rows, MAX_TASKS)
        if num_tasks < 2:
            return unsplit_ordering

        # In the sample, ``samples_per_task`` rows represent one task and ``stride`` rows one slice.
        slices_per_task = SLICES_PER_TASK if partition_by else 1
        samples_per_task = min(SAMPLES_PER_SLICE * slices_per_task, size // num_tasks)
        stride = max(samples_per_task // slices_per_task, 1)
        group_split_points = F.filter(
            "sample", lambda _, index: (index > 0) & (index % stride == 0)
        )
        all_split_points = sort_array(flatten(collect_list(group_split_points)))
        split_points_df = (
            df.sample(num_tasks * samples_per_task / size, seed=0)
            .select(unsplit_ordering._key().alias("key"))
            .repartition(1)
            .groupBy("key.group")
            .agg(sort_array(collect_list("key")).alias("sample"))
            .filter(F.size("sample") > samples_per_task)
            .agg(to_json(all_split_points, _EXACT_TIMES))
        )
        return cls(partition_by, order_by, json.loads(split_points_df.first()[0]))

    def scan(self, df: DataFrame, **calculations: WindowCalculation) -> DataFrame:
        """Add one column per calculation. If any group is split, ``df`` is read twice."""
        named_calcs = calculations.items()
        input_df = df.withColumns({name: calc.value for name, calc in named_calcs})

        def apply_window(
            source_df: DataFrame, partition_by: Sequence[str]
        ) -> DataFrame:
            window = Window.partitionBy(*partition_by).orderBy(*self.order)
            return source_df.withColumns(
                {name: calc.over(name, window) for name, calc in named_calcs}
            )

        if not self.cuts:
            return apply_window(input_df, self.by)

        slice_keys = [*self.by, SLICE]
        sort_key = struct(*self.order)
        cross_slice_window = Window.partitionBy(*self.by).orderBy(SLICE)
        carry_df = (
            self.with_slice(input_df.filter(self.in_cut_group()))
            .groupBy(*slice_keys)
            .agg(
                *(
                    calc.summary(name, sort_key).alias(name)
                    for name, calc in named_calcs
                )
            )
            .select(
                *slice_keys,
                *(
                    calc.carried(name, cross_slice_window).alias(f"_{name}")
                    for name, calc in named_calcs
                ),
            )
        )
        # Only split groups are summarized, so the broadcast has at most two rows per split point.
        return (
            lookup(
                apply_window(self.with_slice(input_df), slice_keys),
                broadcast(carry_df),
                slice_keys,
            )
            .withColumns(
                {
                    name: calc.combine(col(name), col(f"_{name}"))
                    for name, calc in named_calcs
                }
            )
            .drop(SLICE, *(f"_{name}" for name in calculations))
        )

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize the result of one scan if the next scan would compute it twice."""
        return materialize(df) if self.cuts else df

    def in_cut_group(self) -> Column:
        """Return whether a row belongs to a group that is too large for a single task."""
        return self._group().isin(
            sorted({split_point["group"] for split_point in self.cuts})
        )

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column: the number of split points at or before each row.

        The binary search is unrolled into one projection per level so that it stays in generated
        code. Each level receives its candidate split points as one constant array.
        """
        node, key = col(SLICE), col("_key")
        df = df.withColumns({SLICE: lit(0), "_key": self._key()})
        keys_type = ArrayType(df.schema["_key"].dataType)
        for power in reversed(range(len(self.cuts).bit_length())):
            level_json = json.dumps(self.cuts[2**power - 1 :: 2 ** (power + 1)])
            split_point = get(from_json(lit(level_json), keys_type, _EXACT_TIMES), node)
            df = df.withColumn(
                SLICE, node * 2 + when(split_point <= key, 1).otherwise(0)
            )
        return df.drop("_key")

    def _group(self) -> Column:
        return xxhash64(*self.by) if self.by else lit(0)

    def _key(self) -> Column:
        return struct(self._group().alias("group"), struct(*self.order).alias("rank"))


def scan(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **calculations: WindowCalculation,
) -> DataFrame:
    """Apply window calculations using split points sampled from ``df``.

    Materialize ``df`` first if it is expensive to compute.
    """
    return Ordering.of(df, partition_by, order_by).scan(df, **calculations)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str = "position",
    descending: bool = False,
    size: int | None = None,
) -> DataFrame:
    """Sort ``df`` and assign consecutive row numbers starting at 1, in a single shuffle.

    Partition ``i`` of the result holds slice ``i``, sorted, so rows are returned in row number
    order. Each partition's numbers are offset by the total row count of the preceding slices.
    """
    ordering = Ordering.of(df, [], order_by, size)
    last_slice = len(ordering.cuts)
    sliced_df = ordering.with_slice(df)
    if descending:
        sliced_df = sliced_df.withColumn(SLICE, last_slice - col(SLICE))
    slice_sizes = (
        dict(sliced_df.groupBy(SLICE).count().collect()) if ordering.cuts else {}
    )
    offsets = list(
        accumulate(
            (slice_sizes.get(index, 0) for index in range(last_slice)), initial=1
        )
    )
    # By definition, the lower 33 bits of this ID are the row's index within its partition.
    row_in_slice = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    return (
        sliced_df.repartitionById(last_slice + 1, SLICE)
        .sortWithinPartitions(*order_by, ascending=not descending)
        .select(
            (get(lit(offsets), SLICE) + row_in_slice).alias(output_col), *df.columns
        )
    )

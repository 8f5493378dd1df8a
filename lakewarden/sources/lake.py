"""A Parquet data lake layer partitioned by run ID."""

import hashlib
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.operators import joins
from lakewarden.schemas import TEXT, TableSpec
from lakewarden.session import balance_file_scans, materialize, get_shuffle_partitions
from lakewarden.sources import files
from lakewarden.sources.inputs import empty_df
from lakewarden.sources.small_folders import (
    convert_small_folders,
    read_small_folders,
    writable_root,
    writing_new_folders,
)

# Minimum rows per file when a run is split across multiple files.
MIN_FILE_ROWS = 5_000
# Maximum number of partition paths passed to a single Spark scan.
RUNS_PER_SCAN = 50_000
# Above this many runs on a mounted file system, tasks list and read small runs directly.
FEW_RUNS_THRESHOLD = 32

# IDs that are valid directory names on every file system and round-trip through Spark unchanged.
_PLAIN_ID_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.:+/=%~@ -]{0,79}"
_IS_PLAIN = "_is_plain"
_FULL_ID = "full_run_id"
_PART_COLUMNS = ["run_id", "_part"]


@dataclass(frozen=True)
class RunSet:
    """The set of runs targeted by a read or write.

    ``sizes`` holds each ``run_id`` and its row count, ``size``. The counts only determine write
    parallelism, so counts from an upstream layer are sufficient. ``only_id`` is set if there is
    exactly one run.
    """

    sizes: DataFrame
    total_size: int
    only_id: str | None
    is_small: bool
    count: int

    @classmethod
    def of(cls, runs_df: DataFrame, size: str | None = None) -> "RunSet":
        """Build from a stored or materialized table of unique runs with an optional size column."""
        sizes_df = runs_df.select(
            "run_id", (col(size) if size else lit(0)).alias("size")
        )
        only_id_expr = when(F.count("*") == 1, F.max("run_id"))
        stats_df = sizes_df.agg(
            F.sum("size"),
            only_id_expr,
            F.sum(joins.estimate_row_bytes(sizes_df)),
            F.count("*"),
        )
        num_rows, only_id, num_bytes, num_runs = stats_df.first()
        return cls(
            sizes_df,
            num_rows or 0,
            only_id,
            (num_bytes or 0) <= joins.MAX_BROADCAST_BYTES,
            num_runs,
        )

    @classmethod
    def found_in(cls, df: DataFrame) -> "RunSet":
        """Build from the distinct run IDs in ``df``."""
        return cls.of(count_by_run(df), "count")

    @property
    def part_rows(self) -> int:
        """The row count at which a run is split across multiple tasks."""
        half_task_rows = self.total_size // (
            2 * get_shuffle_partitions(self.sizes.sparkSession)
        )
        return max(half_task_rows, 2 * MIN_FILE_ROWS)

    def split_ids(self) -> list[str]:
        """Return the IDs of runs large enough to split (at most two per shuffle partition)."""
        return [
            run.run_id
            for run in self.sizes.where(col("size") >= self.part_rows).collect()
        ]


@dataclass(frozen=True)
class RowSelection:
    """A write-time row filter that reuses the shuffle by run.

    Rows of a run with the same value in column ``key`` are co-located. ``keep`` receives the
    partitioning columns so its window functions can use them without an extra shuffle.
    """

    key: str
    keep: Callable[[Sequence[str]], Column]


def count_by_run(df: DataFrame) -> DataFrame:
    """Return the materialized row ``count`` for each ``run_id``."""
    return materialize(df.groupBy("run_id").count())


class RunLake:
    """A dataset partitioned as ``<path>/run_id=<id>``. Rewriting a run replaces only its partition.

    IDs unsuitable as directory names (empty, too long, non-ASCII) are partitioned by their hash,
    with the original ID stored in the data files. All IDs round-trip unchanged, and filtering the
    layer on ``run_id`` prunes partitions. An empty run may contain a marker row with a null
    ``seq``, which reads filter out. A DataFrame must not be written back to the layer it was read
    from.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec

    def read(self, runs: RunSet | None = None) -> DataFrame:
        """Read all runs, or only ``runs`` without listing or opening other partitions."""
        if runs is None:
            return self._scan([self.path])
        return self.read_columns(runs, *self.spec.columns)

    def read_columns(self, runs: RunSet, *columns: str) -> DataFrame:
        """Read with column pruning; ``read`` followed by ``select`` fully decodes small runs."""
        if runs.only_id is not None:
            return self.read_run(runs.only_id).select(*columns)
        root = files.mounted_path(self.spark, self.path)
        if root is None or runs.count <= FEW_RUNS_THRESHOLD:
            df = self.read_runs(run.run_id for run in runs.sizes.toLocalIterator())
            return df.select(*columns)
        ids_df = runs.sizes.select("run_id")
        schema = StructType(
            [f for f in self.spec.schema if f.name in {"seq", *columns}]
        )
        small_df, large_ids_df = read_small_folders(
            ids_df, runs.count, root, schema, _run_folder
        )
        large_ids = (
            run.run_id for run in large_ids_df.hint("rebalance").toLocalIterator()
        )
        small_df = small_df.where(isnotnull("seq")).select(*columns)
        return small_df.union(self.read_runs(large_ids).select(*columns))

    def read_runs(self, run_ids: Iterable[str]) -> DataFrame:
        """Read only the partitions of the given runs."""
        paths = map(self._folder, run_ids)
        scans = [
            self._scan(batch)
            for batch in iter(lambda: [*islice(paths, RUNS_PER_SCAN)], [])
        ]
        return reduce(DataFrame.union, scans or [empty_df(self.spark, self.spec)])

    def read_run(self, run_id: str) -> DataFrame:
        """Read a single run's partition, returning an empty DataFrame for an unknown run."""
        return self._scan([self._folder(run_id)])

    def replace(
        self,
        df: DataFrame,
        runs: RunSet | None = None,
        selection: RowSelection | None = None,
        archive: bool = False,
    ) -> None:
        """Overwrite the partitions of ``runs`` (by default, all runs in ``df``) in one write.

        Rows from other runs are ignored, and a target run with no input rows is emptied.
        Spark overwrites existing partitions sequentially. With ``archive``, large sets of runs on
        a mounted file system are written as new partitions, and the old ones move to a hidden
        ``.replaced-<id>`` directory in the layer. This is much faster but does not reclaim storage.
        """
        runs = runs or RunSet.found_in(df)
        if runs.only_id is not None:
            run_df = df.where(col("run_id") == runs.only_id)
            if selection:
                run_df = run_df.withColumn("_kept", selection.keep([])).where("_kept")
            self.replace_run(run_df, runs.only_id)
            return

        # Without a key, include the input partition ID in the salt to distribute exact duplicates.
        salt = (
            xxhash64(selection.key)
            if selection
            else xxhash64("seq", spark_partition_id())
        )
        salted_df = _with_part(df.select(*self.spec.columns), runs, salt)
        # Dynamic partition overwrite skips partitions with no rows, so add a marker row per run.
        markers_df = _flag_plain_ids(runs.sizes.select("run_id", lit(0).alias("_part")))
        combined_df = salted_df.unionByName(markers_df, allowMissingColumns=True)
        output_df = self._encode(combined_df, "_part").repartition(*_PART_COLUMNS)
        is_marker = isnull("seq")
        if selection:
            output_df = _filter_rows(
                output_df, is_marker | selection.keep(_PART_COLUMNS)
            )
        if writable_root(df.sparkSession, self.path) is None:
            # This window buffers each run again. Tasks that write directly drop markers without it.
            has_rows = bool_or(~is_marker).over(Window.partitionBy(*_PART_COLUMNS))
            output_df = _filter_rows(output_df, ~is_marker | ~has_rows)
        files.claim_store_folder(self.spark, self.path)
        archive = archive and runs.count > FEW_RUNS_THRESHOLD
        write_context = writing_new_folders(
            output_df, self.path, *_PART_COLUMNS, "seq", _folder_name, archive
        )
        with balance_file_scans(df.sparkSession), write_context as overwrite_df:
            writer = overwrite_df.write.partitionBy("run_id")
            writer.options(
                partitionOverwriteMode="dynamic",
                **files.no_checksum_options(self.spark),
            )
            writer.parquet(self.path, mode="overwrite")

    def derive_small_runs(
        self, source: "RunLake", runs: RunSet, transform: Callable[[pa.Table], pa.Table]
    ) -> RunSet:
        """Transform small runs from ``source`` into this layer and return the remaining runs.

        A small run's rows are already co-located, so a single task reads and writes them.
        Large runs and runs already in this layer are left for ``replace``. All runs are left if
        there are only a few or if either layer is not on a mounted file system.
        """
        source_root = files.mounted_path(self.spark, source.path)
        target_root = writable_root(self.spark, self.path)
        if (
            source_root is None
            or target_root is None
            or runs.count <= FEW_RUNS_THRESHOLD
        ):
            return runs
        fields = [field for field in self.spec.schema if field.name != "run_id"]
        file_schema = to_arrow_schema(StructType(fields).toNullable())

        def transform_run(run_id: str, table: pa.Table) -> pa.Table:
            if table["seq"].null_count:
                table = table.filter(table["seq"].is_valid())
            table = transform(table).select(file_schema.names)
            if not len(table):
                table = pa.Table.from_pylist([{}], file_schema)
            full_id = pa.scalar(
                None if re.fullmatch(_PLAIN_ID_PATTERN, run_id) else run_id, pa.string()
            )
            return table.append_column(_FULL_ID, pa.repeat(full_id, len(table)))

        files.claim_store_folder(self.spark, self.path)
        remaining_df = convert_small_folders(
            runs.sizes,
            runs.count,
            source_root,
            target_root,
            source.spec.schema,
            _run_folder,
            transform_run,
        )
        return RunSet.of(remaining_df, "size")

    def replace_run(self, df: DataFrame, run_id: str) -> None:
        """Overwrite a single run's partition with ``df``, without a shuffle."""
        files.claim_store_folder(self.spark, self.path)
        encoded_df = self._encode(
            _flag_plain_ids(df.withColumn("run_id", lit(run_id)))
        ).drop("run_id")
        with balance_file_scans(df.sparkSession):
            encoded_df.write.parquet(self._folder(run_id), "overwrite")

    def _folder(self, run_id: str) -> str:
        return f"{self.path}/{_run_folder(run_id)}"

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths or not files.exists(self.spark, self.path):
            return empty_df(self.spark, self.spec)
        schema = self.spec.schema.add(_FULL_ID, TEXT)
        try:
            df = files.read_folders(self.spark, schema, paths, basePath=self.path)
        except AnalysisException:
            existing_paths = [path for path in paths if files.exists(self.spark, path)]
            if existing_paths == paths:
                raise
            return self._scan(existing_paths)
        # Both branches tie the run ID to the partition value, so ID filters prune partitions.
        partition_value = col("run_id")
        is_hashed = col("run_id").startswith("_")
        hashed_df = df.where(is_hashed & (partition_value == _hash_run_id(_FULL_ID)))
        decoded_df = df.where(~is_hashed).union(
            hashed_df.withColumn("run_id", col(_FULL_ID))
        )
        return decoded_df.where(isnotnull("seq")).select(*self.spec.columns)

    def _encode(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        is_plain = col(_IS_PLAIN)
        partition_value = when(is_plain, col("run_id")).otherwise(
            _hash_run_id("run_id")
        )
        id_cols = {"run_id": partition_value, _FULL_ID: when(~is_plain, col("run_id"))}
        return (
            df.selectExpr(*self.spec.casts, *extra_cols, _IS_PLAIN)
            .withColumns(id_cols)
            .drop(_IS_PLAIN)
        )


def _filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Filter by a condition that may contain a window function."""
    return df.withColumn("_kept", condition).where("_kept").drop("_kept")


def _flag_plain_ids(runs_df: DataFrame) -> DataFrame:
    """Flag path-safe run IDs. Regex matching is slow, so it is done per run, not per row."""
    return runs_df.withColumn(
        _IS_PLAIN, col("run_id").rlike(rf"\A{_PLAIN_ID_PATTERN}\z")
    )


def _with_part(df: DataFrame, runs: RunSet, salt: Column) -> DataFrame:
    """Filter to ``runs`` and assign ``_part`` salt buckets: one per small run, more if large."""
    df = df.withColumn("_part", salt)
    sizes_df = _flag_plain_ids(runs.sizes)
    if runs.is_small:
        joined_df = df.join(broadcast(sizes_df), "run_id")
    else:
        joined_df = joins.salted_join(df, sizes_df, "run_id", "_part", runs.sizes)
    num_buckets = floor(col("size") / runs.part_rows) + 1
    return joined_df.withColumn("_part", pmod("_part", num_buckets)).drop("size")


def _run_folder(run_id: str) -> str:
    if re.fullmatch(_PLAIN_ID_PATTERN, run_id):
        return _folder_name(run_id)
    return _folder_name(f"_{hashlib.sha256(run_id.encode()).hexdigest()}")


def _folder_name(encoded_id: str) -> str:
    """Return Spark's partition directory name for an encoded run ID."""
    return f"run_id={quote(encoded_id, safe='+@ ')}"


def _hash_run_id(run_id_col: str) -> Column:
    return concat(lit("_"), sha2(run_id_col, 256))

"""Read and write many small partition folders on a mounted disk, using Arrow in Spark tasks.

Without its native library, Hadoop spawns a ``chmod`` process for each local file and folder it
creates. Spark copies its configuration for each file it opens and holds the full file listing in
one process. For partitions of a few hundred rows, this overhead far exceeds the processing time.
"""

import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.session import materialize, session_default, ship_library
from lakewarden.sources import files

# The product of these two limits bounds the bytes read per task.
SMALL_FOLDER_BYTES = 2**18
FOLDERS_PER_TASK = 2000
# Combine rows from many folders to amortize the per-batch cost of transferring data to Spark.
BATCH_BYTES = 2**20

# Compression codecs that have the same name in Spark and Arrow.
_CODECS = ("snappy", "zstd", "gzip")

# With any lower byte limit, Spark recomputes the size of the whole batch after adding each row.
# The row limit per batch still applies.
_UNLIMITED_BATCH_BYTES_SETTING = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    2**31 - 1,
)

Batches = Iterator[pa.RecordBatch]
FolderName = Callable[[str], str]


def writable_root(spark: SparkSession, path: str) -> Path | None:
    """Return the mounted path that tasks can write to, or None if Spark's writer is required."""
    return files.mounted_path(spark, path) if _codec(spark) in _CODECS else None


@contextmanager
def writing_new_folders(
    rows: DataFrame,
    path: str,
    key: str,
    part: str,
    required: str,
    folder_name: FolderName,
    set_aside: bool,
) -> Iterator[DataFrame]:
    """Write new partitions of ``path`` with Arrow and yield the remaining rows for Spark's writer.

    ``rows`` must be partitioned by ``key`` and ``part``; each distinct pair becomes one file. The
    ``with`` block must write the yielded rows. New partitions stay staged until the block succeeds.
    With ``set_aside``, tasks also replace existing partitions, which are backed up to
    ``<path>/.replaced-<id>``. If ``path`` is not on a mounted disk, all rows are yielded.
    A row with a null ``required`` column is a marker, which tasks keep only if its file would
    otherwise be empty.
    """
    spark = rows.sparkSession
    root = writable_root(spark, path)
    codec = _codec(spark)
    if root is None:
        yield rows.drop(part)
        return

    def write_or_pass_through(batches: Batches) -> Batches:
        for (key_value, part_number), group in groupby(
            _split_batches_by_key(batches, [key, part]), itemgetter(0)
        ):
            slices = _rows_or_marker(
                (batch.drop_columns(part) for _, batch in group), required
            )
            if key_value is None or (
                not set_aside and (root / folder_name(key_value)).exists()
            ):
                yield from slices
            else:
                file = (
                    staging_dir
                    / folder_name(key_value)
                    / _file_name(part_number, codec)
                )
                _write_file(file, (batch.drop_columns(key) for batch in slices), codec)

    ship_library(spark)
    sorted_df = rows.sortWithinPartitions(key, part)
    with (
        _staged(root, set_aside) as staging_dir,
        session_default(spark, *_UNLIMITED_BATCH_BYTES_SETTING),
    ):
        yield sorted_df.mapInArrow(write_or_pass_through, rows.drop(part).schema)


def convert_small_folders(
    keys_df: DataFrame,
    num_keys: int,
    source: Path,
    target: Path,
    schema: StructType,
    folder_name: FolderName,
    convert: Callable[[str, pa.Table], pa.Table],
) -> DataFrame:
    """Convert each small partition of ``source`` into ``target`` without shuffling its rows.

    ``keys_df`` has ``num_keys`` rows, with the partition key in its first column. ``convert``
    receives a key and all its rows in ``schema``, and must return at least one row. Returns the
    rows of ``keys_df`` that were skipped because the partition is large or already in ``target``.
    """
    spark = keys_df.sparkSession
    key = keys_df.columns[0]
    arrow_schema = to_arrow_schema(schema.toNullable())
    codec = _codec(spark)

    def convert_or_skip(key_value: pa.Scalar) -> bool:
        name = folder_name(key_value.as_py())
        data_files = _list_data_files(source / name)
        if _total_bytes(data_files) > SMALL_FOLDER_BYTES or (target / name).exists():
            return True
        tables = [_read_file(file, arrow_schema, key, key_value) for file in data_files]
        converted = convert(
            key_value.as_py(), pa.concat_tables(tables or [arrow_schema.empty_table()])
        )
        _write_file(
            staging_dir / name / _file_name(0, codec),
            iter(converted.to_batches()),
            codec,
        )
        return False

    def convert_or_pass_through(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(pa.array(map(convert_or_skip, batch[key]), pa.bool_()))

    ship_library(spark)
    with _staged(target, set_aside=False) as staging_dir:
        return materialize(
            _repartition_keys(keys_df, num_keys).mapInArrow(
                convert_or_pass_through, keys_df.schema
            )
        )


def read_small_folders(
    keys_df: DataFrame,
    num_keys: int,
    root: Path,
    schema: StructType,
    folder_name: FolderName,
) -> tuple[DataFrame, DataFrame]:
    """Read the small partitions listed in ``keys_df`` (one string column, ``num_keys`` rows).

    Returns their rows and the keys of the large partitions, which Spark's native reader splits and
    prunes more efficiently. A key without a partition folder produces no rows.
    """
    spark, (key,) = keys_df.sparkSession, keys_df.columns
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def add_folder_sizes(batches: Batches) -> Batches:
        for batch in batches:
            file_lists = (
                _list_data_files(root / folder_name(key_value))
                for key_value in batch[key].to_pylist()
            )
            yield batch.append_column(
                "bytes", pa.array(map(_total_bytes, file_lists), pa.int64())
            )

    def read_folders(batches: Batches) -> Batches:
        yield from _coalesce_into_batches(
            _read_file(file, arrow_schema, key, key_value)
            for batch in batches
            for key_value in batch[key]
            for file in _list_data_files(root / folder_name(key_value.as_py()))
        )

    ship_library(spark)
    sizes_df = materialize(
        _repartition_keys(keys_df, num_keys).mapInArrow(
            add_folder_sizes, f"{key} string, bytes long"
        )
    )
    is_small = col("bytes") <= SMALL_FOLDER_BYTES
    return sizes_df.where(is_small).mapInArrow(read_folders, schema), sizes_df.where(
        ~is_small
    ).select(key)


def _repartition_keys(keys_df: DataFrame, num_keys: int) -> DataFrame:
    """Repartition ``keys_df`` by its first column to use all cores, and deduplicate it."""
    cores = keys_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (num_keys // (FOLDERS_PER_TASK * cores) + 1) * cores
    return keys_df.repartition(num_partitions, keys_df.columns[0]).distinct()


@contextmanager
def _staged(root: Path, set_aside: bool) -> Iterator[Path]:
    """Yield a hidden staging folder and move its subfolders into ``root`` on success."""
    write_id = uuid.uuid4().hex
    staging_dir = root / f".staging-{write_id}"
    backup_dir = root / f".replaced-{write_id}"
    staging_dir.mkdir()
    try:
        yield staging_dir
        for folder in staging_dir.iterdir():
            target = root / folder.name
            if set_aside and target.exists():
                backup_dir.mkdir(exist_ok=True)
                target.rename(backup_dir / folder.name)
            folder.rename(target)
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)


def _codec(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.parquet.compression.codec").lower()


def _file_name(part_number: int, codec: str) -> str:
    return f"part-{part_number:05d}.{codec}.parquet"


def _total_bytes(found: list[Path]) -> int:
    return sum(file.stat().st_size for file in found)


def _list_data_files(folder: Path) -> list[Path]:
    entries = folder.iterdir() if folder.exists() else []
    return sorted(file for file in entries if not file.name.startswith((".", "_")))


def _read_file(
    file: Path, arrow_schema: pa.Schema, key: str, key_value: pa.Scalar
) -> pa.Table:
    """Read a file as ``arrow_schema``, adding the partition key and nulls for missing columns."""
    options = {"coerce_int96_timestamp_unit": "us", "page_checksum_verification": True}
    parquet_file = pq.ParquetFile(pa.BufferReader(file.read_bytes()), **options)
    table = parquet_file.read(arrow_schema.names, use_threads=False)
    columns = dict(zip(table.column_names, table.columns)) | {
        key: pa.repeat(key_value, len(table))
    }
    nulls = pa.nulls(len(table))
    return pa.table(
        [columns.get(name, nulls) for name in arrow_schema.names], schema=arrow_schema
    )


def _coalesce_into_batches(tables: Iterable[pa.Table]) -> Batches:
    """Combine small tables into record batches of about ``BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.get_total_buffer_size()
        if buffered_bytes >= BATCH_BYTES:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()


def _split_batches_by_key(
    batches: Batches, keys: list[str]
) -> Iterable[tuple[list, pa.RecordBatch]]:
    """Split sorted batches at key boundaries, yielding ``(key_values, slice)`` pairs."""
    for batch in batches:
        columns = [batch[key] for key in keys]
        run_ends = {
            end
            for column in columns
            for end in pc.run_end_encode(column).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            yield [column[start].as_py() for column in columns], batch.slice(
                start, end - start
            )


def _rows_or_marker(batches: Batches, required: str) -> Batches:
    """Yield the rows where ``required`` is not null, or one marker row if there are none."""
    has_rows = False
    for batch in batches:
        values = batch[required]
        if values.null_count < len(batch):
            has_rows = True
            yield batch.filter(values.is_valid()) if values.null_count else batch
    if not has_rows:
        yield batch.slice(0, 1)


def _write_file(file: Path, batches: Batches, codec: str) -> None:
    """Write a Parquet file atomically, so task retries leave no duplicate or partial rows."""
    first_batch = next(batches)
    # Arrow excludes NaN from min/max statistics, so Spark's predicate pushdown would skip NaN rows.
    stats_columns = [
        field.name
        for field in first_batch.schema
        if not pa.types.is_floating(field.type)
    ]
    options = {
        "write_statistics": stats_columns,
        "write_page_checksum": True,
        "store_schema": False,
    }
    file.parent.mkdir(exist_ok=True)
    temp_file = file.with_name(f".{uuid.uuid4().hex}")
    with (
        pa.output_stream(temp_file, buffer_size=2**16) as sink,
        pq.ParquetWriter(
            sink, first_batch.schema, compression=codec, **options
        ) as writer,
    ):
        writer.write_batch(first_batch)
        for batch in batches:
            writer.write_batch(batch)
    temp_file.replace(file)

"""Batch and streaming readers for tables with declared schemas."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakewarden.schemas import ORDER, TableSpec

ORDER_FORMATS = ("parquet", "orc", "csv", "json")

# A lazy table reader. A DataFrame caches its initial file listing, whereas each call to the
# reader picks up the current files.
TableReader = Callable[[], DataFrame]

# Approximate micro-batch size when streaming a backlog, to limit reprocessing after a restart.
BYTES_PER_BATCH = 64 * 2**30


def read_path(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet file or directory with a declared schema."""
    return spark.read.schema(spec.schema).parquet(path)


def stream_path(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern as they arrive."""
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    options = {"maxBytesPerTrigger": BYTES_PER_BATCH, "maxFileAge": "36500d"}
    return spark.readStream.schema(spec.schema).options(**options).parquet(path)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory) with its declared schema."""
    return read_path(spark, f"{data_dir}/{spec.name}.parquet", spec)


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``."""
    return [read_table(spark, data_dir, spec) for spec in specs]


def stream_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Stream files from ``<data_dir>/<table>.parquet`` as they arrive."""
    # The file source requires a directory or glob; the braces turn a single file path into a glob.
    return stream_path(spark, f"{data_dir}/{{{spec.name}.parquet}}", spec)


def read_order_files(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read order files in one of the ``ORDER_FORMATS``.

    CSV and JSON records that do not match the schema fail the read instead of producing nulls.
    """
    reader = spark.read.format(file_format)
    if file_format in ("csv", "json"):
        reader.schema(ORDER.schema).options(
            mode="FAILFAST", header=True, enforceSchema=False
        )
    return reader.load(path)


def single_row_df(
    spark: SparkSession, spec: TableSpec, values: Mapping[str, object]
) -> DataFrame:
    """Create a single-row DataFrame, using null for columns missing from ``values``."""
    columns = [
        lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in spec.fields
    ]
    return spark.range(1, numPartitions=1).select(*columns)


def empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the table's column names and types."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in spec.fields
    ]
    return spark.range(0).selectExpr(*null_exprs).filter("false")

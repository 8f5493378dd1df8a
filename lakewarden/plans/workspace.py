"""Working directory for a query's output tables and checkpoints."""

from pyspark.sql import DataFrame, SparkSession

from lakewarden.schemas import TableSpec
from lakewarden.session import scratch_path
from lakewarden.sources.parquet import ParquetLedger, ParquetTable
from lakewarden.sources.warehouse import Warehouse
from lakewarden.streaming.batches import StreamConfig


class Workspace:
    """Datasets under one ``root``, by default a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or scratch_path(spark, "query")

    def path(self, name: str) -> str:
        """Return the path of the named dataset."""
        return f"{self.root}/{name}"

    def warehouse(self) -> Warehouse:
        """Open the warehouse containing the medallion layers, mart and ledgers."""
        return Warehouse.open(self.spark, self.root)

    def table(self, spec: TableSpec) -> ParquetTable:
        """Return the Parquet table stored under ``spec.name``."""
        return ParquetTable(self.spark, self.path(spec.name), spec)

    def ledger(self, spec: TableSpec) -> ParquetLedger:
        """Return the Parquet ledger stored under ``spec.name``."""
        return ParquetLedger(self.spark, self.path(spec.name), spec)

    def progress(self) -> StreamConfig:
        """Return the checkpoint config for a stream that processes available input, then stops."""
        return StreamConfig(self.path("progress"))

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a new Parquet directory and read it back."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

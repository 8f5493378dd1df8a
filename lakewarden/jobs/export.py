"""Export a warehouse to the directory layout that the built-in queries read."""

from pyspark.sql import DataFrame

from lakewarden.sources.warehouse import Warehouse


def export_tables(
    warehouse: Warehouse, data_dir: str, **extra_tables: DataFrame
) -> None:
    """Write the mart, the ledgers and any ``extra_tables`` as Parquet.

    Queries on the export read a static snapshot and put no load on the database. The export fails
    if a table already exists in ``data_dir``; nothing is overwritten.
    """
    tables = {name: table.read() for name, table in warehouse.tables.items()}
    for name, df in (tables | extra_tables).items():
        df.write.parquet(f"{data_dir}/{name}.parquet")

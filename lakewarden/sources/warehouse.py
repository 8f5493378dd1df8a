"""Storage for the sales job and the healer: bronze and silver layers, the mart and three ledgers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakewarden.operators.gauges import current_gauges
from lakewarden.schemas import DAILY_MART, LEDGERS, RAW_ORDERS, SILVER_ORDERS
from lakewarden.sources.database import Database, DatabaseLedger, DatabaseTable
from lakewarden.sources.lake import RunLake
from lakewarden.sources.parquet import ParquetLedger, ParquetTable
from lakewarden.sources.tables import Ledger, Table


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to the stores of one deployment. It is safe to reopen."""

    bronze: RunLake
    silver: RunLake
    mart: Table
    run_events: Ledger
    quality_results: Ledger
    healing_actions: Ledger

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        database: Database | None = None,
        table_names: Mapping[str, str] | None = None,
    ) -> "Warehouse":
        """Open the stores under ``root``, which may be any Hadoop URI.

        If ``database`` is given, the mart and ledgers are stored there. ``table_names`` then maps
        their names to existing tables, such as ``{"daily_mart": "mart.daily_sales"}``.
        """
        names = table_names or {}
        if database:
            mart = DatabaseTable(database, DAILY_MART, names.get(DAILY_MART.name))
            ledgers = {
                s.name: DatabaseLedger(database, s, names.get(s.name)) for s in LEDGERS
            }
        else:
            mart = ParquetTable(spark, f"{root}/{DAILY_MART.name}", DAILY_MART)
            ledgers = {
                s.name: ParquetLedger(spark, f"{root}/{s.name}", s) for s in LEDGERS
            }
        return cls(
            bronze=RunLake(spark, f"{root}/bronze/sales", RAW_ORDERS),
            silver=RunLake(spark, f"{root}/silver/sales", SILVER_ORDERS),
            mart=mart,
            **ledgers,
        )

    @property
    def tables(self) -> dict[str, Table | Ledger]:
        """The mart and ledgers, keyed by declared table name."""
        stores = (
            self.mart,
            self.run_events,
            self.quality_results,
            self.healing_actions,
        )
        return {
            s.name: store
            for s, store in zip((DAILY_MART, *LEDGERS), stores, strict=True)
        }

    def create(self) -> None:
        """Create the mart and ledgers with their declared schemas if they do not exist."""
        for table in self.tables.values():
            table.create()

    def ledger_rows(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the stored run events, quality check results and healing actions."""
        return (
            self.run_events.read(),
            self.quality_results.read(),
            self.healing_actions.read(),
        )

    def gauges(self, prefix: str = "") -> DataFrame:
        """Compute the ten health gauges from stored data, prepending ``prefix`` to their names."""
        return current_gauges(*self.ledger_rows(), self.mart.read(), prefix)

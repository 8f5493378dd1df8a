"""JDBC storage for the mart and ledger tables.

Spark commits JDBC writes per task, so a failed job leaves partial data and a retried task can write
duplicates. Executors therefore write to a staging table, and a single transaction copies the rows
into the target table, preserving its primary key, types and grants. The statements are standard
SQL, targeting PostgreSQL and the Derby engine bundled with Spark.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from dataclasses import dataclass, field
from datetime import datetime

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField

from lakewarden.operators.conform import BatchValidationError, prepare_ledger_batch
from lakewarden.schemas import DOUBLE, TEXT, TableSpec
from lakewarden.sources.inputs import empty_df
from lakewarden.sources.tables import WriteConflict

JDBC_BATCH_SIZE = 10_000
STAGING_ATTEMPTS = 3

_COLUMN_TYPES = {
    "double": "DOUBLE PRECISION",
    "string": "TEXT",
    "timestamp": "TIMESTAMPTZ",
}
_DERBY_COLUMN_TYPES = {"string": "CLOB"}


class Transaction:
    """Executes SQL statements within a single JDBC transaction."""

    def __init__(self, connection: JavaObject) -> None:
        self._connection = connection

    def execute(self, sql: str, *params: object) -> None:
        """Execute a statement, binding ``params`` to its ``?`` placeholders."""
        self._prepare(sql, params).execute()

    def first(self, sql: str, *params: object) -> tuple:
        """Return the first row of a query. The result must not be empty."""
        result_set = self._prepare(sql, params).executeQuery()
        result_set.next()
        column_count = result_set.getMetaData().getColumnCount()
        row = tuple(result_set.getObject(index + 1) for index in range(column_count))
        result_set.close()
        return row

    def has_table(self, name: str) -> bool:
        """Return whether ``table`` or ``schema.table`` exists."""
        metadata = self._connection.getMetaData()
        normalized_name = (
            name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
        )
        schema, _, table = normalized_name.rpartition(".")
        return metadata.getTables(
            None, schema or self._connection.getSchema(), table, None
        ).next()

    def _prepare(self, sql: str, params: Sequence[object]) -> JavaObject:
        statement = self._connection.prepareStatement(sql)
        for position, value in enumerate(params, start=1):
            statement.setObject(position, value)
        return statement


@dataclass(frozen=True)
class Database:
    """A JDBC database, defined by its URL, properties and maximum concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def options(self) -> dict[str, object]:
        """Options for Spark's JDBC reader and writer."""
        return {
            "url": self.url,
            "numPartitions": self.connections,
            "fetchsize": JDBC_BATCH_SIZE,
            "batchsize": JDBC_BATCH_SIZE,
            # Strings are stored as CLOBs in Derby, which cannot compare them.
            "pushDownPredicate": not self.is_derby,
            **self.properties,
        }

    def stored_type(self, column: StructField) -> DataType:
        """Return the Spark type used over JDBC. Derby has no NaN, so doubles become strings."""
        return TEXT if self.is_derby and column.dataType == DOUBLE else column.dataType

    def stored_name(self, column: str) -> str:
        """Return the column name in the database's casing, as case-sensitive sessions require."""
        return column.upper() if self.is_derby else column

    def stored_column(self, column: StructField) -> Column:
        """Cast and alias a column to match its database type and name."""
        cast_column = col(column.name).cast(self.stored_type(column))
        return cast_column.alias(self.stored_name(column.name))

    def column_definition(self, column: StructField, default: str | None = None) -> str:
        """Return the column DDL for ``CREATE TABLE``; ``default`` is a SQL expression."""
        spark_type = self.stored_type(column).simpleString()
        type_mapping = _DERBY_COLUMN_TYPES if self.is_derby else _COLUMN_TYPES
        constraints = (f" DEFAULT {default}" if default else "") + (
            "" if column.nullable else " NOT NULL"
        )
        return f"{column.name} {type_mapping.get(spark_type, spark_type.upper())}{constraints}"

    def execute(self, statement: str) -> None:
        """Execute a statement in its own transaction."""
        with self.transaction() as txn:
            txn.execute(statement)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits on success and rolls back on error."""
        connection = self.connect()
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def connect(self) -> JavaObject:
        """Open a ``java.sql.Connection``."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        if driver_class := self.properties.get("driver"):
            # JARs added with --jars or --packages are only visible to Spark's class loader.
            loader = java.lang.Thread.currentThread().getContextClassLoader()
            return (
                loader.loadClass(driver_class)
                .newInstance()
                .connect(self.url, properties)
            )
        return java.sql.DriverManager.getConnection(self.url, properties)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database in the driver JVM and drop it on exit.

    No server is required, but executors can only access the database in local mode.
    """
    if not spark.sparkContext._jsc.sc().isLocal():
        raise RuntimeError(
            "an embedded database needs a local session; pass a Database instead"
        )
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").connect().close()
    try:
        yield Database(spark, url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"{url};drop=true").connect()


def resolve_database(
    spark: SparkSession, database: Database | None
) -> AbstractContextManager[Database]:
    """Return a context manager for ``database``, defaulting to a temporary embedded database."""
    return nullcontext(database) if database else embedded_database(spark)


class DatabaseTable:
    """A database table with a primary key and atomic overwrites."""

    def __init__(
        self, database: Database, spec: TableSpec, name: str | None = None
    ) -> None:
        self.database = database
        self.spec = spec
        self.name = name or spec.name

    def create(self) -> None:
        """Create the table with its declared types, defaults and constraints if it is missing."""
        with self.database.transaction() as txn:
            if not txn.has_table(self.name):
                key = f"PRIMARY KEY ({', '.join(self.spec.key)})"
                txn.execute(
                    f"CREATE TABLE {self.name} ({', '.join(self._definitions())}, {key})"
                )

    def read(self) -> DataFrame:
        """Read the table, casting columns to their declared types."""
        self.create()
        return self._scan(self.name)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table. Existing rows are preserved on failure."""
        with self._staged(df) as staging_table, self.database.transaction() as txn:
            txn.execute(f"DELETE FROM {self.name}")
            txn.execute(self._insert(staging_table, self.spec.columns))

    def _definitions(self) -> list[str]:
        defaults = {
            name: _sql_literal(value) for name, value in self.spec.defaults.items()
        }
        defaults[self.spec.clock_column] = "CURRENT_TIMESTAMP"
        return [
            self.database.column_definition(c, defaults.get(c.name))
            for c in self.spec.fields
        ]

    def _scan(self, table: str, **options: object) -> DataFrame:
        reader = self.database.spark.read.format("jdbc").options(
            **self.database.options
        )
        df = reader.load(dbtable=table, **options)
        return df.toDF(*map(str.lower, df.columns)).selectExpr(*self.spec.casts)

    def _insert(self, staging_table: str, columns: Sequence[str]) -> str:
        column_list = ", ".join(columns)
        return f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {staging_table}"

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write each row exactly once to a staging table, in parallel, and yield its name."""
        self.create()
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        columns_ddl = ", ".join(map(self.database.column_definition, self.spec.fields))
        self.database.execute(f"CREATE TABLE {staging_table} ({columns_ddl})")
        try:
            for _ in range(STAGING_ATTEMPTS):
                self._fill(staging_table, df)
                if not self._repeats_a_key(staging_table):
                    break
                # An executor may have been lost after committing but before reporting success.
                self.database.execute(f"TRUNCATE TABLE {staging_table}")
            else:
                raise BatchValidationError(f"the rows for {self.name} repeat their key")
            yield staging_table
        finally:
            self.database.execute(f"DROP TABLE {staging_table}")

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        columns = map(self.database.stored_column, self.spec.fields)
        writer = (
            df.select(*columns).write.format("jdbc").options(**self.database.options)
        )
        writer.save(dbtable=staging_table, mode="append")

    def _repeats_a_key(self, staging_table: str) -> bool:
        key = ", ".join(self.spec.key)
        duplicates_query = (
            f"SELECT {key} FROM {staging_table} GROUP BY {key} HAVING COUNT(*) > 1"
        )
        with self.database.transaction() as txn:
            return txn.first(f"SELECT COUNT(*) FROM ({duplicates_query}) repeated") != (
                0,
            )


class DatabaseLedger(DatabaseTable):
    """An append-only table that uses database-generated IDs to support concurrent writers."""

    def create(self) -> None:
        """Create the ledger and its batch label table if they do not exist."""
        super().create()
        with self.database.transaction() as txn:
            if not txn.has_table(f"{self.name}_labels"):
                txn.execute(
                    f"CREATE TABLE {self.name}_labels (label VARCHAR(200) PRIMARY KEY)"
                )

    def read(self, after_id: int | None = None) -> DataFrame:
        """Read a snapshot of all rows, or those after ``after_id``, partitioned by ID range.

        Rows appended later are excluded, so retried tasks read the same data.
        """
        self.create()
        with self.database.transaction() as txn:
            # The lock waits for in-flight inserts, whose lower IDs would otherwise be skipped.
            txn.execute(f"LOCK TABLE {self.name} IN SHARE MODE")
            min_id, max_id = self._id_range(txn)
        return self._read_ids(min_id if after_id is None else after_id + 1, max_id)

    def version(self) -> int:
        """Return the highest ID, or 0 if the ledger is empty."""
        self.create()
        with self.database.transaction() as txn:
            return self._id_range(txn)[1] or 0

    def load(self, df: DataFrame) -> None:
        """Bulk load complete rows, preserving their IDs. See ``Ledger.load``."""
        with self._staged(df) as staging_table, self.database.transaction() as txn:
            txn.execute(f"LOCK TABLE {self.name} IN EXCLUSIVE MODE")
            min_staged_id = txn.first(f"SELECT MIN(id) FROM {staging_table}")[0]
            max_id = self._id_range(txn)[1]
            if None not in (min_staged_id, max_id) and min_staged_id <= max_id:
                raise ValueError(
                    f"{self.name} is not empty, and has ids up to {max_id}"
                )
            txn.execute(self._insert(staging_table, self.spec.columns))
            next_id = max(self._id_range(txn)[1] or 0, 0) + 1
            txn.execute(
                f"ALTER TABLE {self.name} ALTER COLUMN id RESTART WITH {next_id}"
            )

    def append(
        self,
        df: DataFrame,
        now: datetime,
        order_by: Sequence[str] = (),
        label: str | None = None,
        if_version: int | None = None,
    ) -> DataFrame:
        """Atomically append ``df`` and return the inserted rows. See ``Ledger.append``."""
        batch_df = (
            None
            if self.has(label)
            else prepare_ledger_batch(df, self.spec, now, order_by)
        )
        if batch_df is None:
            return self._read_ids(None, None)
        with self._staged(
            batch_df
        ) as staging_table, self.database.transaction() as txn:
            txn.execute(f"LOCK TABLE {self.name} IN EXCLUSIVE MODE")
            _, previous_max_id = self._id_range(txn)
            if if_version not in (None, previous_max_id or 0):
                raise WriteConflict(f"{self.name} has grown since it was read")
            txn.execute(
                f"{self._insert(staging_table, self.spec.columns[1:])} ORDER BY id"
            )
            if label is not None:
                txn.execute(f"INSERT INTO {self.name}_labels VALUES (?)", label)
            min_id, max_id = self._id_range(txn)
        return self._read_ids(
            min_id if previous_max_id is None else previous_max_id + 1, max_id
        )

    def has(self, label: str | None) -> bool:
        """Return whether a batch with this label has been committed."""
        if label is None:
            return False
        self.create()
        with self.database.transaction() as txn:
            query = f"SELECT COUNT(*) FROM {self.name}_labels WHERE label = ?"
            return txn.first(query, label) != (0,)

    def _definitions(self) -> list[str]:
        return [
            "id BIGINT GENERATED BY DEFAULT AS IDENTITY",
            *super()._definitions()[1:],
        ]

    def _id_range(self, txn: Transaction) -> tuple[int | None, int | None]:
        # Query MIN and MAX separately so each uses the primary key index instead of a scan.
        bounds = (
            txn.first(f"SELECT {agg}(id) FROM {self.name}")[0] for agg in ("MIN", "MAX")
        )
        return tuple(bounds)

    def _read_ids(self, min_id: int | None, max_id: int | None) -> DataFrame:
        if max_id is None or min_id > max_id:
            return empty_df(self.database.spark, self.spec)
        id_column = self.database.stored_name("id")
        subquery = f"(SELECT * FROM {self.name} WHERE id BETWEEN {min_id:d} AND {max_id:d}) part"
        return self._scan(
            subquery, partitionColumn=id_column, lowerBound=min_id, upperBound=max_id
        )


def _sql_literal(value: object) -> str:
    return (
        "'{}'".format(value.replace("'", "''"))
        if isinstance(value, str)
        else str(value)
    )

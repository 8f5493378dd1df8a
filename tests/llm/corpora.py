"""Helpers for building and checking small synthetic test corpora."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.plans.catalog import Query, load_expected_sql
from tests.support import assert_matches_sql, collect_tuples

# Names that operators use for intermediate columns.
COLLIDING_COLUMN_NAMES = "record finding row_key doc page row words seed tokens content count size mixture _salt".split()


def table(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names may collide with an operator's own columns."""
    return df.withColumns(
        {name: lit("theirs") for name in (*COLLIDING_COLUMN_NAMES, *extra_columns)}
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    """Assert that the default columns added by ``with_colliding_columns`` are unchanged."""
    assert set(collect_tuples(df, *COLLIDING_COLUMN_NAMES)) == {
        ("theirs",) * len(COLLIDING_COLUMN_NAMES)
    }


def words(rng: Random, count: int, alphabet: str = "bcdfghkmnprstvz") -> list[str]:
    """Generate random words; duplicates are rare but possible."""
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def generate_text(
    rng: Random, word_count: int, alphabet: str = "bcdfghkmnprstvz"
) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, word_count, alphabet))


def read_input_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table as tuples, sorted by the first column."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=[*columns]
    ).sort_by(columns[0])
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def assert_matches_expected_sql(
    result_df: DataFrame, query: Query, data_dir: str
) -> None:
    """Assert that the result matches the query's reference SQL on the columns the SQL returns."""
    assert_matches_sql(result_df, load_expected_sql(query), data_dir)

"""Discovery of built-in queries and the reference SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "sales",
    "quality",
    "healing",
    "ledgers",
    "runs",
    "metrics",
    "streams",
    "models",
)

_SHARED_SQL = Path(__file__).parent / "shared"


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_expected_sql(query: Query) -> str | None:
    """Load a query's DuckDB SQL from the adjacent ``<query name>.sql``, or return None if absent.

    The SQL reads the input tables as views and omits wall-clock and free-text columns.
    ``{{name}}`` placeholders expand to the subquery in ``shared/<name>.sql``.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        return f"(\n{_expand_sql_template(_SHARED_SQL / (match[1] + '.sql'))})"

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, path.read_text(encoding="utf-8"))

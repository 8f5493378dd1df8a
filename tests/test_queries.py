"""Tests comparing each built-in query with its reference SQL."""

import re

import pytest

from lakewarden.plans.catalog import get_all_queries, load_expected_sql
from tests.support import assert_matches_sql, settings, watching

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_expected_sql(query)]

FORBIDDEN_PLAN_NODES = re.compile(
    r"CartesianProduct|NestedLoopJoin|(?:Arrow|Batch)EvalPython"
)

# The edge-case tables contain payloads that Spark's built-in JSON parser cannot validate.
ALLOWED_UDF_NODES = dict.fromkeys(
    ["order_ingest", "stream_order_mart"], ["ArrowEvalPython"]
)

# Query results must not depend on these session settings.
NON_DEFAULT_SETTINGS = {"spark.sql.session.timeZone": "Asia/Kathmandu"}


def check(spark, query_name, data_dir, allowed_nodes=()):
    query = QUERIES[query_name]
    with watching(spark) as activity:
        assert_matches_sql(
            query(spark, str(data_dir)), load_expected_sql(query), data_dir
        )
    # The captured plans cover every write and checkpoint as well as the final result.
    assert activity.plans and set(
        FORBIDDEN_PLAN_NODES.findall("".join(activity.plans))
    ) <= {*allowed_nodes}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, data_root, name):
    check(spark, name, data_root / "sf0.01")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.usefixtures("tiny_slices")
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    with settings(spark, NON_DEFAULT_SETTINGS):
        check(spark, name, awkward_dir, ALLOWED_UDF_NODES.get(name, ()))

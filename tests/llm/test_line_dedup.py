"""Test per-site boilerplate line detection and removal."""

import re

import pytest

from lakewarden.llm import queries
from lakewarden.llm.line_dedup import find_boilerplate_lines, remove_boilerplate
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    assert_matches_expected_sql,
    table,
    with_colliding_columns,
)
from tests.support import get_physical_plan, collect_tuples


def pages(spark, rows):
    return table(spark, "doc_id long, source string, text string", rows)


@pytest.mark.usefixtures("either_join")
def test_removes_line_only_from_sites_where_it_exceeds_max_ratio(spark):
    rows = [(n, "over", f"menu\nown {n}\n menu\r" if n < 6 else "") for n in range(10)]
    rows += [
        (n, "level", f"menu\nmenu\nown {n}" if n < 15 else None) for n in range(10, 20)
    ]
    rows += [(20, "tiny", "menu"), (21, "tiny", "menu")]
    cleaned_df = remove_boilerplate(pages(spark, rows), max_ratio=0.5)
    expected = [(n, f"own {n}", 2) if n < 6 else (n, text, 0) for n, _, text in rows]
    assert collect_tuples(cleaned_df, "doc_id", "text", "n_lines_removed") == expected


def test_reports_boilerplate_lines_with_page_counts(spark):
    rows = [(n, "site", "a\nb" if n < 3 else "b") for n in range(4)]
    boilerplate_df = find_boilerplate_lines(pages(spark, rows))
    assert collect_tuples(boilerplate_df, "site", "pages", "site_pages") == [
        ("site", 3, 4),
        ("site", 4, 4),
    ]
    assert not re.search("Python|Arrow", get_physical_plan(boilerplate_df))


def test_handles_edge_case_rows(spark):
    unique_lines = [f"line {number}" for number in range(50_000)]
    rows = [
        (1, None, "ad"),
        (1, None, "ad"),
        (1, None, "x\n\nad\n"),
        (None, None, "ad\ny\n\n"),
    ]
    rows += [
        (2, None, None),
        (3, None, "\n\n"),
        (4, None, "\nad\n".join(unique_lines)),
        (5, "", "ad"),
    ]
    cleaned_df = remove_boilerplate(
        with_colliding_columns(pages(spark, rows), "n_lines_removed")
    )
    assert collect_tuples(cleaned_df, "doc_id", "text", "n_lines_removed") == [
        (None, "y\n\n", 1),
        (1, "", 1),
        (1, "", 1),
        (1, "x\n\n", 1),
        (2, None, 0),
        (3, "\n\n", 0),
        (4, "\n".join(unique_lines), 49_999),
        (5, "ad", 0),
    ]
    assert_colliding_columns_preserved(cleaned_df)


def test_query_matches_expected_sql(spark, sample_dir):
    query = queries.documents_without_boilerplate
    assert_matches_expected_sql(query(spark, sample_dir), query, sample_dir)

"""Boundary-value tests for queries, using small synthetic inputs and hand-computed results."""

import math
from datetime import date
from decimal import Decimal

import pytest

from lakewarden.plans.catalog import get_all_queries
from tests import awkward_tables
from tests.support import at, collect_tuples

HOUR, TICK = 3600, 1e-6
FAILURES_METRIC = "quality_failures_total"
REFRESH_ACTION = "gold_table_refresh_required"


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a function that runs a query and returns its sorted rows. Omitted tables are empty."""

    def run_query(name, *tables):
        data_dir = awkward_tables.write(tmp_path, dict(tables))
        return collect_tuples(get_all_queries()[name](spark, str(data_dir)))

    return run_query


def table(name, columns, rows, **defaults):
    """Return (name, records) with ids from 1. Rows may omit trailing columns; times are offsets in seconds."""
    records = []
    for row_id, row in enumerate(rows, 1):
        record = {
            "id": row_id,
            "seq": row_id,
            **defaults,
            **dict(zip(columns.split(), row)),
        }
        timestamps = {
            k: at(v)
            for k, v in record.items()
            if k.endswith(("_at", "ts")) and v is not None
        }
        records.append(record | timestamps)
    return name, records


def events(*rows):
    return table(
        "run_events", "run_id status started_at dag_id finished_at", rows, dag_id="d"
    )


def results(*rows):
    columns = "run_id check_name status created_at observed_value threshold_value"
    return table("quality_results", columns, rows, created_at=0)


def actions(*rows):
    return table(
        "healing_actions", "run_id action_name status created_at", rows, created_at=0
    )


def samples(*rows):
    columns = "ts value metric status instance"
    return table("metric_samples", columns, rows, instance="i", metric=FAILURES_METRIC)


def orders(*rows):
    return table("raw_orders", "run_id order_id amount country sale_date", rows)


def requests(*run_ids):
    return table("run_requests", "requested_at run_id", enumerate(run_ids), dag_id="d")


def test_metric_history(ask):
    columns = "status started_at finished_at records_in"
    old_event = ("success", -(10**7), None, 5)
    tied_events = [("failed", 0, 15, 7), ("success", 15, None, None)]
    run_events = table(
        "run_events", columns, [old_event, *tied_events], run_id="r", dag_id="d"
    )
    check_results = results(
        ("r", "x", "fail", 15 + TICK), ("r", "x", "pass", 30 + TICK)
    )
    history = ask("metric_history", run_events, check_results)
    assert len(history) == 9 * 40_320 and history[0][0] == at(45 - 15 * 40_319)

    def get_boundary_values(*series_key):
        series_values = [
            value for _, *key, value in history if tuple(key) == series_key
        ]
        return [series_values[0], *series_values[-4:]]

    assert get_boundary_values("pipeline_runs_total", "success") == [1, 1, 2, 2, 2]
    assert get_boundary_values(FAILURES_METRIC, None) == [0, 0, 0, 1, 1]
    assert get_boundary_values("last_records_in", None) == [5, 5, 0, 0, 0]
    assert get_boundary_values("healing_actions_total", "skipped") == [0] * 5


def test_metric_bands(ask):
    metric_samples = samples(
        (0, 0.99), (15, 1), (15, 1), (30, math.nan), (9999, 4), (10_000, 0)
    )
    assert ask("metric_bands", metric_samples) == [
        ("i", at(0), at(0), "green", 1, 0.99),
        ("i", at(15), at(9999), "red", 2, 4.0),
        ("i", at(10_000), at(10_000), "green", 1, 0.0),
    ]


def test_quality_alerts(ask):
    metric_samples = samples(
        (0, 5), (10, 7), (20, 7), (310, 3), (610 + TICK, 4), (620, 0)
    )
    assert ask("quality_alerts", metric_samples) == [
        ("i", at(10), at(310), 2, 5.0),
        ("i", at(610 + TICK), at(610 + TICK), 1, 1.0),
    ]


def test_metric_downsample(ask):
    counter_rows = [
        (0, 10),
        (HOUR - TICK, 14),
        (HOUR, 15),
        (HOUR + 1, 3),
        (HOUR + 2, None),
    ]
    assert ask(
        "metric_downsample", samples(*counter_rows, (0, 2, "last_records_in"))
    ) == [
        ("i", "last_records_in", None, at(0), 1, 2.0, 2.0, 2.0, 2.0, None),
        ("i", FAILURES_METRIC, None, at(0), 2, 10.0, 14.0, 12.0, 14.0, 4.0),
        ("i", FAILURES_METRIC, None, at(HOUR), 2, 3.0, 15.0, 9.0, 3.0, 4.0),
    ]


def test_scrape_gaps(ask):
    metric_samples = samples(
        (0, 1), (22.5, 1), (30, math.nan), (45 + TICK, 1), (145 + TICK, None)
    )
    assert ask("scrape_gaps", metric_samples) == [
        ("i", at(22.5), at(45 + TICK), 22.500001),
        ("i", at(45 + TICK), None, 100.0),
    ]


def test_dashboard_stats(ask):
    other_metrics = [
        (-TICK, 8, "last_records_in"),
        (1, 2, "last_records_out"),
        (2, 3, "last_records_out"),
    ]
    assert ask(
        "dashboard_stats", samples((0, 1), (6 * HOUR, math.nan), *other_metrics)
    ) == [
        ("i", "last_records_out", None, at(2), 3.0, None),
        ("i", FAILURES_METRIC, None, at(0), 1.0, "red"),
    ]


def test_dashboard_replay(ask):
    series_key = ("pipeline_runs_total", "failed")
    metric_samples = samples(
        (6 * HOUR, 0), (6 * HOUR + TICK, 9), (12 * HOUR, 9), (-270, 4, *series_key)
    )
    assert ask("dashboard_replay", metric_samples) == [
        ("chart", "i", *series_key, at(0), 4.0, None),
        ("chart", "i", *series_key, at(15), 4.0, None),
        ("stat", "i", FAILURES_METRIC, None, at(6 * HOUR), 0.0, "green"),
    ]


def test_health_signals(ask):
    metric_names = [
        FAILURES_METRIC,
        "last_records_in",
        "last_records_out",
        "mart_daily_sales_rows",
    ]
    scrapes = {
        0: (3, 101, 1, 0),
        1: (3, 100, 1, 1),
        2: (4, 101, 0, 0),
        3: (0, math.nan, 1, 1),
    }
    rows = [
        (ts, value, name)
        for ts, values in scrapes.items()
        for value, name in zip(values, metric_names)
    ]
    assert ask(
        "health_signals", samples(*rows, (0, 0, "pipeline_runs_total", "success"))
    ) == [
        ("i", at(0), True, True, True, True, True),
        ("i", at(1), True, False, True, True, False),
        ("i", at(2), False, True, False, False, False),
        ("i", at(3), True, None, True, True, None),
    ]


def test_schedule_gaps(ask):
    start_times = {
        "scheduled__a": HOUR - TICK,
        "scheduled__b": 3 * HOUR,
        "scheduled__c": 5 * HOUR - 1,
    }
    rows = [(run_id, "running", ts) for run_id, ts in start_times.items()]
    rows += [("scheduled__a", "running", HOUR), ("manual__d", "running", 2 * HOUR)]
    assert ask("schedule_gaps", events(*rows)) == [("d", at(HOUR), at(3 * HOUR), 2)]


def test_rerun_queue(ask):
    run_events = events(
        *[("tie", "success", 5), ("tie", "failed", 5), ("now", "queued", 1800)],
        *[("patient", "running", 0), ("slow", "running", -TICK)],
        *[("marked", "success", 7), ("redone", "success", 7 + TICK)],
    )
    refresh_actions = actions(
        *(
            (run_id, REFRESH_ACTION, "success", 7)
            for run_id in ("marked", "marked", "redone")
        )
    )
    assert ask("rerun_queue", run_events, refresh_actions) == [
        ("marked", "d", "refresh", at(7)),
        ("slow", "d", "timed_out", at(-TICK)),
        ("tie", "d", "failed", at(5)),
    ]


def test_outage_episodes(ask):
    rows = [
        ("a", "failed", 0),
        ("a", "failed", 0),
        ("b", "running", 1),
        ("b", "failed", 2),
    ]
    assert ask(
        "outage_episodes", events(*rows, ("b", "success", 2.5), ("c", "failed", 2.5))
    ) == [
        (1, "d", at(0), 3, 2, at(2.5), 2.5),
        (6, "d", at(2.5), 1, 1, None, None),
    ]


def test_shared_incidents(ask):
    hourly_outcomes = ["ffs", "fq", "ffss", "f"]
    rows = [
        (
            f"{outcome}{dag}{hour}",
            "failed" if outcome == "f" else "success",
            hour * HOUR,
            str(dag),
        )
        for hour, outcomes in enumerate(hourly_outcomes)
        for dag, outcome in enumerate(outcomes)
    ]
    incidents = ask(
        "shared_incidents", events(*rows), results(("q11", "x", "fail", 10**6))
    )
    assert incidents == [(at(0), at(2 * HOUR), 2, 4)]


def test_check_failure_streaks(ask):
    run_events = events(
        ("a", "running", 9), ("a", "running", 0, "other"), ("b", "running", 0)
    )
    outcomes = [
        ("a", "fail", 1),
        ("stray", "pass", 2),
        ("b", "fail", 3),
        ("b", "pass", 3),
    ]
    check_results = results(
        *((run_id, "x", *rest) for run_id, *rest in [*outcomes, ("b", "fail", 3)])
    )
    assert ask("check_failure_streaks", run_events, check_results) == [
        (1, "d", "x", at(1), at(3), 2, 2, at(3)),
        (5, "d", "x", at(3), at(3), 1, 1, None),
    ]


def test_retry_outcomes(ask):
    rows = [
        ("a", "running", 0),
        ("a", "failed", 10),
        ("a", "running", 20),
        ("a", "success", 50),
    ]
    rows += [("lost", "running", -1750 - TICK), ("open", "running", -1750)]
    assert ask("retry_outcomes", events(*rows)) == [
        ("d", "failed", 1, 1, 1.0, 30.0),
        ("d", "nothing", 2, 0, 0.0, 10.0),
    ]


def test_time_to_heal(ask):
    check_results = results(
        *((run_id, "x", "fail", 10) for run_id in "abcd"), ("a", "y", "fail")
    )
    action_times = [("a", 10), ("a", 99), ("b", 12.5), ("c", 70), ("d", 10 - TICK)]
    healing_actions = actions(
        *((run_id, "manual_review_x", "success", ts) for run_id, ts in action_times)
    )
    assert ask("time_to_heal", check_results, healing_actions) == [
        ("x", 4, 3, 2.5, 60.0, 60.0),
        ("y", 1, 0, None, None, None),
    ]


def test_healing_effect(ask):
    run_events = events(*((run_id, "running", 0) for run_id in "abcde"))
    outcomes = zip("abbcde", ["fail", "fail", "pass", "fail", "pass", "fail"])
    check_results = results(*((run_id, "x", status) for run_id, status in outcomes))
    healing_actions = actions(
        ("a", "any", "skipped"), ("b", "any", "success"), ("c", "any", "success")
    )
    assert ask("healing_effect", run_events, check_results, healing_actions) == [
        ("x", False, 1, 0, 0.0),
        ("x", True, 2, 1, 0.5),
    ]


def test_failed_checks(ask):
    outcomes = [
        ("x", "fail"),
        ("x", "pass"),
        ("x", "fail"),
        ("y", "pass"),
        ("y", "fail "),
    ]
    assert ask(
        "failed_checks", results(*(("r", *outcome, 0, 1.0) for outcome in outcomes))
    ) == [
        (1, "r", "x", 1.0, None, at(0), True),
        (3, "r", "x", 1.0, None, at(0), False),
    ]


def test_unmapped_checks(ask):
    check_names = ["a", "a", "gold_has_rows", "Gold_Has_Rows", "bronze_min_records"]
    check_results = results(
        *(("r", name, "fail") for name in check_names), ("r", "a", "pass", 1)
    )
    assert ask("unmapped_checks", check_results) == [
        ("r", "Gold_Has_Rows", 1, 1),
        ("r", "a", 2, 2),
    ]


def test_run_diff(ask):
    before = [("a", order_id, 1.0) for order_id in ("same", "changed", "spoilt", None)]
    after = [("b", "same", 1.0), ("b", "changed", 1.0, "BR"), ("b", "new", 1.0)]
    after += [("b", "spoilt", 0.0), ("b", "spoilt", 1.0)]
    assert ask("run_diff", requests("a", "b", "c"), orders(*before, *after)) == [
        ("b", "d", "a", 1, 1, 1, 1),
        ("c", "d", "b", 0, 3, 0, 0),
    ]


def test_amount_drift(ask):
    amounts_by_run = {"a": [1, 2, 2, 3], "empty": [-1], "b": [2, 3], "c": [3, 3, 2, 2]}
    rows = [
        (run, str(n), amount)
        for run, amounts in amounts_by_run.items()
        for n, amount in enumerate(amounts)
    ]
    assert ask("amount_drift", requests(*amounts_by_run), orders(*rows)) == [
        ("b", "a", 2, 4, 0.25),
        ("c", "b", 4, 2, 0.0),
    ]


def test_column_profile(ask):
    rows = [
        ("\U0001f600", -0.0),
        ("", 0.0),
        ("ab", math.nan),
        (None, 3.0, None, date(1970, 1, 3)),
    ]
    assert [
        row[1:] for row in ask("column_profile", orders(*(("r", *row) for row in rows)))
    ] == [
        ("amount", 4, 0, 3, 0.0, 3.0, 1.0),
        ("country", 4, 4, 0, None, None, None),
        ("customer_id", 4, 4, 0, None, None, None),
        ("order_id", 4, 1, 3, 0.0, 2.0, 1.0),
        ("quantity", 4, 4, 0, None, None, None),
        ("sale_date", 4, 3, 1, 2.0, 2.0, 2.0),
    ]


def test_lookalike_orders_ignores_unrelated_large_amount(ask):
    rows = [
        ("r", "O1", 5.0),
        ("r", " o1\t", 1.005),
        ("r", "O1", 9.0),
        ("other", "o1", 1e17),
    ]
    assert ask("lookalike_orders", orders(*rows)) == [
        ("r", "o1", 2, 1, Decimal("1.01"))
    ]

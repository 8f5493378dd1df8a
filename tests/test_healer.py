"""Tests for single-run healing, backlog sweeps and recording user-defined checks."""

import pytest

from lakewarden.jobs.healer import Healer
from lakewarden.jobs.quality import record_checks
from lakewarden.operators.healing import get_backlog
from lakewarden.operators.healing_review import find_masked_failures
from lakewarden.schemas import CHECK_SPECS, HEALING_RULES, QUALITY_RESULTS, RAW_ORDERS
from tests.support import at, make_df, collect_tuples


@pytest.fixture
def healer(warehouse):
    return Healer(warehouse.healing_actions)


def results(spark, *rows):
    timestamped_rows = [(*row, at(second)) for second, row in enumerate(rows)]
    return make_df(
        spark, QUALITY_RESULTS, "run_id check_name status created_at", *timestamped_rows
    )


def test_heal_run_idempotently_records_one_action_per_failed_check(spark, healer):
    results_df = results(
        spark,
        ("r", "gold_has_rows", "fail"),
        ("r", "gold_has_rows", "pass"),
        ("r", "x", "fail"),
        ("r", "x", "fail"),
        ("fine", "x", "FAIL"),
        ("other", "x", "fail"),
    )
    for _ in range(2):
        assert [healer.heal_run(run, results_df) for run in ("r", "fine")] == [
            "success",
            "skipped",
        ]
        assert collect_tuples(
            healer.actions.read().filter("details <> ''"), "run_id", "action_name"
        ) == [
            ("fine", "quality_gate"),
            ("r", "gold_table_refresh_required"),
            ("r", "manual_review_x"),
        ]


def test_sweeps_clear_backlog_in_reverse_lexicographic_order(spark, healer):
    results_df = results(spark, *((f"r{i}", "x", "fail") for i in range(1, 13)))
    healer.sweep(results_df)
    assert collect_tuples(get_backlog(results_df, healer.actions.read()), "run_id") == [
        ("r1",),
        ("r10",),
    ]
    assert [healer.sweep(results_df).count() for _ in range(2)] == [2, 0]


@pytest.mark.parametrize("sweep_is_first", [True, False])
def test_healers_sharing_a_snapshot_write_no_duplicates(
    spark, any_warehouse, sweep_is_first
):
    ledger = any_warehouse.healing_actions
    results_df = results(
        spark, ("both", "x", "fail"), ("swept", "x", "fail"), ("fine", "x", "pass")
    )
    sweep_healer = Healer(ledger).as_of_now()
    post_run_healer = Healer(ledger).as_of_now()
    steps = [
        lambda: sweep_healer.sweep(results_df),
        lambda: post_run_healer.heal_runs(
            results_df.filter("run_id <> 'swept'"), results_df
        ),
    ]
    for step in steps if sweep_is_first else reversed(steps):
        step()
    assert collect_tuples(ledger.read(), "run_id") == [("both",), ("fine",), ("swept",)]
    assert collect_tuples(ledger.read(), "id") == [(1,), (2,), (3,)]


def test_drain_matches_repeated_sweeps(spark, healer):
    results_df = results(spark, *((run_id, "x", "fail") for run_id in "abcde"))
    schedule = collect_tuples(
        healer.drain(results_df, size=2), "run_id", "wait_seconds"
    )
    assert schedule == [("a", 120), ("b", 60), ("c", 60), ("d", 0), ("e", 0)]
    assert collect_tuples(healer.actions.read(), "id", "run_id") == list(
        enumerate("debca", start=1)
    )


def test_skipped_run_masks_later_failure_from_sweep_only(spark, healer):
    healer.heal_run("r", results(spark))
    late_results_df = results(spark, ("r", "x", "fail"))
    assert healer.sweep(late_results_df).isEmpty()
    masked_df = find_masked_failures(late_results_df, healer.actions.read())
    assert collect_tuples(masked_df, "run_id", "masked_by") == [("r", "skipped")]
    healer.heal_run("r", late_results_df)
    assert find_masked_failures(late_results_df, healer.actions.read()).isEmpty()


def test_custom_rules_replace_builtin_rules(spark, warehouse):
    rules_df = make_df(
        spark, HEALING_RULES, "check_name action_name", ("x", "call"), ("y", "call")
    )
    results_df = results(
        spark, *(("r", name, "fail") for name in ("x", "y", "gold_has_rows"))
    )
    actions_df = Healer(warehouse.healing_actions, rules_df).sweep(
        results_df, size=None
    )
    assert dict(collect_tuples(actions_df, "action_name", "checks")) == {
        "call": 2,
        "manual_review_gold_has_rows": 1,
    }


def test_invalid_check_specs_are_reported_and_skipped(spark, warehouse, caplog):
    specs_df = make_df(
        spark,
        CHECK_SPECS,
        "check_name measure column_name comparator threshold",
        ("rows", "row_count", "ignored", ">", 0.0),
        ("no measure", "median", "amount", ">", 0.0),
        ("no number", "min_value", "country", ">", 0.0),
        ("no comparator", "row_count", None, "=", 0.0),
    )
    orders_df = make_df(spark, RAW_ORDERS, "run_id", ("r",))
    report = record_checks(orders_df, orders_df, specs_df, warehouse.quality_results)
    assert collect_tuples(warehouse.quality_results.read(), "check_name", "status") == [
        ("rows", "pass")
    ]
    assert report.unusable.count() == 3
    assert "'no measure': unknown measure" in caplog.text

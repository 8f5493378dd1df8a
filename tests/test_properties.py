"""Property-based tests comparing optimized operators with naive range joins and loops."""

from datetime import timedelta
from statistics import median

from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden.operators.dashboard import chart_points
from lakewarden.operators.healing_review import (
    get_failures_with_deadline,
    flag_answered_failures,
)
from lakewarden.operators.incidents import detect_volume_anomalies
from lakewarden.operators.runs import find_overlapping_attempts
from lakewarden.schemas import (
    HEALING_ACTIONS,
    METRIC_SAMPLES,
    QUALITY_RESULTS,
    RUN_EVENTS,
)
from tests.support import at, make_df, collect_tuples

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)
moments = st.integers(0, 40)
lengths = st.integers(1, 9)


def seconds(count):
    return timedelta(seconds=count)


@few_examples
@given(failures=st.lists(moments, min_size=5), answers=st.lists(moments), grace=lengths)
def test_answered_flag_matches_range_join_for_any_grace_period(
    spark, failures, answers, grace
):
    rows = [
        (result_id, "r", "fail", at(failed_at))
        for result_id, failed_at in enumerate(failures)
    ]
    results_df = make_df(spark, QUALITY_RESULTS, "id run_id status created_at", *rows)
    actions_df = make_df(
        spark, HEALING_ACTIONS, "run_id created_at", *(("r", at(t)) for t in answers)
    )
    flagged_df = flag_answered_failures(
        get_failures_with_deadline(results_df, seconds(grace)),
        actions_df,
        seconds(grace),
    )
    assert collect_tuples(flagged_df, "id", "answered") == [
        (
            result_id,
            any(
                failed_at <= answered_at <= failed_at + grace for answered_at in answers
            ),
        )
        for result_id, failed_at in enumerate(failures)
    ]


@few_examples
@given(spans=st.lists(st.tuples(moments, moments), min_size=5))
def test_sweep_line_overlap_counts_match_brute_force(spark, spans):
    rows = [
        event
        for run, (start, end) in enumerate(spans)
        for event in (
            (2 * run, str(run), "dag", "running", at(start), None),
            (2 * run + 1, str(run), "dag", "failed", at(start), at(end)),
        )
    ]
    events_df = make_df(
        spark, RUN_EVENTS, "id run_id dag_id status started_at finished_at", *rows
    )
    overlap_counts = [
        (
            2 * run,
            sum(other_start <= start < other_end for other_start, other_end in spans)
            - 1,
        )
        for run, (start, end) in enumerate(spans)
        if start < end
    ]
    actual = collect_tuples(find_overlapping_attempts(events_df), "id", "active_others")
    assert actual == [
        (event_id, count) for event_id, count in overlap_counts if count > 0
    ]


@few_examples
@given(
    times=st.sets(moments, min_size=3), step=lengths, steps=lengths, lookback=lengths
)
def test_chart_points_for_any_step_and_lookback(spark, times, step, steps, lookback):
    rows = [("m", at(t), float(t)) for t in times]
    samples_df = make_df(spark, METRIC_SAMPLES, "metric ts value", *rows)
    points_df = chart_points(
        samples_df, ["m"], seconds(step * steps), seconds(step), seconds(lookback)
    )
    grid = range(max(times) - step * steps, max(times) + 1, step)
    lookback_samples = {
        point: [t for t in times if point - lookback < t <= point] for point in grid
    }
    expected = [
        (at(point), max(values)) for point, values in lookback_samples.items() if values
    ]
    assert collect_tuples(points_df, "ts", "value") == expected


@few_examples
@given(volumes=st.lists(moments, min_size=20), history=lengths, block_size=lengths)
def test_rolling_median_is_independent_of_block_size(
    spark, volumes, history, block_size
):
    rows = [
        (event_id, "dag", "success", at(0), volume)
        for event_id, volume in enumerate(volumes)
    ]
    events_df = make_df(
        spark, RUN_EVENTS, "id dag_id status started_at records_in", *rows
    )
    baselines = {
        n: median(volumes[n - history : n]) for n in range(history, len(volumes))
    }
    assert collect_tuples(
        detect_volume_anomalies(events_df, history, block_size=block_size),
        "id",
        "baseline",
    ) == [
        (event_id, baseline)
        for event_id, baseline in baselines.items()
        if not baseline / 2 <= volumes[event_id] <= baseline * 2
    ]

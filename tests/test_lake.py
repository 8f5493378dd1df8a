"""Tests for partitioned storage in RunLake and SampleStore."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from lakewarden.operators import joins
from lakewarden.schemas import METRIC_SAMPLES, RAW_ORDERS
from lakewarden.sources.lake import RunLake, RunSet
from lakewarden.sources.samples import SampleStore
from tests.awkward_tables import RUN_IDS
from tests.support import at, make_df, collect_tuples, watching

DAY_SECONDS = 86_400


@pytest.fixture
def lake(spark, tmp_path):
    return RunLake(spark, str(tmp_path / "lake"), RAW_ORDERS)


def orders(spark, *rows):
    return make_df(spark, RAW_ORDERS, "run_id seq", *rows)


def runs(spark, *run_ids):
    return RunSet.of(make_df(spark, RAW_ORDERS, "run_id", *zip(run_ids)))


def test_run_id_maps_to_same_partition_across_write_methods(spark, lake, tmp_path):
    run_ids = [run_id for run_id in RUN_IDS if not run_id.startswith("scheduled")]
    lake.replace(orders(spark, *((run_id, 1) for run_id in run_ids)))
    for run_id in run_ids:
        lake.replace_run(orders(spark, (run_id, 2)), run_id)
        assert collect_tuples(lake.read_run(run_id), "run_id", "seq") == [(run_id, 2)]
    assert collect_tuples(lake.read(), "run_id", "seq") == sorted(
        (run_id, 2) for run_id in run_ids
    )
    assert [path.name for path in tmp_path.iterdir()] == ["lake"]


def test_unknown_run_returns_empty_df_with_full_schema(spark, lake):
    assert lake.read().collect() == []
    lake.replace(orders(spark, ("a", 1)))
    assert lake.read_run("b").collect() == []
    assert lake.read_run("b").dtypes == lake.read_run("a").dtypes


@pytest.mark.parametrize("limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_rerun_overwrites_only_requested_runs_even_with_no_rows(
    spark, lake, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    lake.replace(orders(spark, ("kept", 1), ("again", 2), ("emptied", 3), ("", 4)))
    original_files = lake.read_run("kept").inputFiles()

    requested_runs = runs(spark, "again", "emptied", "", "new")
    lake.replace(
        orders(spark, ("again", 5), ("new", 6), ("unrequested", 7)), requested_runs
    )

    assert collect_tuples(lake.read(), "run_id", "seq") == [
        ("again", 5),
        ("kept", 1),
        ("new", 6),
    ]
    assert lake.read_run("kept").inputFiles() == original_files


@pytest.mark.parametrize("limit", [joins.MAX_BROADCAST_BYTES, 0])
@pytest.mark.parametrize("further_runs", [0, 1000])
def test_read_scans_only_requested_runs(
    spark, lake, tmp_path, monkeypatch, further_runs, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr("lakewarden.sources.lake.RUNS_PER_SCAN", 400)
    lake.replace(orders(spark, ("a", 1), ("b", 2), ("c", 3)))
    # Add a corrupt file so that any scan of this partition fails.
    (tmp_path / "lake" / "run_id=c" / "damaged.parquet").write_text("not Parquet")
    requested_runs = runs(spark, "a", *map(str, range(further_runs)), "b")
    assert collect_tuples(lake.read(requested_runs), "seq") == [(1,), (2,)]


@pytest.mark.parametrize("run_id", ["a", "é"])
def test_run_id_filter_prunes_other_partitions(spark, lake, tmp_path, run_id):
    lake.replace(orders(spark, ("b", 2), ("ü", 3)))
    for partition_dir in (tmp_path / "lake").glob("run_id=*"):
        # Add a corrupt file so that any scan of this partition fails.
        (partition_dir / "damaged.parquet").write_text("not Parquet")
    lake.replace(orders(spark, (run_id, 1)))
    assert collect_tuples(lake.read().filter(col("run_id") == run_id), "seq") == [(1,)]


def test_clearing_runs_uses_constant_number_of_spark_jobs(spark, lake):
    job_counts = []
    for run_count in (2, 100):
        run_ids = [f"r{i}" for i in range(run_count)]
        lake.replace(orders(spark, *((run_id, 1) for run_id in run_ids)))
        with watching(spark) as activity:
            lake.replace(orders(spark), runs(spark, *run_ids))
        job_counts.append(activity.jobs)
        assert lake.read().collect() == []
    assert job_counts[0] == job_counts[1]


def test_marker_row_is_written_only_for_empty_runs(spark, lake):
    lake.replace(orders(spark, ("a", 1)), runs(spark, "a", "b"))
    assert collect_tuples(spark.read.parquet(lake.path), "run_id", "seq") == [
        ("a", 1),
        ("b", None),
    ]


def test_write_casts_columns_to_schema_types(spark, lake):
    lake.replace(
        orders(spark, ("a", 1)).drop("quantity").selectExpr("*", "3L AS quantity")
    )
    assert collect_tuples(lake.read(), "quantity") == [(3,)]


def samples(spark, *seconds):
    return make_df(
        spark,
        METRIC_SAMPLES,
        "ts instance metric",
        *((at(s), "i", "m") for s in seconds),
    )


def test_samples_are_deduplicated_on_write(spark, tmp_path):
    store = SampleStore(spark, str(tmp_path / "samples"))
    store.add(samples(spark, 0, 0, DAY_SECONDS))
    store.add(samples(spark, DAY_SECONDS, DAY_SECONDS + 1))
    assert collect_tuples(store.read(), "ts") == [
        (at(0),),
        (at(DAY_SECONDS),),
        (at(DAY_SECONDS + 1),),
    ]


def test_expire_retains_sample_at_cutoff_and_is_idempotent(spark, tmp_path):
    store = SampleStore(spark, str(tmp_path / "samples"))
    store.add(
        samples(
            spark, 0, DAY_SECONDS + 99.999999, DAY_SECONDS + 100, 3 * DAY_SECONDS + 100
        )
    )
    store.expire(timedelta(days=2))
    files = sorted(store.read().inputFiles())
    assert collect_tuples(store.read(), "ts") == [
        (at(DAY_SECONDS + 100),),
        (at(3 * DAY_SECONDS + 100),),
    ]
    store.expire(timedelta(days=2))
    assert sorted(store.read().inputFiles()) == files


def test_unmanaged_directory_is_never_overwritten(spark, tmp_path):
    unmanaged_files = [
        tmp_path / name / "theirs" for name in ("run_id=a", "sample_date=2020-01-01")
    ]
    for file in unmanaged_files:
        file.parent.mkdir()
        file.touch()
    with pytest.raises(ValueError, match="not overwritten"):
        RunLake(spark, str(tmp_path), RAW_ORDERS).replace(orders(spark, ("a", 1)))
    with pytest.raises(ValueError, match="not overwritten"):
        SampleStore(spark, str(tmp_path)).expire()
    assert all(file.exists() for file in unmanaged_files)

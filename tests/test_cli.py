"""End-to-end CLI tests, from argument parsing to persisted rows."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from lakewarden.cli import main
from lakewarden.cli.commands import DASHBOARD_VIEWS, WATCH_TARGETS
from lakewarden.operators.healing import get_backlog
from lakewarden.plans.catalog import load_expected_sql
from lakewarden.plans.metrics.queries import metrics_snapshot
from lakewarden.plans.sales.queries import gold_history
from lakewarden.plans.streams.queries import stream_order_mart
from lakewarden.schemas import ORDER
from lakewarden.sources.inputs import ORDER_FORMATS
from lakewarden.sources.parquet import ParquetTable
from lakewarden.sources.samples import SampleStore
from lakewarden.sources.warehouse import Warehouse
from lakewarden.streaming.ledgers import LIVE_GAUGES
from lakewarden.streaming.orders import LiveMart
from tests.support import assert_matches_sql, make_df, collect_tuples


@pytest.fixture
def call(spark, tmp_path):
    """Run a CLI command against the ``warehouse`` fixture's root directory."""
    return lambda *args: main([*map(str, args), "--root", str(tmp_path / "warehouse")])


def test_run_on_sample_orders_feeds_reports_and_metrics(
    spark, call, warehouse, tmp_path, capsys
):
    call("init")
    call("run", "--run-id", "manual__2026-05-01T00:00:00+00:00", "--dag-id", "sales")
    assert "quality_gate" in capsys.readouterr().out
    assert ("last_records_in", None, 500.0) in collect_tuples(warehouse.gauges())

    call("report", "sales", "--output", tmp_path / "report")
    assert spark.read.parquet(str(tmp_path / "report")).count() == 7
    call("gauges", "--prefix", "shop_")
    assert "shop_mart_daily_sales_rows" in capsys.readouterr().out
    for _ in range(2):
        call("scrape", "--samples", tmp_path / "samples", "--instance", "here")
    assert SampleStore(spark, str(tmp_path / "samples")).read().count() == 20
    for view in DASHBOARD_VIEWS:
        args = [
            "dashboard",
            view,
            "--samples",
            tmp_path / "samples",
            "--output",
            tmp_path / view,
        ]
        main([*map(str, args)])
    assert collect_tuples(spark.read.parquet(str(tmp_path / "health")), "healthy") == [
        (True,),
        (True,),
    ]
    for end_args, shows_samples in (([], True), (["--end", "2020-01-01T00:00"], False)):
        capsys.readouterr()
        main(["replay", "--samples", str(tmp_path / "samples"), *end_args])
        assert ("last_records_in" in capsys.readouterr().out) == shows_samples


@pytest.mark.parametrize("file_format", ORDER_FORMATS)
def test_run_reads_all_supported_order_formats(
    spark, call, warehouse, tmp_path, file_format
):
    order = ("o1", "c1", date(2026, 5, 1), 10.5, 2, "BR")
    orders_df = make_df(spark, ORDER, " ".join(ORDER.columns), order, order)
    orders_df.write.save(str(tmp_path / "in"), file_format, header=True)
    source_args = ["--orders", tmp_path / "in", "--format", file_format]
    call("run", "--run-id", "r", "--dag-id", "sales", *source_args)
    assert collect_tuples(warehouse.silver.read(), *ORDER.columns) == [order]


def test_missing_source_is_recorded_as_a_failed_run(call, warehouse, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        call(
            "run",
            "--run-id",
            "r",
            "--dag-id",
            "sales",
            "--orders",
            tmp_path / "missing",
        )
    assert collect_tuples(warehouse.run_events.read(), "id", "status") == [
        (1, "running"),
        (2, "failed"),
    ]
    assert collect_tuples(warehouse.healing_actions.read(), "status") == [("skipped",)]


def test_backfill_check_sweep_and_publish(call, warehouse, data_root, capsys):
    data_dir = data_root / "sf0.001"
    request_args = ["--requests", data_dir / "run_requests.parquet"]
    for resume_args in ([], ["--resume"]):
        call(
            "backfill",
            *request_args,
            "--orders",
            data_dir / "raw_orders.parquet",
            *resume_args,
        )
    assert set(
        collect_tuples(warehouse.run_events.read().groupBy("run_id").count(), "count")
    ) == {(2,)}

    call("check", *request_args, "--specs", data_dir / "check_specs.parquet")
    call("sweep", "--all")
    assert "manual_review_" in capsys.readouterr().out
    call("heal", "--run-id", "unknown")
    assert capsys.readouterr().out == "skipped\n"

    call("repair", *request_args, "--dry-run")
    assert "sound" in capsys.readouterr().out
    call("compact")
    assert "run_events" in capsys.readouterr().out

    dated_orders_df = warehouse.silver.read().filter("sale_date IS NOT NULL")
    run_id, order_count = collect_tuples(dated_orders_df.groupBy("run_id").count())[0]
    call("publish", "--run-id", run_id)
    with pytest.raises(SystemExit, match="no silver"):
        call("publish", "--run-id", "mistyped")
    assert collect_tuples(warehouse.mart.read().groupBy().sum("total_orders")) == [
        (order_count,)
    ]


def test_follow_with_database_backed_tables(
    spark, call, database, warehouse, data_root, tmp_path
):
    config_path = tmp_path / "database.toml"
    data_dir = data_root / "sf0.001"
    config_path.write_text(
        f'url = "{database.url}"\n[tables]\nrun_events = "audit.runs"\n'
    )
    call(
        *(
            "follow",
            "--once",
            "--database",
            config_path,
            "--checkpoint",
            tmp_path / "progress",
        ),
        *(
            "--requests",
            data_dir / "run_requests.*",
            "--orders",
            data_dir / "raw_orders.parquet",
        ),
    )
    db_warehouse = Warehouse.open(
        spark, str(tmp_path), database, {"run_events": "audit.runs"}
    )
    requests_df = spark.read.parquet(str(data_dir / "run_requests.parquet"))
    assert db_warehouse.run_events.read().count() == 2 * requests_df.count()
    call("sync", "--database", config_path)
    assert collect_tuples(warehouse.run_events.read()) == collect_tuples(
        db_warehouse.run_events.read()
    )


def test_merge_export_and_watch_after_backfill(
    spark, call, warehouse, awkward_dir, tmp_path
):
    request_args = ["--requests", awkward_dir / "run_requests.parquet"]
    root = tmp_path / "warehouse"
    call("backfill", *request_args, "--orders", awkward_dir / "raw_orders.parquet")
    call("merge", "gold_history", *request_args, "--output", tmp_path / "history")
    history_df = spark.read.parquet(str(tmp_path / "history"))
    assert_matches_sql(history_df, load_expected_sql(gold_history), awkward_dir)
    call("export", *request_args, "--data-dir", tmp_path / "copy")
    assert collect_tuples(
        gold_history(spark, str(tmp_path / "copy"))
    ) == collect_tuples(history_df)
    assert collect_tuples(
        metrics_snapshot(spark, str(tmp_path / "copy"))
    ) == collect_tuples(warehouse.gauges())

    for target in WATCH_TARGETS:
        call("watch", target, "--once", "--checkpoint", tmp_path / target)
    assert get_backlog(*warehouse.ledger_rows()[1:]).isEmpty()
    live_gauges_df = ParquetTable(spark, str(root / "live_gauges"), LIVE_GAUGES).read()
    assert collect_tuples(live_gauges_df.drop("ts")) == collect_tuples(
        warehouse.gauges()
    )
    assert {"run_states", "check_windows", "unanswered_failures"} < {
        p.name for p in root.iterdir()
    }


def test_batch_and_streaming_message_ingestion(
    spark, call, warehouse, awkward_dir, tmp_path
):
    message_args = ["--messages", awkward_dir / "order_messages.*"]
    call("ingest", *message_args, "--run-id", "r", "--output", tmp_path / "outcomes")
    outcome_counts = dict(
        collect_tuples(spark.read.parquet(str(tmp_path / "outcomes")))
    )
    call("run", "--landed", "--run-id", "r", "--dag-id", "web")
    assert warehouse.bronze.read_run("r").count() == outcome_counts["accepted"]
    assert ("last_records_in", None, outcome_counts["accepted"]) in collect_tuples(
        warehouse.gauges()
    )

    call("live-mart", *message_args, "--once", "--checkpoint", tmp_path / "progress")
    mart = LiveMart.open(spark, str(tmp_path / "warehouse" / "live_mart"))
    assert_matches_sql(mart.read(), load_expected_sql(stream_order_mart), awkward_dir)


@pytest.mark.parametrize(
    "ids", [["--dag-id", "sales"], ["--run-id", "r", "--dag-id", ""]]
)
def test_run_rejects_missing_ids(call, ids):
    with pytest.raises(SystemExit):
        call("run", *ids)


@pytest.mark.usefixtures("spark")
def test_queries_can_be_listed_and_run(data_root, capsys):
    main(["list"])
    assert "metrics_snapshot" in capsys.readouterr().out
    main(["query", "metrics_snapshot", "--data-dir", str(data_root / "sf0.001")])
    assert "pipeline_runs_total" in capsys.readouterr().out

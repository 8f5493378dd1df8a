"""CLI command handlers. Each function's name and docstring become the command's name and help."""

import tomllib
from argparse import Namespace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakewarden.functions.times import utc_now
from lakewarden.jobs.export import export_tables
from lakewarden.jobs.healer import Healer
from lakewarden.jobs.ingest import ingest_messages
from lakewarden.jobs.merges import CurrentOrders, GoldHistory, MergedMart
from lakewarden.jobs.mirror import LedgerMirror
from lakewarden.jobs.quality import record_checks
from lakewarden.jobs.repair import audit_silver, repair_lake
from lakewarden.jobs.sales import SalesJob, as_one_run, one_request
from lakewarden.jobs.scrape import scrape_gauges
from lakewarden.jobs.workflow import run_and_heal
from lakewarden.operators.dashboard import build_dashboard, chart_points, stat_panels
from lakewarden.operators.ledgers import newest_first
from lakewarden.operators.messages import QUARANTINED_MESSAGES
from lakewarden.operators.series import failure_alerts, judge_health
from lakewarden.operators.synthetic import generate_sample_orders
from lakewarden.plans.catalog import get_all_queries
from lakewarden.schemas import (
    CHECK_SPECS,
    DAILY_MART,
    HEALING_ACTIONS,
    HEALING_RULES,
    LEDGERS,
    METRIC_SAMPLES,
    ORDER_MESSAGES,
    QUALITY_RESULTS,
    RAW_ORDERS,
    RUN_EVENTS,
    RUN_REQUESTS,
    TableSpec,
)
from lakewarden.sources.database import Database
from lakewarden.sources.inputs import read_order_files, read_path, stream_path
from lakewarden.sources.lake import RunSet
from lakewarden.sources.parquet import ParquetTable
from lakewarden.sources.samples import SampleStore
from lakewarden.sources.warehouse import Warehouse
from lakewarden.streaming import ledgers
from lakewarden.streaming.batches import StreamConfig
from lakewarden.streaming.healing import DeadlineWatch, heal_continuously
from lakewarden.streaming.orders import LiveMart
from lakewarden.streaming.sales import process_request_stream

REPORTS = {
    "sales": DAILY_MART,
    "runs": RUN_EVENTS,
    "quality": QUALITY_RESULTS,
    "actions": HEALING_ACTIONS,
}
MERGED_TABLES = {
    "merged_mart": MergedMart,
    "current_orders": CurrentOrders,
    "gold_history": GoldHistory,
}
DASHBOARD_VIEWS = {
    "panels": stat_panels,
    "charts": chart_points,
    "health": judge_health,
    "alerts": failure_alerts,
}
WATCH_TARGETS = ("healing", "gauges", "runs", "checks", "deadlines")


def init(spark: SparkSession, args: Namespace) -> None:
    """Create the mart and the ledgers."""
    _open_warehouse(spark, args).create()


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process one run and heal it."""
    request = one_request(spark, args.run_id, args.dag_id, utc_now())

    def read_orders() -> DataFrame:
        if args.orders is None:
            return generate_sample_orders(request)
        return as_one_run(
            read_order_files(spark, args.orders, args.format), args.run_id
        )

    orders_reader = None if args.landed else read_orders
    return run_and_heal(
        SalesJob(_open_warehouse(spark, args)),
        request,
        orders_reader,
        _read_rules(spark, args),
    )


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process multiple requested runs in one batch."""
    job = SalesJob(_open_warehouse(spark, args))
    process_runs = job.resume if args.resume else job.backfill
    return process_runs(
        _read_requests(spark, args), read_path(spark, args.orders, RAW_ORDERS)
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Process and heal runs from a file stream of run requests."""
    process_request_stream(
        stream_path(spark, args.requests, RUN_REQUESTS),
        partial(read_path, spark, args.orders, RAW_ORDERS),
        SalesJob(_open_warehouse(spark, args)),
        _build_stream_config(args),
        _read_rules(spark, args),
        stop_on_error=not args.keep_going,
    ).awaitTermination()


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the mart from one run's stored silver data."""
    warehouse = _open_warehouse(spark, args)
    if warehouse.silver.read_run(args.run_id).isEmpty():
        raise SystemExit(
            f"the run {args.run_id!r} has no silver; the mart is left as it is"
        )
    SalesJob(warehouse).publish(args.run_id)
    return warehouse.mart.read()


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile silver against bronze for the requested runs and rebuild inconsistent data."""
    warehouse = _open_warehouse(spark, args)
    requests = _read_requests(spark, args)
    if args.dry_run:
        return audit_silver(warehouse, requests)
    return repair_lake(SalesJob(warehouse), requests)


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the requested runs' stored silver data into a cross-run table."""
    requests = _read_requests(spark, args)
    target_path = f"{args.root}/{args.table}"
    target = MERGED_TABLES[args.table](spark, target_path)
    target.merge(
        requests, _open_warehouse(spark, args).silver.read(RunSet.of(requests))
    )
    return target.table.read()


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load valid order messages into bronze as one run and quarantine the rest."""
    messages = read_path(spark, args.messages, ORDER_MESSAGES)
    bronze = _open_warehouse(spark, args).bronze
    quarantine = _table(spark, args, QUARANTINED_MESSAGES)
    return (
        ingest_messages(messages, args.run_id, bronze, quarantine)
        .groupBy("outcome")
        .count()
    )


def live_mart(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update daily sales from a file stream of order messages."""
    mart = LiveMart.open(spark, f"{args.root}/live_mart")
    messages = stream_path(spark, args.messages, ORDER_MESSAGES)
    mart.follow(messages, _build_stream_config(args)).awaitTermination()


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate check specifications against the requested runs' bronze data."""
    warehouse = _open_warehouse(spark, args)
    requests = _read_requests(spark, args)
    bronze = warehouse.bronze.read(RunSet.of(requests))
    specs = read_path(spark, args.specs, CHECK_SPECS)
    return record_checks(requests, bronze, specs, warehouse.quality_results).results


def heal(spark: SparkSession, args: Namespace) -> None:
    """Heal one run and print "success" or "skipped"."""
    results = _open_warehouse(spark, args).quality_results.read()
    print(_build_healer(spark, args).heal_run(args.run_id, results))


def sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Heal runs whose failed checks have no recorded action yet."""
    results = _open_warehouse(spark, args).quality_results.read()
    return _build_healer(spark, args).sweep(results, None if args.all else args.size)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Stream the Parquet ledgers to heal runs continuously or update a live table."""
    if args.database:
        raise SystemExit(
            "a database cannot be streamed; watch the copy that sync keeps instead"
        )
    warehouse = _open_warehouse(spark, args)
    config = _build_stream_config(args)
    events = warehouse.run_events.stream()
    results = warehouse.quality_results.stream()
    actions = warehouse.healing_actions.stream()
    open_table = partial(_table, spark, args)
    match args.subject:
        case "healing":
            stream = heal_continuously(results, _build_healer(spark, args), config)
        case "gauges":
            sources = (events, results, actions, warehouse.mart.read)
            stream = ledgers.track_gauges(
                *sources, open_table(ledgers.LIVE_GAUGES), config
            )
        case "runs":
            stream = ledgers.track_run_states(
                events, open_table(ledgers.RUN_STATES), config
            )
        case "checks":
            stream = ledgers.track_failure_rates(
                results, open_table(ledgers.CHECK_WINDOWS), config
            )
        case _:
            stream = DeadlineWatch.open(spark, args.root).follow(
                results, actions, config
            )
    stream.awaitTermination()


def sync(spark: SparkSession, args: Namespace) -> None:
    """Copy new rows from the database ledgers into the Parquet ledgers under the root."""
    if not args.database:
        raise SystemExit("sync needs --database")
    tables = _open_warehouse(spark, args).tables
    LedgerMirror(spark, args.root, [tables[spec.name] for spec in LEDGERS]).sync()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the Parquet ledgers and print the superseded directories."""
    for table in Warehouse.open(spark, args.root).tables.values():
        table.compact()
        for directory in table.superseded():
            print(directory)


def gauges(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the ten health gauges."""
    return _open_warehouse(spark, args).gauges(args.prefix)


def scrape(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the current gauge values to the sample store and expire old samples."""
    return scrape_gauges(
        _open_warehouse(spark, args), SampleStore(spark, args.samples), args.instance
    )


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a dashboard view from the stored metric samples."""
    return DASHBOARD_VIEWS[args.view](SampleStore(spark, args.samples).read())


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show all dashboard panels as of a given time."""
    store = SampleStore(spark, args.samples)
    return build_dashboard(
        store.read(), timedelta(hours=args.hours), args.end or store.newest_time()
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rows of the mart or a ledger, newest first."""
    spec = REPORTS[args.subject]
    return newest_first(_open_warehouse(spark, args).tables[spec.name].read(), spec)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the warehouse to a directory that the built-in queries can read."""
    warehouse = _open_warehouse(spark, args)
    extra_tables = {}
    if args.requests:
        extra_tables[RUN_REQUESTS.name] = _read_requests(spark, args)
        extra_tables[RAW_ORDERS.name] = warehouse.bronze.read(
            RunSet.of(_read_requests(spark, args))
        )
    if args.samples:
        extra_tables[METRIC_SAMPLES.name] = SampleStore(spark, args.samples).read()
    export_tables(warehouse, args.data_dir, **extra_tables)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a directory of input tables."""
    return get_all_queries()[args.name](spark, args.data_dir)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.database is None:
        return Warehouse.open(spark, args.root)
    config = tomllib.loads(args.database.read_text(encoding="utf-8"))
    database = Database(spark, config["url"], config.get("properties", {}))
    return Warehouse.open(spark, args.root, database, config.get("tables"))


def _table(spark: SparkSession, args: Namespace, spec: TableSpec) -> ParquetTable:
    return ParquetTable(spark, f"{args.root}/{spec.name}", spec)


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_path(spark, args.requests, RUN_REQUESTS)


def _read_rules(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_path(spark, args.rules, HEALING_RULES) if args.rules else None


def _build_healer(spark: SparkSession, args: Namespace) -> Healer:
    return Healer(
        _open_warehouse(spark, args).healing_actions, _read_rules(spark, args)
    )


def _build_stream_config(args: Namespace) -> StreamConfig:
    return StreamConfig(
        args.checkpoint, None if args.once else timedelta(seconds=args.every)
    )

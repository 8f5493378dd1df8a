"""Small random edge-case input tables that satisfy only the declared constraints.

All data is synthetic. Values are drawn from small pools, so ties, duplicates, boundary values
and hot keys are common.
"""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from lakewarden.schemas import INPUT_TABLES, ORDER
from tests.support import make_arrow_table, at

RUN_IDS = [
    *("", " ", "007", "7", "null", "Run", "run "),
    *("a/b", "a%2Fb", "x=1:2+3", "..", "{a,b}*", "__HIVE_DEFAULT_PARTITION__"),
    *("\u00e9", "e\u0301", "\U0001f600", "\uff5e", "line\nbreak", "long" * 100),
    *(f"scheduled__{number:02d}" for number in range(25)),
]
DAG_IDS = ["hot", "hot", "hot", "Hot", "", "dág"]
CHECK_NAMES = [
    "gold_has_rows",
    "bronze_min_records",
    "Gold_Has_Rows",
    "",
    "preço",
    "x",
    "x ",
]
ACTION_NAMES = [
    "gold_table_refresh_required",
    "source_volume_alert",
    "quality_gate",
    "manual_review_x",
    "manual_review_",
]
AMOUNTS = [
    *(None, 0.0, -0.0, -5.0, math.nan, math.inf, -math.inf),
    *(0.004, 0.005, 1.005, 2.675, 10.0, 10.0, 10.01, 10.01, 33.333333, 99.995, 1e9),
]
DATES = [
    None,
    date(1970, 1, 1),
    *(date(2026, 4, 24) + timedelta(days=n) for n in (0, 1, 7, 8, 9)),
]
ERRORS = [
    *(None, "", "Disk 12 FULL", "disk  a7f\tfull \r\nmore", "\nsecond line"),
    *("É x1é2 #", " \u0130 \u212a9\u00a0", "a" * 999),
]
SERIES = [
    ("pipeline_runs_total", "success"),
    ("pipeline_runs_total", None),
    ("healing_actions_total", ""),
    ("quality_failures_total", None),
    ("quality_failures_total", "odd"),
    ("last_records_in", None),
    ("last_records_out", None),
    ("mart_daily_sales_rows", None),
    ("subtotal", None),
]
# Offsets in seconds at, just below and just above the time thresholds used by the jobs.
OFFSETS = [
    0,
    0,
    15,
    22.5,
    37.500001,
    59.999999,
    60,
    60.000001,
    120,
    300,
    315,
    1800,
    1800.000001,
]

Tables = dict[str, list[dict]]


def build_tables(seed: int) -> Tables:
    """Generate all input tables as lists of rows, keyed by table name."""
    rng = Random(seed)
    return {
        "raw_orders": _with_duplicates(
            rng, [_make_order(rng, seq) for seq in _random_ids(rng, 900)]
        ),
        "run_requests": [
            {
                "run_id": run_id,
                "dag_id": rng.choice(DAG_IDS),
                "requested_at": _random_timestamp(rng),
            }
            for run_id in ["hot run", "no orders", *rng.sample(RUN_IDS, 38)]
        ],
        "order_messages": _with_duplicates(
            rng, [_make_message(rng, n) for n in _random_ids(rng, 300)]
        ),
        "run_events": _with_random_ids(rng, [_make_event(rng) for _ in range(450)]),
        "quality_results": _with_random_ids(
            rng, [_make_result(rng) for _ in range(350)]
        ),
        "healing_actions": _with_random_ids(
            rng, [_make_action(rng) for _ in range(90)]
        ),
        "metric_samples": _with_duplicates(rng, _make_samples(rng)),
        "daily_mart": [_make_mart_row(day) for day in (date(2026, 4, 1), *DATES[2:4])],
        "check_specs": [
            _make_check_spec(rng, f"check {number}") for number in range(60)
        ],
        "healing_rules": [
            {"check_name": "x", "action_name": "shared"},
            {"check_name": "preço", "action_name": "shared"},
            {"check_name": "gold_has_rows", "action_name": "manual_review_"},
        ],
        "task_errors": _with_random_ids(
            rng, [_make_task_error(rng) for _ in range(60)]
        ),
    }


def write(output_dir: Path, tables: Tables) -> Path:
    """Write every input table as Parquet; any missing from ``tables`` are written empty."""
    for spec in INPUT_TABLES:
        table = make_arrow_table(spec, tables.get(spec.name, []))
        pq.write_table(table, output_dir / f"{spec.name}.parquet")
    return output_dir


def _random_ids(rng: Random, count: int) -> list[int]:
    return rng.sample(range(-count, 4 * count), count)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _with_random_ids(rng: Random, rows: list[dict]) -> list[dict]:
    rows = _with_duplicates(rng, rows)
    return [
        {**row, "id": id_}
        for row, id_ in zip(rows, _random_ids(rng, len(rows)), strict=True)
    ]


def _random_run_id(rng: Random) -> str:
    return "hot run" if rng.random() < 1 / 3 else rng.choice(RUN_IDS)


def _random_timestamp(rng: Random) -> datetime:
    return at(
        3600 * rng.choice([0, 1, 2, 3, 7, 8, 22, 23, 24, 30]) + rng.choice(OFFSETS)
    )


def _make_task_error(rng: Random) -> dict:
    return {
        "run_id": _random_run_id(rng),
        "logged_at": _random_timestamp(rng),
        "message": rng.choice(ERRORS),
    }


def _make_order(rng: Random, seq: int) -> dict:
    run_id = _random_run_id(rng)
    shared_order_id = f"o{len(run_id) + rng.randrange(2)}-{rng.randrange(12)}"
    return {
        "seq": seq,
        "run_id": run_id,
        "order_id": rng.choice(
            [
                None,
                "",
                f"own {seq}",
                f" {shared_order_id.upper()}",
                *[shared_order_id] * 4,
            ]
        ),
        "customer_id": rng.choice([None, "", "c1", "c1", "c1", "C1", "\U0001f600"]),
        "sale_date": rng.choice(DATES),
        "amount": -1.0 if run_id == "Run" else rng.choice(AMOUNTS),
        "quantity": rng.choice([None, 1, 1, 1, -(2**31)]),
        "country": rng.choice([None, "BR", "BR", "BR"]),
    }


def _make_message(rng: Random, message_id: int) -> dict:
    order = {
        "order_id": rng.choice(["", " é\n", *map(str, range(40))]),
        "customer_id": "c1",
        "sale_date": rng.choice(
            ["2026-05-01", "2024-02-29", f"2026-03-{10 + message_id % 20}"]
        ),
        "amount": rng.choice([10, 10.01, 1.005, 0, -3.5, 1e-7, 1e9]),
        "quantity": rng.choice([1, 2.0, -(2**31), 2**31 - 1]),
        "country": "BR",
    }
    bad_values = [
        None,
        True,
        "5",
        5,
        1.5,
        2**31,
        [],
        {},
        "2026-02-30",
        "2026-5-1",
        "2026-05-01\n",
    ]
    field = rng.choice(ORDER.columns)
    valid_json = json.dumps(order)
    malformed_payloads = [
        *(None, "", "null", "{}", f"[{valid_json}]", valid_json[:-1]),
        *(
            valid_json + "x",
            valid_json + valid_json,
            f"{valid_json},{valid_json}",
            valid_json + "]",
        ),
        *(
            valid_json[:-1] + ', "amount": 1}',
            valid_json.replace('"', "'"),
            valid_json.replace(field, field.upper()),
        ),
    ]
    payloads = [
        valid_json,
        json.dumps({"extra": {"amount": "none"}, **order}, indent=1, ensure_ascii=False)
        + "\n",
        json.dumps({**order, field: rng.choice(bad_values)}),
        rng.choice(malformed_payloads),
    ]
    return {
        "message_id": message_id,
        "sent_at": _random_timestamp(rng),
        "payload": rng.choice(payloads),
    }


def _make_event(rng: Random) -> dict:
    started_at = _random_timestamp(rng)
    return {
        "run_id": _random_run_id(rng),
        "dag_id": rng.choice(DAG_IDS),
        "task_id": rng.choice([None, "task"]),
        "status": rng.choice(
            ["running", "success"] * 4 + ["failed", "failed", "SUCCESS"]
        ),
        "started_at": started_at,
        "finished_at": rng.choice(
            [None, started_at, started_at, _random_timestamp(rng)]
        ),
        "records_in": rng.choice([None, 0, 49, 50, 100, 100, 100, 101, 200, 201]),
        "records_out": rng.choice([None, 0, 7]),
        "error_message": rng.choice(ERRORS),
    }


def _make_result(rng: Random) -> dict:
    run_id = rng.choice([_random_run_id(rng)] * 9 + ["unknown"])
    failure_statuses = (
        ["fail", "fail"]
        if len(run_id) != 2 and not run_id.endswith(("0", "1", "2"))
        else []
    )
    return {
        "run_id": run_id,
        "check_name": rng.choice(CHECK_NAMES),
        "status": rng.choice(["pass", "pass", "fail ", *failure_statuses]),
        "observed_value": rng.choice([None, math.nan, math.inf, 0.1]),
        "threshold_value": rng.choice([None, 1.0]),
        "details": rng.choice([None, "", *["short"] * 20, "long " * 8000]),
        "created_at": _random_timestamp(rng),
    }


def _make_action(rng: Random) -> dict:
    return {
        "run_id": rng.choice([_random_run_id(rng)] * 9 + ["stranger"]),
        "action_name": rng.choice(ACTION_NAMES),
        "status": rng.choice(
            ["success", "success", "skipped", "failed", "failed", "Success"]
        ),
        "details": rng.choice([None, "by hand"]),
        "created_at": _random_timestamp(rng),
    }


def _make_samples(rng: Random) -> list[dict]:
    values = [
        None,
        math.nan,
        math.inf,
        -1.0,
        0.0,
        0.0,
        0.0,
        0.5,
        1.0,
        1.0,
        100.0,
        101.0,
    ]
    ages = {
        3600 * hours + offset
        for hours in (0, 1, 5.9, 6, 168, 200)
        for offset in OFFSETS
    }
    return [
        {
            "ts": at(7200 - age),
            "instance": instance,
            "metric": metric,
            "status": status,
            "value": None if instance == "dead" else rng.choice(values),
        }
        for instance, sample_rate in (
            ("hot", 0.9),
            ("", 0.3),
            ("Hot", 0.05),
            ("dead", 0.05),
        )
        for age in sorted(ages)
        for metric, status in SERIES
        if rng.random() < sample_rate
    ]


def _make_mart_row(sale_date: date) -> dict:
    aggregates = {
        "total_orders": 2,
        "total_amount": Decimal("3.00"),
        "avg_amount": Decimal("1.50"),
    }
    return {"sale_date": sale_date, **aggregates, "updated_at": at(0)}


def _make_check_spec(rng: Random, name: str) -> dict:
    measures = [
        "row_count",
        "null_share",
        "distinct_count",
        "min_value",
        "max_value",
        "median",
    ]
    return {
        "check_name": name,
        "measure": rng.choice(measures),
        "column_name": rng.choice([None, "Amount", "amount", "amount", *ORDER.columns]),
        "comparator": rng.choice([">=", ">", "<=", "<"] * 3 + ["="]),
        "threshold": rng.choice([0.0, 0.25, 1.0, 10.0, math.nan, math.inf]),
    }

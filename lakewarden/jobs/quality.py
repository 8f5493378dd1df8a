"""Run user-defined data quality checks and record their results."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from lakewarden.functions.times import Clock, utc_now
from lakewarden.operators.checks import RESULT_ORDER, diagnose_specs, evaluate_specs
from lakewarden.sources.tables import Ledger

MAX_LOGGED_SPECS = 20

_log = logging.getLogger(__name__)


class CheckReport(NamedTuple):
    """Stored check results and skipped specifications, with the skip reason in ``problem``."""

    results: DataFrame
    unusable: DataFrame


def record_checks(
    runs: DataFrame,
    orders: DataFrame,
    specs: DataFrame,
    ledger: Ledger,
    clock: Clock = utc_now,
) -> CheckReport:
    """Evaluate every valid specification against every run and append the results to ``ledger``."""
    invalid_specs = diagnose_specs(specs).filter(isnotnull("problem"))
    for spec in invalid_specs.take(MAX_LOGGED_SPECS):
        _log.warning("Skipping the check %r: %s", spec.check_name, spec.problem)
    results = evaluate_specs(runs, orders, specs)
    return CheckReport(ledger.append(results, clock(), RESULT_ORDER), invalid_specs)

"""Threshold comparisons for pass/fail checks and colour bands."""

import operator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import isnan, lit, when

from lakewarden.schemas import FAIL, PASS

COMPARATORS = {">=": operator.ge, ">": operator.gt, "<=": operator.le, "<": operator.lt}


def check_status(observed: Column, comparator: Column, threshold: Column) -> Column:
    """Return ``pass`` if the comparison is true, else ``fail``. Null or NaN operands fail."""
    passed = when(isnan(observed) | isnan(threshold), False)
    for symbol, compare in COMPARATORS.items():
        passed = passed.when(comparator == symbol, compare(observed, threshold))
    return when(passed, PASS).otherwise(FAIL)


@dataclass(frozen=True)
class Bands:
    """Named value ranges defined by ascending thresholds.

    ``steps`` holds (inclusive lower bound, name) pairs. ``base`` applies below the first bound.
    """

    base: str
    steps: tuple[tuple[float, str], ...]

    def __post_init__(self) -> None:
        bounds = [bound for bound, _ in self.steps]
        if bounds != sorted(set(bounds)):
            raise ValueError(f"band thresholds must ascend, got {bounds}")

    @property
    def names(self) -> list[str]:
        return list(dict.fromkeys([self.base, *(name for _, name in self.steps)]))

    def of(self, value: Column) -> Column:
        """Return the name of the band that contains ``value``."""
        band = lit(self.base)
        for bound, name in self.steps:
            band = when(value >= bound, name).otherwise(band)
        return band

"""Numeric validation and exact decimal arithmetic for monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    least,
    lit,
    pmod,
    raise_error,
    when,
)

from lakewarden.schemas import MONEY

_MONEY_OVERFLOW_LIMIT = 1e16


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null input.

    Spark sorts NaN above infinity, so two comparisons suffice, and they push down to the scan.
    """
    return (value > -math.inf) & (value < math.inf)


def is_valid_amount(amount: Column) -> Column:
    """Return whether the amount is finite and positive, or null for null input."""
    return (amount > 0) & (amount < math.inf)


def to_money(value: Column) -> Column:
    """Cast to ``MONEY``, rounding half up to cents. Overflow raises regardless of ANSI mode."""
    overflow_error = raise_error(
        format_string("money overflow: %s", value.cast("string"))
    )
    return coalesce(value.try_cast(MONEY), when(value.isNotNull(), overflow_error))


def round_to_cents(amount: Column) -> Column:
    """Round a positive amount half up to cents, using a decimal type wider than ``MONEY``.

    Decimals make sums independent of row order. This never raises: an amount that overflows
    ``MONEY`` also makes its sum overflow, so ``to_money`` raises if that sum is ever used.
    """
    return least(amount, lit(_MONEY_OVERFLOW_LIMIT)).cast("decimal(19, 2)")


def overflows_money(total: Column) -> Column:
    """Return true if ``to_money`` would raise an overflow error for ``total``."""
    return total.isNotNull() & total.try_cast(MONEY).isNull()


def money_average(total: Column, count: Column) -> Column:
    """Divide a monetary total by a count, rounding half up to cents."""
    return to_money(total / count)


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))

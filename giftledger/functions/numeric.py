"""Exact money arithmetic and rounding.

Line amounts are whole cents, so sums are carried as BIGINT cents and converted to a
double once, at the end.  That keeps every sum independent of partitioning and task
order.  Prices, which can be quoted below a cent, are summed as exact decimals.
All rounding is half away from zero unless a name says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_PER_UNIT = 100
_EXACT = "decimal(38,0)"


def round_half_away(x: Column, decimals: int) -> Column:
    """Round a double half away from zero, through the scaled form ``round(x * 10^d) / 10^d``."""
    scale = 10**decimals
    return F.round(x * F.lit(float(scale))) / F.lit(float(scale))


def cents_of(amount: Column) -> Column:
    """An amount already rounded to cents, as BIGINT cents."""
    return F.round(amount * F.lit(100.0)).cast("long")


def exact_price(price: Column) -> Column:
    """A price as the decimal number it is written as, for exact sums."""
    return price.cast("decimal(38,18)")


def mean_cents(total: Column, n: Column) -> Column:
    """The mean of ``n`` exact prices that add up to ``total``, rounded half away from zero, as BIGINT cents."""
    twice = F.abs(total).cast("decimal(32,18)") * F.lit(2 * CENTS_PER_UNIT) + n.cast("decimal(14,0)")
    mean = floor_div(twice, n * 2)
    return F.when(total < 0, -mean).otherwise(mean)


def amount_from_cents(cents: Column) -> Column:
    """BIGINT cents back to a DOUBLE amount."""
    return cents.cast("double") / F.lit(100.0)


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for integers with a >= 0 and b > 0.

    Subtracting the remainder first makes the decimal division exact, so no double
    rounding can creep in even beyond 2^53.
    """
    rem = a % b
    return ((a - rem).cast(_EXACT) / b.cast(_EXACT)).cast("long")


def div_half_away(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to a whole number, exactly; NULL when den is 0."""
    mag = floor_div(F.abs(num) * 2 + den, den * 2)
    return F.when(den != 0, F.when(num < 0, -mag).otherwise(mag))


def whole_half_even(x: Column) -> Column:
    """A double rounded half to even, as INT (2.5 gives 2, 3.5 gives 4)."""
    return F.bround(x, 0).cast("int")


def percent_string(num: Column, den: Column) -> Column:
    """num × 100 / den with exactly one decimal and a percent sign, e.g. '66.7%'."""
    tenths = div_half_away(num * 1000, den)
    return F.concat(
        F.when(tenths < 0, F.lit("-")).otherwise(F.lit("")),
        floor_div(F.abs(tenths), F.lit(10)).cast("string"),
        F.lit("."),
        (F.abs(tenths) % 10).cast("string"),
        F.lit("%"),
    )

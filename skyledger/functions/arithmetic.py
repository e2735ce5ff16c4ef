"""Exact sums, rounding and division."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(name: str) -> Column:
    """Aggregate a measure into a decimal sum, or null if it has no non-null values.

    Published averages are rounded, and ties must round deterministically, which a floating-point sum
    cannot guarantee. Decimal accumulation is slow, so the integer part, the first seven decimal places
    and the next eight are summed as three separate integers. Each value is first rounded to 15 decimal
    places, and the sum is exact at that scale.
    """
    integer_part = f"cast({name} AS bigint)"
    fraction = f"cast({name} AS decimal(25, 15)) - {integer_part}"
    scaled_fraction = f"CASE WHEN {name} = rint({name}) THEN 0 ELSE cast(({fraction}) * {10**15} AS bigint) END"
    total = f"sum({integer_part}) + sum({scaled_fraction} div {10**8}) * 1e-7BD + sum({scaled_fraction} % {10**8}) * 1e-15BD"
    return F.expr(f"cast({total} AS decimal(36, 15))")


def rounded_ratio(total: Column, count: Column) -> Column:
    """Divide an `exact_sum` by a count and round to two decimal places, with ties away from zero."""
    return F.round(F.try_divide(total, count), 2).cast("double")


def rounded_percent(total: Column, count: Column) -> Column:
    """Return `total / count` as a percentage, rounded like `rounded_ratio`."""
    return (F.round(F.try_divide(total, count), 4) * 100).cast("double")


def rounded_mean(name: str) -> Column:
    """Aggregate a measure into its exact mean, rounded to two decimal places."""
    return rounded_ratio(exact_sum(name), F.count(name))


def rounded_rate_pct(flag: str) -> Column:
    """Aggregate a flag into a percentage rounded to two decimal places. The denominator includes null flags."""
    return rounded_percent(exact_sum(flag), F.count("*"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return an unrounded percentage, or null if `denominator` is zero. Equal fractions give identical results."""
    return F.try_divide(numerator * 100.0, denominator)


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity, using only integer arithmetic."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))

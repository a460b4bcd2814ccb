"""Sums and means of two-decimal amounts that do not depend on row order.

Summing doubles accumulates floating-point error, and Spark's decimal division rounds before the caller does,
causing double rounding. Integer cents avoid both problems. Rounding is always half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    format_string,
    lit,
    rint,
    signum,
    when,
)

MONEY_TYPE = "decimal(22,2)"


def round_to_cents(value: Column) -> Column:
    """Round a double to two decimals. Avoids Spark's ``round``, whose string conversion costs more than the sum."""
    scaled = value * 100
    nearest_even = rint(scaled)
    is_tie = F.abs(scaled - nearest_even) == 0.5
    # Adding zero normalizes -0.0 to 0.0.
    return when(is_tie, scaled + signum(scaled) / 2).otherwise(nearest_even) / 100 + 0


def cents(value: Column) -> Column:
    """Convert a two-decimal amount to integer cents, or null on overflow, where a double has no cent precision."""
    return rint(value * 100).try_cast("bigint").cast("decimal(20,0)")


def from_cents(total: Column) -> Column:
    return total.cast("double") / 100


def rounded_quotient(dividend_cents: Column, count: Column) -> Column:
    """Divide integer cents by a positive count and return the amount as a double rounded to two decimals."""
    rounding_offset = when(dividend_cents < 0, -count).otherwise(count)
    return from_cents(
        call_function("div", dividend_cents * 2 + rounding_offset, count * 2)
    )


def exact_total(value: Column) -> Column:
    """Aggregate function: return the sum of two-decimal amounts, or null if all are null."""
    value_cents = cents(value)
    return when(
        F.count(value_cents) == F.count(value), from_cents(F.sum(value_cents))
    ).otherwise(F.sum(value))


def exact_mean(value: Column) -> Column:
    """Aggregate function: return the mean of two-decimal amounts rounded to cents, or null if all are null."""
    value_cents, count = cents(value), F.count(value)
    return when(
        F.count(value_cents) == count, rounded_quotient(F.sum(value_cents), count)
    ).otherwise(F.sum(value) / count)


def integer_mean(col_name: str) -> Column:
    """Aggregate function: return the mean of non-negative integers rounded to two decimals, or null if all are null."""
    return expr(
        f"((200 * sum({col_name}) + count({col_name})) div (2 * count({col_name}))) / 100"
    )


def money_total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of decimal amounts, treating nulls and empty input as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)


def money_text(value: Column) -> Column:
    """Format a double or decimal as a string with two decimal places and no scientific notation."""
    overflow_fallback = when(
        value.isNotNull(), format_string("%.2f", value.cast("double"))
    )
    return coalesce(value.try_cast("decimal(38,2)").cast("string"), overflow_fallback)

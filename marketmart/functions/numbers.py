"""Exact sums, ratios and means. Monetary values are never converted to floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    nullif,
    raise_error,
    when,
)

MONEY_TOTAL = "decimal(22,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def money_total(amount: Column | str) -> Column:
    """Return the sum of the non-null amounts, or 0 if there are none."""
    return money_or_zero(F.sum(amount))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def ratio(dividend: Column, divisor: Column, scale: int) -> Column:
    """Return the quotient rounded once, half away from zero, or null if the divisor is 0.

    Spark's decimal division and ``avg`` round implicitly, and double rounding can change the last
    digit. Truncating the exact quotient to one extra decimal place before rounding avoids this.
    """
    shift = scale + 1
    scaled = dividend.cast("decimal(28,2)") * 10**shift
    divisor = nullif(divisor, lit(0))
    # Subtract the remainder so the division is exact. Spark's ``div`` would overflow at 64 bits.
    quotient = ((scaled - scaled % divisor) / divisor).cast("decimal(30,0)")
    return F.round(quotient * lit(Decimal(1).scaleb(-shift)), scale).cast(
        f"decimal(22,{scale})"
    )


def mean(value: Column | str, scale: int) -> Column:
    """Return the correctly rounded mean of the non-null values, or null if there are none."""
    return ratio(F.sum(value), count(value), scale)


def true_rate(flag: Column | str, scale: int = 4) -> Column:
    """Return the fraction of non-null flags that are true, or null if no flag is non-null."""
    return ratio(count_if(flag), count(flag), scale)


def checked_cast(name: str, dtype: str) -> Column:
    """Cast the column and fail the job on overflow, regardless of ANSI mode."""
    value = col(name)
    error = raise_error(
        concat(lit(f"{name} does not fit {dtype}: "), value.cast("string"))
    )
    return coalesce(value.try_cast(dtype), when(value.isNotNull(), error)).alias(name)

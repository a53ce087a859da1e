"""Amount parsing and percentage calculation with exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in cast would also accept "NaN", "inf" and "12d".
NUMBER_PATTERN = r"\A *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *\z"
MONEY_TYPE = "decimal(18,4)"
PERCENT_TYPE = "decimal(5,2)"


def parse_number(text: Column) -> Column:
    """Parse a finite number in plain or scientific notation as a double; null otherwise."""
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_money(text: Column) -> Column:
    """Parse text as a decimal rounded half up to four places; null if invalid or out of range."""
    # The decimal cast fails on exponents such as 1e-999999999, so near-zero amounts become "0".
    is_near_zero = F.abs(text.try_cast("double")) < 1e-5
    return F.when(
        text.rlike(NUMBER_PATTERN),
        F.when(is_near_zero, "0").otherwise(text).try_cast(MONEY_TYPE),
    )


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two places.

    Both must be integer counts, and the result is null if ``total`` is 0. Integer arithmetic avoids
    floating-point error that could round 94.995 to below a threshold of 95.
    """
    basis_points = F.call_function(
        "div", count * 20000 + total, F.when(total > 0, total * 2)
    )
    return (basis_points.cast("decimal(5,0)") / 100).cast(PERCENT_TYPE)

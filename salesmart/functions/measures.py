"""Column expressions for numeric measures: profit, ratios, percentages and binning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def profit(
    sales: Column | str = "sales_amount", cost: Column | str = "total_product_cost"
) -> Column:
    """Return sales minus cost; null if either is null."""
    return _to_column(sales) - _to_column(cost)


def ratio(part: Column | str, total: Column | str) -> Column:
    """Return `part / total` as an unrounded double; null if either is null or `total` is 0."""
    return F.try_divide(
        _to_column(part).cast("double"), _to_column(total).cast("double")
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as an unrounded percentage of `total`, with the null handling of `ratio`."""
    return 100 * ratio(part, total)


def rounded_percent(part: Column | str, total: Column | str, scale: int = 2) -> Column:
    """Return `part` as a percentage of `total`, rounded half up to `scale` decimal places.

    Expects exact numeric types. Returns null if either input is null or `total` is 0.

    Dividing high-precision decimals keeps only six decimal places, and rounding that quotient again
    can change the last digit. Integer division avoids this double rounding.
    """
    part, total = _to_column(part), _to_column(total)
    scale_factor = 100 * 10**scale
    scaled_abs = F.call_function(
        "div", 2 * scale_factor * F.abs(part) + F.abs(total), 2 * F.abs(total)
    )
    scaled_percent = F.when((part < 0) == (total < 0), scaled_abs).otherwise(
        -scaled_abs
    )
    return F.when(total != 0, scaled_percent / 10**scale)


def bin_number(amount: Column | str, width: int | Decimal) -> Column:
    """Return the bin index of `amount`, where bin 0 covers `[0, width)`."""
    if width <= 0:
        raise ValueError(f"the bin width must be positive, not {width}")
    return F.floor(_to_column(amount) / F.lit(width)).cast("bigint")

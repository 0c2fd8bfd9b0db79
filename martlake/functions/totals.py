"""Sums of money that do not depend on the order of the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts from here on would not fit in the decimal sum, and are added as doubles.
_LARGE = 1e18


def money_total(amount: Column) -> Column:
    """The sum of an amount's non-NULL values as a double, 0 if there are none.

    Doubles added up in another order may differ in their last digits, so
    equal amounts would not compare equal. They are summed as decimals with
    ten digits after the point instead, which gives one result in any order.
    """
    small = F.abs(amount) < _LARGE
    exact = F.sum(F.when(small, amount).cast("decimal(28,10)")).cast("double")
    large = F.sum(F.when(~small, amount))
    return F.coalesce(exact, F.lit(0.0)) + F.coalesce(large, F.lit(0.0))

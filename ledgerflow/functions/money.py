"""Money arithmetic.

Amounts are doubles in the tables, but sums are taken in fixed-point decimal so
the result is exact and does not depend on how rows fall into partitions.
Amounts in different currencies are never added together; callers group by
currency first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point type for summing cent amounts.
CENTS = "decimal(38,2)"
# Wider scale for amounts that still carry sub-cent digits (crypto).
FINE = "decimal(38,10)"


def round_cents(amount: Column) -> Column:
    """Round a double to 2 places, halves away from zero on its decimal text."""
    return F.round(amount, 2)


def exact_sum(amount: Column, scale_type: str = CENTS) -> Column:
    """Sum amounts as decimals and return a double; NULL when all are NULL."""
    return F.sum(amount.cast(scale_type)).cast("double")

"""Rounding rules of the published numbers.

Shares are rounded half to even on the exact double value, which is what
``format_number`` does (it formats the binary value with HALF_EVEN); Spark's
``round`` rounds half up on the decimal text and ``bround`` on a decimal
conversion, and both disagree on values such as 1/16 (6.25 -> 6.2).  Page
metrics (coverage and leader ratio) round half up instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_1(x: Column) -> Column:
    """Round a double in [0, 1000) to one decimal, half to even on its binary value."""
    return F.format_number(x, 1).cast("double")


def share_pct(n: Column, total: Column) -> Column:
    """(n / total) * 100 to one decimal, half to even; 0.0 when total is 0 or NULL."""
    return F.when(total > 0, round_half_even_1((n / total) * 100)).otherwise(F.lit(0.0))


def round_half_up_1(x: Column) -> Column:
    """Round a double to one decimal, halves away from minus infinity."""
    return F.floor(x * 10 + 0.5) / 10

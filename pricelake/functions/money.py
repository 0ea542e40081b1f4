"""Price means and standard deviations that are deterministic regardless of partitioning.

All statistics derive from decimal sums, which are exact and support map-side aggregation. Spark's
built-in `avg` rounds a decimal to six places before the caller rounds again, and `stddev_samp`
accumulates in doubles; either can change the last published digit.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(total: Column, count: Column) -> Column:
    """Return `total / count` with 16 decimal places, or null if `count` is zero."""
    return F.try_divide(total.cast("decimal(24,2)"), count)


def rounded_mean(amount: Column | str, scale: int = 2) -> Column:
    """Aggregate the non-null amounts to their mean, rounding only once (HALF_UP)."""
    return F.round(safe_divide(F.sum(amount), F.count(amount)), scale)


def sample_stddev(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from a count, a sum and a sum of squares.

    To avoid catastrophic cancellation, the sum of squares is centred on the mean (rounded to cents)
    in exact decimal arithmetic before casting to double. The result is a decimal with scale 12,
    which preserves exact rounding ties, or null for a single value.
    """
    mean = safe_divide(total, count).cast("decimal(11,2)")
    residual = total.cast("decimal(24,2)") - mean * count
    centred_squares = sum_squares - mean * (total + residual).cast("decimal(24,2)")
    sum_squared_deviations = centred_squares.cast("double") - F.try_divide(
        F.pow(residual, 2), count
    )
    return F.sqrt(F.try_divide(sum_squared_deviations, count - 1)).cast(
        "decimal(24,12)"
    )

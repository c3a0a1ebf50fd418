"""Fixed-point arithmetic that rounds half away from zero without floating-point error.

Means and ratios of prices often fall exactly on a rounding tie, where a double may round either
way. Values with four decimal places are therefore stored as integer *ticks* of 0.0001 and use
integer division, which is exact and much cheaper than decimal division. Division by zero always
returns null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.schemas import PRICE

TICK_PLACES = 4
TICKS_PER_UNIT = 10**TICK_PLACES
MILLION, BILLION = 10**6, 10**9

# Doubles represent every integer up to this limit exactly.
_EXACT_DOUBLE_LIMIT = float(2**53)
# Twice the relative error of a scaled ratio computed in doubles, which involves four roundings.
_ESTIMATE_ERROR = 8 / _EXACT_DOUBLE_LIMIT


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_ticks(value: Column | str) -> Column:
    """Convert a decimal or double to the nearest integer tick count."""
    return F.rint(_to_column(value).cast("double") * TICKS_PER_UNIT).cast("long")


def ticks_to_price(tick_count: Column) -> Column:
    """Convert a tick count to a decimal price."""
    return (tick_count * F.lit(Decimal(1).scaleb(-TICK_PLACES))).cast(PRICE)


def to_wide_decimal(value: Column | str) -> Column:
    """Cast a 64-bit integer to decimal so that its sums and products cannot overflow."""
    return _to_column(value).cast("decimal(19,0)")


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards zero."""
    safe_divisor = (
        F.lit(divisor) if isinstance(divisor, int) else F.when(divisor != 0, divisor)
    )
    return F.call_function("div", dividend, safe_divisor)


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding towards negative infinity."""
    truncated = truncating_div(dividend, divisor)
    was_rounded_up = (truncated * divisor != dividend) & (
        (dividend < 0) != (divisor < 0)
    )
    return truncated - was_rounded_up.cast("long")


def rounding_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding to the nearest integer."""
    doubled_quotient = truncating_div(dividend * 2, divisor)
    return doubled_quotient - truncating_div(doubled_quotient, 2)


def _power_of_ten(exponent: Column | int) -> Column | int:
    return 10 ** exponent if isinstance(exponent, int) else (10**exponent).cast("long")


def rounded_ratio(
    dividend: Column, divisor: Column | int, places: Column | int
) -> Column:
    """Return the ratio of two integers or decimals as a double, rounded to ``places`` (at most 6).

    Decimal division is slow, so it is only a fallback for when the floating-point estimate is too
    close to a rounding tie to be reliable.
    """
    scale = F.lit(_power_of_ten(places))
    estimate = F.try_divide(dividend.cast("double"), F.lit(divisor).cast("double"))
    scaled_estimate = estimate * scale
    is_unambiguous = (
        F.abs(scaled_estimate - F.rint(scaled_estimate))
        < 0.5 - F.abs(scaled_estimate) * _ESTIMATE_ERROR
    )
    is_in_exact_range = F.abs(scaled_estimate) < _EXACT_DOUBLE_LIMIT
    scaled_dividend = F.when(is_in_exact_range, dividend * scale.cast("decimal(7,0)"))
    rounded_estimate = F.when(is_unambiguous, F.rint(scaled_estimate).cast("long"))
    return F.coalesce(
        rounded_estimate.otherwise(rounding_div(scaled_dividend, divisor)) / scale,
        estimate,
    )


def with_ratio_sort_key(
    df: DataFrame,
    output_col: str,
    dividend_col: str,
    divisor_col: str,
    divisor_digits: int,
) -> DataFrame:
    """Add an exact sort key for ratios of integer-valued decimals; only equal ratios share a key.

    The key is a struct of the integer part and signed chunks of fractional digits, computed by long
    division with exact remainders. Two distinct ratios whose divisors have at most
    ``divisor_digits`` digits differ within twice that many decimal places.
    """
    divisor_type = f"decimal({divisor_digits},0)"
    chunk_digits = min(38 - divisor_digits, 18)
    chunk_cols = [
        f"places_{step}" for step in range(-(-2 * divisor_digits // chunk_digits))
    ]
    integer_part = F.col("whole")
    remainder = F.col("_rest")
    divisor = F.col("_divisor")
    df = (
        df.withColumn(
            "_divisor", F.nullif(F.col(divisor_col).cast(divisor_type), F.lit(0))
        )
        .withColumn("whole", (F.col(dividend_col) / divisor).cast("decimal(32,0)"))
        .withColumn("_rest", F.col(dividend_col) - integer_part * divisor)
    )
    for chunk_col in chunk_cols:
        df = (
            df.withColumn(
                "_rest", remainder.cast(divisor_type) * F.lit(Decimal(10**chunk_digits))
            )
            .withColumn(chunk_col, (remainder / divisor).cast("long"))
            .withColumn("_rest", remainder - F.col(chunk_col) * divisor)
        )
    sort_key = F.when(divisor.isNotNull(), F.struct(integer_part, *chunk_cols))
    return df.withColumn(output_col, sort_key).drop(
        "_divisor", "_rest", "whole", *chunk_cols
    )


def percent_change(new: Column | str, old: Column | str, places: int = 2) -> Column:
    """Return ``100 * (new / old - 1)`` for two prices, rounded to ``places`` (at most 4)."""
    scale, old_ticks = 10**places, to_ticks(old)
    return rounding_div((to_ticks(new) - old_ticks) * (100 * scale), old_ticks) / scale


def percent_share(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` for two counts, rounded to 2 decimal places."""
    return rounded_ratio(to_wide_decimal(part) * 100, total, 2)


def sum_ticks(value: Column | str) -> Column:
    """Aggregate function: return the exact sum, in ticks, of values with four decimal places."""
    return F.sum(to_wide_decimal(to_ticks(value)))


def mean_of_ticks(tick_total: Column, count: Column, places: int) -> Column:
    """Compute the rounded mean from a :func:`sum_ticks` total and a count."""
    return rounded_ratio(tick_total, count * TICKS_PER_UNIT, places)


def exact_mean(value: Column | str, places: int) -> Column:
    """Aggregate function: return the rounded mean of non-null values with four decimal places."""
    return mean_of_ticks(sum_ticks(value), F.count(value), places)


def sample_deviation(value: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation, or 0 (not null) for one value."""
    return F.when(F.count(value) == 1, 0.0).otherwise(F.stddev_samp(value))


def round_double(value: Column, places: Column | int) -> Column:
    """Round a statistic that has no exact form, avoiding ``round``'s per-row decimal allocation."""
    scale = _power_of_ten(places)
    shifted = F.abs(value) * scale + 0.5
    # Adding 0.0 normalizes negative zero.
    return F.signum(value) * (shifted - shifted % 1) / scale + 0.0

"""Strict number parsing and exactly rounded division."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from runsheet.functions.text import matches

INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
# User attributes with more than 18 integer digits are treated as identifiers, not measurements.
MEASUREMENT_PATTERN = r"-?[0-9]{1,18}(?:\.[0-9]+)?"

DECIMAL_SCALE = 15


def integer(text: Column, pattern: str = INTEGER_PATTERN) -> Column:
    """Parse a string as a bigint; null if it does not match `pattern` or overflows 64 bits."""
    return F.when(matches(text, pattern), text.try_cast("bigint"))


def to_decimal(text: Column, whole_digits: int = 38 - DECIMAL_SCALE) -> Column:
    """Cast a validated numeric string to decimal; null if it exceeds `whole_digits` integer digits.

    Excess fractional digits collapse into one non-zero sticky digit instead of being rounded, so
    later rounding or truncation gives the same result as it would at full precision.
    """
    excess_digits_pattern = (
        rf"(\.[0-9]{{{DECIMAL_SCALE - 1}}})(?=[0-9]{{2}})0*+[1-9][0-9]*+\z"
    )
    truncated = F.regexp_replace(text, excess_digits_pattern, r"$1\5")
    return truncated.try_cast(
        f"decimal({whole_digits + DECIMAL_SCALE},{DECIMAL_SCALE})"
    )


def plain_decimal(text: Column, whole_digits: int = 38 - DECIMAL_SCALE) -> Column:
    """Parse a plain decimal string; null if it has whitespace, an exponent or other characters."""
    return F.when(matches(text, DECIMAL_PATTERN), to_decimal(text, whole_digits))


def parse_measurement(text: Column, scale: int) -> Column:
    """Parse a user attribute as a decimal rounded half-even to `scale` places; null if invalid."""
    return F.when(
        matches(text, MEASUREMENT_PATTERN), F.bround(to_decimal(text, 18), scale)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_rounded(
    dividend: Column, divisor: Column | int, scale: int, *, half_up: bool = False
) -> Column:
    """Divide integers or decimals, rounding the exact quotient once to `scale` decimal places.

    Ties round to even, or away from zero with `half_up`. A zero divisor returns null. Most values
    use a floating-point fast path. Slower decimal arithmetic is the fallback for quotients so
    large, or so close to a tie, that floating-point error could affect the result.
    """
    unit = Decimal(1).scaleb(-scale)
    divisor = F.lit(divisor)
    scaled_quotient = F.try_divide(
        dividend.cast("double") * 10**scale, divisor.cast("double")
    )
    is_float_safe = (F.abs(scaled_quotient) < 1e12) & (
        F.abs(scaled_quotient - F.rint(scaled_quotient)) < 0.499
    )
    result_type = f"decimal(38,{scale})"
    rounded = F.rint(scaled_quotient).cast("bigint").cast("decimal(13,0)") * F.lit(unit)
    return F.when(is_float_safe, rounded.cast(result_type)).otherwise(
        _divide_exact(dividend, divisor, unit, half_up).cast(result_type)
    )


def _divide_exact(
    dividend: Column, divisor: Column, unit: Decimal, half_up: bool
) -> Column:
    """Divide without the double rounding of Spark's `/`, which may keep only six decimal places.

    Only the part of the dividend that yields an exact, even multiple of `unit` is divided. The
    remainder determines whether zero, one or two units are added.
    """
    remainder = F.try_mod(dividend, divisor * F.lit(2 * unit))
    abs_remainder = F.abs(remainder)
    first_midpoint = F.abs(divisor) * F.lit(unit / 2)
    second_midpoint = F.abs(divisor) * F.lit(3 * unit / 2)
    past_first_midpoint = (
        abs_remainder >= first_midpoint if half_up else abs_remainder > first_midpoint
    )
    extra_units = past_first_midpoint.cast("int") + (
        abs_remainder >= second_midpoint
    ).cast("int")
    signed_unit = F.when((dividend < 0) == (divisor < 0), F.lit(unit)).otherwise(
        F.lit(-unit)
    )
    return F.try_divide(dividend - remainder, divisor) + extra_units * signed_unit


def multiply_rounded(
    amount: Column, factor: Fraction, scale: int, per: Column | int = 1
) -> Column:
    """Return `amount * factor / per`, rounded once using half-even rounding."""
    divisor = F.lit(per).cast("decimal(19,0)") * F.lit(Decimal(factor.denominator))
    return divide_rounded(amount * F.lit(Decimal(factor.numerator)), divisor, scale)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))

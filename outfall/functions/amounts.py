"""Column expressions for cost and usage amounts.

Line item amounts remain raw strings until they are aggregated. An exact sum is a struct with two fields. ``fixed``
is a decimal, so totals are independent of row order and can be compared exactly with a threshold. ``rest`` is
a double that holds the remainder: amounts of 1e15 or more, and digits beyond the twelfth decimal place.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_AMOUNT_TYPE = "decimal(27,12)"
_HIGH_PRECISION_AMOUNT_TYPE = "decimal(36,21)"
# Enough precision to sum ten billion maximum-size amounts, with one digit of headroom so subtraction preserves scale.
_FIXED_SUM_TYPE = "decimal(37,12)"
EXACT_SUM_TYPE = f"struct<fixed: {_FIXED_SUM_TYPE}, rest: double>"

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_FIXED_POINT_PATTERN = r"\A-?\d{1,15}(?:\.\d{0,12})?\z"


def parse_amount(text: Column) -> Column:
    """Return the string if it is a decimal number (sign, exponent and surrounding spaces allowed), otherwise null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text)


def is_negative(amount: Column) -> Column:
    """Check whether a parsed amount is strictly negative, regardless of magnitude."""
    return amount.rlike(r"\A *-[0.]*[1-9]")


def decimal_literal(value: float) -> Column:
    """Create a decimal literal from the string form of ``value``, avoiding binary floating-point error."""
    return F.lit(Decimal(str(value)))


def _split_amount(amount: Column) -> tuple[Column, Column]:
    text = amount.cast("string")
    approx = amount.cast("double")
    is_exact = text.rlike(_FIXED_POINT_PATTERN)
    in_range = F.abs(approx).between(1e-21, 1e15)
    fixed = text.try_cast(_AMOUNT_TYPE)
    high_precision = text.try_cast(_HIGH_PRECISION_AMOUNT_TYPE)
    remainder = (high_precision - fixed).cast("double") + (
        approx - high_precision.cast("double")
    )
    return F.when(is_exact | in_range, fixed), F.when(is_exact, 0.0).otherwise(
        F.coalesce(F.when(in_range, remainder), approx)
    )


def _build_exact_struct(fixed: Column, rest: Column) -> Column:
    return F.when(
        rest.isNotNull(),
        F.struct(
            F.coalesce(fixed, F.lit(0)).cast(_FIXED_SUM_TYPE).alias("fixed"),
            rest.alias("rest"),
        ),
    )


def exact_sum_literal(value: float) -> Column:
    """Create an exact sum struct from a constant."""
    return _build_exact_struct(*_split_amount(F.lit(str(value))))


def exact_sum(column: str, window: WindowSpec | None = None) -> Column:
    """Compute the exact sum of parsed amounts or doubles over a group or window; null if all inputs are null."""
    sums = map(F.sum, _split_amount(F.col(column)))
    return _build_exact_struct(
        *(part.over(window) if window else part for part in sums)
    )


def merge_exact_sums(exact_sums: Column, window: WindowSpec | None = None) -> Column:
    """Merge partial exact sums over a group or window."""
    sums = F.sum(exact_sums["fixed"]), F.sum(exact_sums["rest"])
    return _build_exact_struct(
        *(part.over(window) if window else part for part in sums)
    )


def multiply_exact_sum(amount: Column, factor: int) -> Column:
    """Multiply an exact sum by an integer."""
    fixed = F.try_multiply(
        amount["fixed"].try_cast(_AMOUNT_TYPE), F.lit(Decimal(factor))
    ).try_cast(_FIXED_SUM_TYPE)
    return _build_exact_struct(
        fixed,
        F.when(fixed.isNull(), as_double(amount)).otherwise(amount["rest"])
        * float(factor),
    )


def difference(amount: Column, other: Column) -> Column:
    """Return ``amount - other`` for two exact sums, as a double that is zero only if they are equal."""
    return (amount["fixed"] - other["fixed"]).cast("double") + (
        amount["rest"] - other["rest"]
    )


def as_double(amount: Column) -> Column:
    """Convert an exact sum to a double, overflowing to infinity beyond 1.8e308."""
    return amount["fixed"].cast("double") + amount["rest"]


def total(column: str) -> Column:
    """Aggregate a column with :func:`exact_sum` and return the result as a double."""
    return as_double(exact_sum(column))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value.cast("double")) < float("inf")


def two_decimals(amount: Column) -> Column:
    """Format an amount to two decimal places (``1204.50``), rounding half away from zero; null if not finite."""
    formatted = amount.try_cast("decimal(38,2)").cast("string")
    return F.when(
        is_finite(amount),
        F.coalesce(formatted, F.format_string("%.2f", amount.cast("double"))),
    )

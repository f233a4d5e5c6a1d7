"""Numeric string parsing and exact arithmetic for monetary amounts and metrics."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, try_divide, when

from paywarden.schema import METRIC_TYPE, MONEY_TYPE, MONEY_TOTAL_TYPE

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_MANTISSA = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = rf"\A *+[+-]?{_MANTISSA}(?:[eE][+-]?[0-9]++)? *+\z"
_ORDINARY_NUMBER = (
    rf"\A *+[+-]?(?![0.]++[eE]){_MANTISSA}(?:[eE][+-]?0*[0-9][0-9]?)? *+\z"
)
_MINUS_THEN_NONZERO_DIGIT = r"\A *+-[0.]*+[1-9]"


def is_integer(text: Column) -> Column:
    """Return whether the text consists of ASCII digits with an optional sign and surrounding spaces."""
    return text.rlike(_INTEGER)


def is_number(text: Column) -> Column:
    """Return whether the text is a number of any magnitude, in decimal or scientific notation."""
    return text.rlike(_NUMBER)


def is_negative(text: Column) -> Column:
    """Return whether the text is a strictly negative number, regardless of magnitude."""
    return text.contains("-") & text.rlike(_MINUS_THEN_NONZERO_DIGIT) & is_number(text)


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer, returning null if the text is malformed or overflows."""
    return when(is_integer(text), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """Parse a double, returning null for non-numeric text. A plain cast would also accept "NaN" and "1d"."""
    return when(is_number(text), text.try_cast("double"))


def to_money(text: Column) -> Column:
    """Parse an amount, rounding to cents half away from zero. Return null if the text is malformed or overflows."""
    return _castable(text).try_cast(MONEY_TYPE)


def checked_to_money(text: Column) -> Column:
    """Parse validated numeric text like :func:`to_money`. Only values with an exponent need a further check."""
    return (
        when(text.contains("e") | text.contains("E"), _castable(text))
        .otherwise(text)
        .try_cast(MONEY_TYPE)
    )


def to_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer in any notation, such as "12.0" or "1e2". Return null if it has a fractional part."""
    value = _castable(text).try_cast("decimal(38,19)")
    is_whole = (value % 1 == 0) & (text.try_cast("double") % 1 == 0)
    return when(is_integer(text), text.try_cast("bigint")).when(
        is_whole, value.try_cast("bigint")
    )


def _castable(text: Column) -> Column:
    # The decimal cast raises on "1e-999999999" and treats "0e50" as an overflow, so cast such values via double.
    return when(text.rlike(_ORDINARY_NUMBER), text).otherwise(
        to_double(text).cast("string")
    )


def in_cents(money: Column) -> Column:
    """Convert an amount, or a difference of amounts, to bigint cents, which are exact and cheap to group and sort."""
    return (money * 100).cast("bigint")


def exact_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` to six decimal places, rounding half away from zero.

    Decimal division rounds, and double rounding can put the last digit off by one. Subtracting the
    remainder first makes the quotient exact at seven decimal places.
    """
    total = total.cast("decimal(28,2)")
    return ((total - total % (count * lit(Decimal("0.0000001")))) / count).cast(
        "decimal(22,6)"
    )


def sum_money(amount: Column, condition: Column) -> Column:
    """Sum the amounts of rows that match the condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, amount)), lit(0)).cast(MONEY_TOTAL_TYPE)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 where it is undefined, following the convention for precision, recall and F1."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def as_metric(value: Column | str) -> Column:
    """Cast a rate or probability to its storage type, rounding half to even at four decimal places."""
    return bround(value, 4).cast(METRIC_TYPE)

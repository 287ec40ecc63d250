"""Column expressions for parsing numbers from free text, rounding and formatting."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_number,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    rint,
    translate,
    try_divide,
    when,
)

from mealmill.functions.text import strip

_DECIMAL_PATTERN = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


@cache
def digit_table() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(128, sys.maxunicode + 1))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def _extract(text: Column, pattern: str, ignored: str = "") -> Column:
    """Return the first match of ``pattern`` after normalizing digits to ASCII and removing ``ignored`` characters."""
    unicode_digits, ascii_digits = digit_table()
    return regexp_extract(
        translate(text, unicode_digits + ignored, ascii_digits), pattern, 0
    )


def extract_first_decimal(text: Column) -> Column:
    """Extract the first unsigned number, ignoring commas ('1,250.5 kcal' -> 1250.5). Return null if there is none."""
    return _extract(text, r"\d+(?:\.\d+)?", ignored=",").try_cast("double")


def extract_first_integer(text: Column, data_type: str = "bigint") -> Column:
    """Extract the first digit sequence, ignoring commas ('12.5g' -> 12). Return null on no match or overflow."""
    return _extract(text, r"\d+", ignored=",").try_cast(data_type)


def parse_decimal(text: Column) -> Column:
    """Parse the entire trimmed string as a finite number, or return null. Unlike a cast, reject '7d' and '0x1p3'."""
    number = _extract(strip(text), rf"\A[+-]?{_DECIMAL_PATTERN}\z").try_cast("double")
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_float(text: Column) -> Column:
    """Parse like :func:`parse_decimal`, but also accept infinities and NaN."""
    return _extract(
        strip(text),
        rf"(?i)\A[+-]?(?:{_DECIMAL_PATTERN}|inf|infinity)\z|(?<=\A[+-]?)nan\z",
    ).try_cast("double")


def truncate(number: Column) -> Column:
    """Truncate toward zero, returning null on 64-bit overflow."""
    return when(number < 2.0**63, number.try_cast("bigint"))


def exact_sum(column: str) -> Column:
    """Sum values rounded to nine decimal places. Unlike a plain sum of doubles, the result is order-independent.

    Integer and fractional parts are summed separately. The integer sum is exact up to 2 ** 53.
    """
    integer_part = rint(column)
    scaled_fraction = rint((col(column) - integer_part) * 1e9).try_cast("bigint")
    return (
        F.sum(integer_part)
        + F.sum(coalesce(scaled_fraction, lit(0)).cast("decimal(19, 0)")).cast("double")
        / 1e9
    )


def exact_mean(column: str) -> Column:
    """Compute an order-independent mean using :func:`exact_sum`."""
    return try_divide(exact_sum(column), count(column))


def round_total(total: Column) -> Column:
    """Round a sum or mean to one decimal place, ties away from zero, tolerating floating-point error near a tie."""
    return F.round(F.round(total, 10), 1)


def round_binary(number: Column) -> Column:
    """Round the exact binary value to one decimal place, exact ties to even (0.25 -> 0.2, 0.35 -> 0.3).

    ``round`` and ``bround`` both use the shortest decimal representation; only ``format_number`` uses the exact value.
    """
    return coalesce(
        translate(format_number(number, 1), ",", "").try_cast("double"), number
    )


def format_plain_decimal(number: Column) -> Column:
    """Format as the shortest decimal string with at least one fractional digit and no exponent: '12.0', '0.0001'."""
    return regexp_replace(format_string("%.340f", number), r"(\.\d+?)0*+\z", "$1")


def decimal_text(number: Column) -> Column:
    """Format like :func:`format_plain_decimal`, using a much faster cast when it produces no exponent."""
    text = number.cast("string")
    return when(text.contains("E"), format_plain_decimal(number)).otherwise(text)


def integer_text(number: Column) -> Column:
    """Truncate toward zero and format as a string."""
    return when(F.abs(number) >= 2.0**63, format_string("%.0f", number)).otherwise(
        number.try_cast("bigint").cast("string")
    )

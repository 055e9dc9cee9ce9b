"""Strict parsing of the explorer's numeric text fields.

The explorer sends every number as a string. A value that does not parse
becomes null, so one bad row can be quarantined instead of failing a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with an optional sign and nothing else.
DECIMAL_INTEGER = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A hexadecimal quantity as a proxy lookup returns it: 0x followed by hex digits.
HEX_QUANTITY = r"^0[xX][0-9a-fA-F]+$"


def to_long(text: Column) -> Column:
    """A decimal integer that fits in 64 bits, else null."""
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """A decimal number (sign, fraction and exponent allowed), else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def to_decimal(text: Column, precision: int = 38, scale: int = 18) -> Column:
    """A decimal number as an exact decimal, null when it does not fit."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast(f"decimal({precision},{scale})"))


def hex_to_long(text: Column) -> Column:
    """A ``0x`` hexadecimal quantity (either case) as a long, else null."""
    digits = F.substring(text, 3, 1 << 20)
    return F.when(
        text.rlike(HEX_QUANTITY) & (F.length(F.ltrim(digits, F.lit("0"))) <= 16),
        F.conv(digits, 16, 10).try_cast("bigint"),
    )


def power_of_ten(exponent: Column) -> Column:
    """10^exponent as a correctly rounded double (exact up to 10^22)."""
    return F.concat(F.lit("1e"), exponent.cast("string")).cast("double")

"""256-bit calldata words as numbers, with native Spark expressions only.

A calldata word is 64 hex digits. ``conv`` handles at most 64 bits and
``DECIMAL(38)`` at most 38 digits, while token amounts at 18 decimals are
mostly above 64 bits and an unlimited approval has 78 digits. Two paths:

* ``word_to_double`` parses the word as a Java hex float (``0x<word>p0``),
  which rounds correctly to the nearest double.
* ``uint256_text`` writes the exact decimal digits. Words below 2^120, which
  covers nearly all amounts, are two 60-bit halves joined as a decimal. Larger ones
  are split into eight 32-bit limbs, and the sum of ``limb_j * 2^(32 j)`` is
  re-expressed in base 10^8: each base-10^8 digit is a fixed linear combination of
  the limbs (coefficients are the base-10^8 digits of ``2^(32 j)``), and one carry
  pass normalises them. Every intermediate stays below 2^63.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_HEX_DIGITS = 64
HEX_WORD = r"^[0-9a-fA-F]{64}$"
ZERO_WORD = "0" * WORD_HEX_DIGITS

HALF_BITS = 60
HALF_HEX_DIGITS = HALF_BITS // 4
LIMB_BITS = 32
LIMB_HEX_DIGITS = LIMB_BITS // 4
LIMBS = WORD_HEX_DIGITS // LIMB_HEX_DIGITS
OUT_BASE = 10**8
OUT_DIGITS = 8
OUT_LIMBS = 10  # 80 digits >= 78, the length of 2^256 - 1


def _limb_weights() -> list[list[int]]:
    """For each base-10^8 digit, least significant first, its value in 2^(32 j) for each limb j."""
    return [[(1 << LIMB_BITS * j) // OUT_BASE**k % OUT_BASE for j in range(LIMBS)] for k in range(OUT_LIMBS)]


def is_hex_word(word: Column) -> Column:
    return word.rlike(HEX_WORD)


def word_to_double(word: Column) -> Column:
    """A full hex word as the nearest double, null when it is not 64 hex digits."""
    return F.when(is_hex_word(word), F.concat(F.lit("0x"), word, F.lit("p0")).try_cast("double"))


def is_zero_word(word: Column) -> Column:
    return F.ltrim(word, F.lit("0")) == F.lit("")


def _digits(word: Column, start: Column | int, length: int) -> Column:
    """``length`` hex digits of ``word`` from ``start`` (1-based) as an unsigned number's decimal text."""
    return F.conv(F.substring(word, start, length), 16, 10)


def _large_text(word: Column) -> Column:
    """Decimal digits of any word, with leading zeros."""
    limbs = F.transform(F.sequence(F.lit(LIMBS - 1), F.lit(0)), lambda j: _digits(
        word, j * LIMB_HEX_DIGITS + 1, LIMB_HEX_DIGITS).cast("long"))
    weights = F.lit(_limb_weights()).cast("array<array<bigint>>")
    zero = F.lit(0).cast("long")
    # An array of one element names the limbs, so that they are read once and not for each digit.
    sums = F.transform(F.array(limbs), lambda x: F.transform(weights, lambda weight: F.aggregate(
        F.zip_with(weight, x, lambda a, b: a * b), zero, lambda a, b: a + b)))[0]
    start = F.struct(zero.alias("carry"), F.lit("").alias("text"))
    return F.aggregate(sums, start, lambda done, value: F.struct(
        F.call_function("div", value + done["carry"], F.lit(OUT_BASE)).alias("carry"),
        F.concat(F.lpad(F.pmod(value + done["carry"], F.lit(OUT_BASE)).cast("string"), OUT_DIGITS, "0"), done["text"]).alias("text"),
    ), lambda done: done["text"])


def uint256_text(word: Column) -> Column:
    """The exact unsigned decimal text of a hex word, null where it is not 64 hex digits."""
    high, low = (_digits(word, WORD_HEX_DIGITS - n * HALF_HEX_DIGITS + 1, HALF_HEX_DIGITS).cast("decimal(19,0)") for n in (2, 1))
    small = word.startswith("0" * (WORD_HEX_DIGITS - 2 * HALF_HEX_DIGITS))
    return F.when(is_hex_word(word), F.when(small, (high * F.lit(Decimal(1 << HALF_BITS)) + low).cast("string")).otherwise(
        F.regexp_replace(_large_text(word), "^0+(?=[0-9])", "")))

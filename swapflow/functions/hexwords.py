"""Column expressions over 256-bit hex words of EVM log payloads.

Every function builds a Spark Column; nothing runs row by row in Python.
Amounts are unsigned 256-bit integers that routinely exceed 64 bits, and Spark
decimals stop at 38 digits, so exact base-10 text is produced in two ways:
words below 2^120 (nearly all real amounts) are assembled from two 60-bit
halves in decimal(38,0) arithmetic, which stays inside generated code; wider
words go through java.math.BigInteger via the built-in ``reflect`` function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_HEX_DIGITS = 64
# Hex digits that must be zero for a word to take the decimal(38,0) path
# (64 - 30 = 34; 30 hex digits = 120 bits < 10^38).
_FAST_PATH_ZERO_PREFIX = "0" * 34
_TWO_POW_60 = 1152921504606846976


def payload_is_hex(data: Column, n_words) -> Column:
    """True when ``data`` is '0x' followed by exactly 64 x n_words hex digits."""
    n_words = n_words if isinstance(n_words, Column) else F.lit(n_words)
    return (
        data.isNotNull()
        & (F.length(data) == F.lit(2) + n_words * F.lit(WORD_HEX_DIGITS))
        & data.rlike("^0x[0-9a-fA-F]*$")
    )


def word(data: Column, index: int) -> Column:
    """Word ``index`` (0-based) of a '0x'-prefixed payload, lower-cased."""
    return F.lower(F.substring(data, 3 + WORD_HEX_DIGITS * index, WORD_HEX_DIGITS))


def is_nonzero(hex_word: Column) -> Column:
    """True when a (validated) hex word holds a non-zero value."""
    return hex_word.rlike("[1-9a-fA-F]")


def is_negative(hex_word: Column) -> Column:
    """Two's-complement sign bit of a 256-bit word."""
    return F.substring(hex_word, 1, 1).rlike("^[89a-fA-F]$")


def address_of(hex_word: Column) -> Column:
    """The address held in the last 40 hex digits of a 32-byte word or topic."""
    return F.when(
        hex_word.isNotNull() & (F.length(hex_word) >= 40),
        F.concat(F.lit("0x"), F.lower(F.substring(hex_word, -40, 40))),
    )


def uint_text(hex_word: Column) -> Column:
    """Exact base-10 text (no leading zeros) of an unsigned 64-digit hex word."""
    w = F.lower(hex_word)
    hi = F.conv(F.substring(w, 35, 15), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(w, 50, 15), 16, 10).cast("decimal(38,0)")
    fast = (hi * F.lit(_TWO_POW_60).cast("decimal(38,0)") + lo).cast("decimal(38,0)").cast("string")
    wide = F.call_function(
        "reflect",
        F.lit("org.apache.commons.lang3.math.NumberUtils"),
        F.lit("createBigInteger"),
        F.concat(F.lit("0x"), w),
    )
    return F.when(F.substring(w, 1, 34) == F.lit(_FAST_PATH_ZERO_PREFIX), fast).otherwise(wide)


def negate_hex(hex_word: Column) -> Column:
    """Hex digits of 2^256 - x for a non-zero word x (two's-complement negation).

    Inverts every digit, then adds one: trailing 'f' digits become '0' and the
    digit before them is incremented.
    """
    inverted = F.translate(F.lower(hex_word), "0123456789abcdef", "fedcba9876543210")
    trailing_f = F.length(F.regexp_extract(inverted, "f*$", 0))
    head_len = F.lit(WORD_HEX_DIGITS) - trailing_f
    keep = F.call_function("substring", inverted, F.lit(1), head_len - 1)
    last = F.call_function("substring", inverted, head_len, F.lit(1))
    bumped = F.translate(last, "0123456789abcde", "123456789abcdef")
    return F.concat(keep, bumped, F.call_function("repeat", F.lit("0"), trailing_f))


def small_index(hex_word: Column) -> Column:
    """The word as an int when it is below 2^31, else NULL (for list positions)."""
    return F.when(
        F.substring(hex_word, 1, 57).rlike("^0*$") & ~F.substring(hex_word, 58, 1).rlike("[89a-fA-F]"),
        F.conv(F.substring(hex_word, 57, 8), 16, 10).cast("int"),
    )


def scale_amount(raw_text: Column, decimals: Column) -> Column:
    """raw / 10^decimals as the nearest double, parsed from exact text."""
    return F.when(
        raw_text.isNotNull() & decimals.isNotNull(),
        F.concat(raw_text, F.lit("E-"), decimals.cast("string")).cast("double"),
    )

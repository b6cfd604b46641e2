"""Number parsing and formatting.

Spark's casts accept more than users expect (`12d`, `0x1p3`), so strings are validated with a regex
first. This also avoids a JVM exception for every non-numeric value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gridspark.functions.columns import null_if_non_finite, let

_DIGITS_PATTERN = r"[0-9]++(?:_[0-9]++)*+"
_GROUPED_NUMBER_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:[eE][+-]?{_DIGITS_PATTERN})?"
_SIGNED_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

NUMBER_PATTERN = (
    rf"\A\s*+[+-]?(?:{_GROUPED_NUMBER_PATTERN}|(?i:nan|inf|infinity))\s*+\z"
)
SCIENTIFIC_PATTERN = rf"\A *+{_SIGNED_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]++)? *+\z"
PLAIN_DECIMAL_PATTERN = rf"\A{_SIGNED_DECIMAL_PATTERN}\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"

_LONG_RANGE = 2**63
_MAX_FORMATTER_PLACES = 15
_LIMB_DIGITS = 9

# When rounding 0.0005 to three places, Java's formatter treats it as an exact tie even though the
# double is slightly larger. These are the scales at which the stored half unit exceeds the tie.
_PLACES_WHERE_HALF_ROUNDS_UP = [
    places
    for places in range(1, _MAX_FORMATTER_PLACES + 1)
    if Decimal(float(f"5e-{places + 1}")) > Decimal(f"5e-{places + 1}")
]


def is_number_text(text: Column) -> Column:
    """Check whether a string is numeric, allowing `1_000`, ` 7. `, `1e3`, `nan` and `-Infinity`."""
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if `is_number_text` rejects it."""
    number = F.replace(text, F.lit("_")).try_cast("double")
    return F.when(is_number_text(text), F.coalesce(number, F.lit(float("nan"))))


def parse_scientific(text: Column, dtype: DataType | str = "double") -> Column:
    """Parse decimal or scientific notation as `dtype`, ignoring surrounding spaces."""
    return F.when(text.rlike(SCIENTIFIC_PATTERN), text.try_cast(dtype))


def parse_integer(text: Column, dtype: DataType | str = "bigint") -> Column:
    """Parse an optionally signed integer as `dtype`; null if invalid or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def format_double(
    value: Column, places: Column | int, thousands: bool = False
) -> Column:
    """Format a double to fixed decimal places, rounding its exact binary value half to even.

    For example, 0.125 gives `0.12`, 2.675 gives `2.67` and -0.001 gives `-0.00`. The integer and
    fractional parts go to Java's formatter separately, which is exact up to 9e18 and 15 places.
    Beyond that, arbitrary-precision arithmetic is used. `value` and `places` are referenced many
    times and should be plain columns.
    """
    places = F.lit(places)
    magnitude = F.when(places == 0, F.rint(F.abs(value))).otherwise(F.abs(value))
    fraction = magnitude % 1
    half_unit = F.lit(0.5) / F.pow(F.lit(10.0), places)
    is_above_tie = (fraction == half_unit) & places.isin(_PLACES_WHERE_HALF_ROUNDS_UP)
    fraction_text = _format_with_commas(
        F.when(is_above_tie, half_unit * 2).otherwise(fraction), places
    )
    # The fraction may round up to 1.00, which carries into the integer part.
    integer_part = F.floor(magnitude) + F.substring(fraction_text, 1, 1).cast("int")
    fast_path = F.concat(
        _format_with_commas(integer_part, 0), F.substr(fraction_text, F.lit(2))
    )
    digits = (
        F.when(
            (magnitude < float(_LONG_RANGE)) & (places <= _MAX_FORMATTER_PLACES),
            fast_path,
        )
        .when(magnitude < float("inf"), _format_exact(magnitude, places))
        .when(F.isnan(magnitude), "nan")
        .when(magnitude.isNotNull(), "inf")
    )
    # Use the reciprocal to distinguish -0.0 from 0.0.
    is_negative = (value < 0) | (F.pow(value, -1) < 0)
    formatted = F.concat(F.when(is_negative, "-").otherwise(""), digits)
    return formatted if thousands else F.replace(formatted, F.lit(","))


def format_exact(
    value: Column, places: Column | int, thousands: bool = False
) -> Column:
    """Format an integer or decimal to fixed decimal places, rounding half to even."""
    formatted = _format_with_commas(value, places)
    return formatted if thousands else F.replace(formatted, F.lit(","))


def format_short(value: Column) -> Column:
    """Format a double without an exponent or trailing zeros: `20`, `-0.25`."""
    return F.call_function("format_number", value, F.lit("0." + "#" * 30))


def to_hundredths(value: Column) -> Column:
    """Round a double's exact binary value to two places; `bround` rounds its decimal string."""
    return F.coalesce(format_exact(null_if_non_finite(value), 2).cast("double"), value)


def _format_with_commas(value: Column, places: Column | int) -> Column:
    return F.call_function("format_number", value, F.lit(places))


def _format_exact(magnitude: Column, places: Column) -> Column:
    """Format a finite, non-negative double to `places` exact decimals with thousands separators."""
    exponent = F.greatest(F.floor(F.log2(magnitude)) - 53, F.lit(-1074)).cast("int")
    scale = F.greatest(-exponent, F.lit(0))

    def round_half_even(digits: Column) -> Column:
        truncated = F.left(digits, F.length(digits) - scale)
        remainder = F.rtrim(F.right(digits, scale), F.lit("0"))
        rounds_up = (remainder > "5") | (remainder == "5") & truncated.rlike(
            r"[13579]\z"
        )
        return F.when(rounds_up, _increment_digits(truncated)).otherwise(truncated)

    def insert_separators(digits: Column) -> Column:
        integer_part = F.regexp_replace(
            F.left(digits, F.length(digits) - places), r"\A0+(?=\d)", ""
        )
        grouped = F.regexp_replace(integer_part, r"\B(?=(?:\d{3})+\z)", ",")
        return F.concat_ws(".", grouped, F.when(places > 0, F.right(digits, places)))

    scaled = F.concat(
        _exact_decimal_digits(magnitude, exponent), F.repeat(F.lit("0"), places)
    )
    return let(let(scaled, round_half_even), insert_separators)


def _exact_decimal_digits(magnitude: Column, exponent: Column) -> Column:
    """Return the exact digits of `magnitude`, with leading zeros and no decimal point.

    `magnitude` must be an integer multiple of 2^exponent. Division by 2 is done by multiplying by
    5 and shifting the decimal point. Since 2 and 5 divide the limb base, a carry never propagates
    more than one limb.
    """
    base = 10**_LIMB_DIGITS
    num_steps = F.abs(exponent)
    mantissa = (magnitude / F.pow(F.lit(2.0), exponent)).cast("bigint")
    low_limbs = F.array(
        *(F.call_function("div", mantissa, F.lit(base**n)) % base for n in range(3))
    )
    padding = F.array_repeat(
        F.lit(0).cast("bigint"), (num_steps / _LIMB_DIGITS).cast("int") + 1
    )

    def multiply(limbs: Column, factor: Column) -> Column:
        def multiply_limb(limb: Column, index: Column) -> Column:
            carry = F.floor(
                F.coalesce(F.get(limbs, index - 1), F.lit(0)) * factor / base
            )
            return limb * factor % base + carry

        return F.transform(limbs, multiply_limb)

    factors = F.array_repeat(F.when(exponent < 0, 5).otherwise(2), num_steps)
    limbs = F.reverse(
        F.aggregate(factors, F.concat(low_limbs, padding), multiply)
    ).cast("array<string>")
    return F.array_join(
        F.transform(limbs, lambda limb: F.lpad(limb, _LIMB_DIGITS, "0")), ""
    )


def _increment_digits(digits: Column) -> Column:
    prefix = F.rtrim(digits, F.lit("9"))
    last_digit = (F.right(prefix, F.lit(1)).cast("int") + 1).cast("string")
    return F.rpad(
        F.concat(F.left(prefix, F.length(prefix) - 1), last_digit),
        F.length(digits),
        "0",
    )

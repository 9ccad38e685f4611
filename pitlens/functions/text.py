"""Number formatting and string validation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    from_json,
    lit,
    rint,
    signum,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals; null if any column is null."""
    return concat(*(lit(p) if isinstance(p, str) else p.cast("string") for p in parts))


def case_when(
    key: Column,
    cases: Mapping[str, Column | str],
    otherwise: Column | str | None = None,
) -> Column:
    """Build a CASE expression that matches ``key`` exactly, falling back to ``otherwise``."""
    (first_key, value), *remaining_cases = cases.items()
    case_expr = when(key == first_key, value)
    for case_key, value in remaining_cases:
        case_expr = case_expr.when(key == case_key, value)
    return case_expr.otherwise(otherwise)


def format_no_decimals(value: Column) -> Column:
    """Format a double like C's ``%.0f``, rounding half to even and preserving '-0'."""
    return concat(_sign_prefix(value), _format_digits(rint(F.abs(value))))


def format_one_decimal(value: Column) -> Column:
    """Format a double with one decimal place, like C's ``%.1f``.

    Spark rounds the shortest decimal representation and would turn 0.15 into 0.2, although the
    binary value is just below the tie. To avoid this, the fractional part is multiplied by 10 and
    the rounding error of that product is used to break apparent ties.
    """
    magnitude = F.abs(value)
    fraction = magnitude % 1
    scaled = fraction * 10
    rounding_error = fraction * 2 - (scaled - fraction * 8)
    tie_breaker = when(scaled % 1 == 0.5, signum(rounding_error) / 4).otherwise(0)
    tenths = rint(scaled + tie_breaker).try_cast("int")
    integer_part = magnitude - fraction + (fraction > 0.95).cast("int")
    return concat_text(
        _sign_prefix(value), _format_digits(integer_part), ".", tenths % 10
    )


def _sign_prefix(value: Column) -> Column:
    # -0.0 compares equal to 0.0, so detect it from its string representation.
    is_negative_zero = (value == 0) & value.cast("string").startswith("-")
    return when((value < 0) | is_negative_zero, "-").otherwise("")


def _format_digits(value: Column) -> Column:
    """Format a non-negative integer-valued double: exact below 1e37, zero-padded beyond."""
    low = value % 2.0**60
    high = (value - low) / 2.0**60
    decimal_value = high.cast("bigint").cast("decimal(19,0)") * 2**60 + low.cast(
        "bigint"
    )
    return (
        when(value < 2.0**60, value.cast("bigint").cast("string"))
        .when(value < 1e37, decimal_value.cast("string"))
        .when(value.isNotNull(), format_string("%.0f", value))
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type.

    Spark's parsers ignore content after the first value, so the text is embedded in a larger
    document that must be parsed to the end. Only a single value is valid both as an object member
    and as an array element.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        document = concat_text(prefix, text, suffix, ', "end": true}')
        return from_json(document, "end boolean", _STRICT_JSON_OPTIONS)[
            "end"
        ].isNotNull()

    return parses_when_wrapped('{"value": ', "") & parses_when_wrapped(
        '{"value": [', "]"
    )

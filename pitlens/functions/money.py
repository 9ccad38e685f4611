"""Exact money arithmetic: amounts are cast to decimals before they are summed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

MONEY_TYPE = "decimal(20,2)"


def round_to_cents(amount: str, sql_type: str = MONEY_TYPE) -> Column:
    """Round a double's shortest decimal representation half up to cents; null on overflow."""
    return col(amount).try_cast(sql_type)


def coalesce_zero(amount: Column | str, sql_type: str = MONEY_TYPE) -> Column:
    """Replace a null amount with 0 and cast to ``sql_type``."""
    return coalesce(amount, lit(0)).try_cast(sql_type)


def total(amount: Column | str, sql_type: str = MONEY_TYPE) -> Column:
    """Aggregate: sum decimal amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount), sql_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding; null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_and_round(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide exact numerics, rounding half away from zero; null unless the divisor is positive.

    Uses integer division to keep ties exact, which neither floating-point division nor Spark's
    fixed-scale decimal division guarantees.
    """
    dividend, divisor = (
        value.cast("decimal(28,2)") for value in (F.abs(numerator), denominator)
    )
    unscaled = call_function("div", dividend * (2 * 10**scale) + divisor, divisor * 2)
    signed = when(numerator < 0, -unscaled).otherwise(unscaled).cast("decimal(19,0)")
    return when(denominator > 0, signed / 10**scale).try_cast(
        f"decimal({precision},{scale})"
    )

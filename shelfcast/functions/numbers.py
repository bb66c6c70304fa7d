"""Numeric column expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half away from zero, avoiding the decimal conversion in Spark's built-in ``round``."""
    return (
        F.signum(value) * F.floor(F.abs(value) * 10**decimals + 0.5) / 10**decimals
        + 0.0
    )


def sum_where(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows that match the condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def parse_decimal(text: Column) -> Column:
    """Parse text such as ``-3.5`` as a double. Other formats (``T``, ``--``, ``1e3``) give null."""
    return F.regexp_extract(text, rf"\A{DECIMAL_PATTERN}\z", 0).try_cast("double")

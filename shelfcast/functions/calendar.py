"""Date, week and seasonality expressions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import FOURIER_FREQUENCIES, WEEK, fourier_column_name

WEEKS_PER_YEAR = 52
ISO_WEEKS = range(1, 54)
FOURIER_DECIMALS = 12

# 1970-01-05, in days since the epoch.
_FIRST_MONDAY_EPOCH_DAY = 4


def week_start(date_col: str = "date") -> Column:
    """Return the Monday on or before a date. Arithmetic is much cheaper per row than ``trunc``."""
    return F.expr(
        f"date_sub(`{date_col}`, pmod(unix_date(`{date_col}`) - {_FIRST_MONDAY_EPOCH_DAY}, 7)) AS {WEEK}"
    )


def week_index_sql(date_col: str) -> str:
    """Return SQL for a date's week index, counted from the first Monday of the epoch."""
    return f"int(floor((unix_date(`{date_col}`) - {_FIRST_MONDAY_EPOCH_DAY}) / 7))"


def week_start_sql(week_index: str) -> str:
    """Return SQL for the start date of a week, given its index from :func:`week_index_sql`."""
    return f"date_from_unix_date(({week_index}) * 7 + {_FIRST_MONDAY_EPOCH_DAY})"


def seasonal_terms(
    date_col: str = WEEK, frequencies: Sequence[float] = FOURIER_FREQUENCIES
) -> dict[str, Column]:
    """Return the ISO week number and the sine and cosine of ``frequency * pi * week / 52``.

    There are only 53 week numbers, so each Fourier term is a precomputed lookup. Values are
    rounded so that zeros are exact.
    """
    week_number = f"weekofyear(`{date_col}`)"
    terms = {"week_number": F.expr(week_number)}
    for frequency in frequencies:
        angles = [frequency * math.pi * week / WEEKS_PER_YEAR for week in ISO_WEEKS]
        for trig_func in (math.sin, math.cos):
            values = ", ".join(
                f"{trig_func(angle):z.{FOURIER_DECIMALS}f}D" for angle in angles
            )
            lookup = F.expr(f"element_at(array({values}), {week_number})")
            terms[fourier_column_name(trig_func.__name__, frequency)] = lookup
    return terms


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day, returning null if the date is invalid."""
    midnight = [F.lit(0)] * 3
    return F.try_make_timestamp_ntz(year, month, day, *midnight).cast("date")

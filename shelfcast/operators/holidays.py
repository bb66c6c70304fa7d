"""Holiday counts and flags by date and store location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LOCALE_FLAGS, TYPE_FLAGS
from shelfcast.functions import numbers


def with_holiday_multiplicity(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the fan-out that joining holidays on date would cause, without duplicating rows.

    ``copies`` is the number of rows the join would produce: one per holiday entry on the date,
    regardless of location, and at least one. ``transferred`` is true if the date has entries and
    all of them were moved to another day.
    """
    per_date = holidays.groupBy("date").agg(
        F.count("*").alias("copies"),
        F.bool_and(F.coalesce("transferred", F.lit(False))).alias("transferred"),
    )
    return df.join(per_date, "date", "left").fillna({"copies": 1, "transferred": False})


def with_holiday_flags(df: DataFrame, holidays: DataFrame, country: str) -> DataFrame:
    """Add the nine 0/1 holiday flags to rows that have a ``date``, ``city`` and ``state``.

    A holiday applies if it is Local to the city, Regional to the state or National to the country.
    Only applicable holidays set their type flag. The row count is unchanged.
    """
    type_bits = " ".join(
        f"WHEN '{holiday_type}' THEN {1 << bit}"
        for bit, holiday_type in enumerate(TYPE_FLAGS)
    )
    types_by_location = (
        holidays.where(F.col("locale").isin(*LOCALE_FLAGS))
        .groupBy("date", F.expr("concat(locale, ' ', locale_name) AS place"))
        .agg(F.expr(f"bit_or(CASE type {type_bits} ELSE 0 END) AS types"))
    )
    locations = {
        "Local": F.col("city"),
        "Regional": F.col("state"),
        "National": F.lit(country),
    }
    for locale, flag in LOCALE_FLAGS.items():
        keyed = df.withColumn("place", F.concat(F.lit(f"{locale} "), locations[locale]))
        df = keyed.join(
            types_by_location.toDF("date", "place", flag), ["date", "place"], "left"
        )
    type_mask = " | ".join(f"coalesce({flag}, 0)" for flag in LOCALE_FLAGS.values())
    flag_exprs = {flag: f"{flag} IS NOT NULL" for flag in LOCALE_FLAGS.values()}
    flag_exprs |= {
        flag: f"getbit({type_mask}, {bit})"
        for bit, flag in enumerate(TYPE_FLAGS.values())
    }
    flag_cols = {flag: F.expr(f"int({sql})") for flag, sql in flag_exprs.items()}
    return df.withColumns(flag_cols).drop("place")


def holiday_entry_flags(country: str) -> dict[str, Column]:
    """Build the nine holiday flags for a daily table row from its single holiday entry."""
    locations = {
        "Local": F.col("city"),
        "Regional": F.col("state"),
        "National": F.lit(country),
    }
    locale_matches = {
        name: (F.col("locale") == locale) & (F.col("locale_name") == locations[locale])
        for locale, name in LOCALE_FLAGS.items()
    }
    applies_to_store = F.greatest(*locale_matches.values())
    type_matches = {
        name: applies_to_store & (F.col("holiday_type") == holiday_type)
        for holiday_type, name in TYPE_FLAGS.items()
    }
    return {
        name: numbers.to_flag(condition)
        for name, condition in (locale_matches | type_matches).items()
    }

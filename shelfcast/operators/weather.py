"""Weekly weather features per city, and their coverage of each store's trading weeks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import WEATHER_CONDITION_PHRASES, STORE, WEATHER_COLUMNS, WEEK
from shelfcast.functions.calendar import week_start
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.store_weeks import TRADING_WEEKS


def _location_keys(weather: DataFrame) -> list[str]:
    return ["city"] if "city" in weather.columns else []


def summarise_weeks(weather: DataFrame) -> DataFrame:
    """Aggregate temperatures and count bad, cloudy and sunny days per city and week.

    Rows are not deduplicated, so a date recorded twice counts twice.
    """
    return weather.groupBy(*_location_keys(weather), week_start()).agg(
        F.max("max_temp").alias("max_temp_max"),
        F.avg("max_temp").alias("max_temp_avg"),
        F.min("min_temp").alias("min_temp_min"),
        F.avg("min_temp").alias("min_temp_avg"),
        *(
            F.count_if(F.col("phrase").isin(*phrases)).alias(name)
            for name, phrases in WEATHER_CONDITION_PHRASES.items()
        ),
    )


def with_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join weekly weather on ``city`` and ``week_start``, leaving nulls where it is missing.

    If the daily ``weather`` has no city column, it applies to all cities.
    """
    return join_lookup(df, summarise_weeks(weather), [*_location_keys(weather), WEEK])


def fill_gaps(store_weeks: DataFrame) -> DataFrame:
    """Forward-fill each weather column per store, then backward-fill any leading nulls.

    The last week, flagged ``is_last_week``, is filled too but never supplies fill values: it has
    no label and must not leak into the training rows.
    """
    window = TRADING_WEEKS
    fill_exprs = {
        name: window.nearest_known(name, "NOT is_last_week") for name in WEATHER_COLUMNS
    }
    flagged = store_weeks.withColumn(
        "is_last_week", window.position() == window.length() - 1
    )
    return flagged.withColumns(fill_exprs)


def coverage(store_weeks: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each store's total weeks, weeks with weather data and longest coverage gap.

    ``store_weeks`` has one row per store and trading week, with the store's ``city``.
    """
    covered_weeks = (
        weather.select("city", week_start()).distinct().withColumn("covered", F.lit(1))
    )
    # Gaps and islands: consecutive uncovered weeks share the same running count of covered weeks.
    run_id = F.count("covered").over(Window.partitionBy(STORE).orderBy(WEEK))
    is_missing = F.col("covered").isNull()
    runs = (
        join_lookup(store_weeks, covered_weeks, ["city", WEEK])
        .withColumn("run", run_id)
        .groupBy(STORE, "city", "run")
        .agg(
            F.count("*").alias("n_weeks"),
            F.count_if(is_missing).alias("gap"),
            F.min(F.when(is_missing, F.col(WEEK))).alias("gap_start"),
        )
    )
    return runs.groupBy(STORE, "city").agg(
        F.sum("n_weeks").alias("n_weeks"),
        F.max("run").alias("covered_weeks"),
        F.max("gap").alias("longest_gap"),
        F.max_by("gap_start", F.struct("gap", -F.col("run"))).alias("gap_start"),
    )

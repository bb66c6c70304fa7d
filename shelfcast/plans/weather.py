"""Jobs that ingest, store and aggregate weather data for cities with stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import STORE, WEATHER_READINGS
from shelfcast.operators import weather
from shelfcast.operators.joins import join_lookup, sized_for_join
from shelfcast.operators.ordering import first_per_key
from shelfcast.operators.store_weeks import trading_weeks
from shelfcast.runtime import checkpoint, ensure_parallelism, output_folder
from shelfcast.sources import weather_pages
from shelfcast.sources.stored import (
    SectionedTable,
    StoredTable,
    section_by_hash,
    section_by_period,
)
from shelfcast.sources.tables import Source, Tables
from shelfcast.sources.weather_csv import WeatherCsvTable
from shelfcast.sources.weather_pages import (
    CITY_MONTH,
    FIRST_YEAR,
    LAST_YEAR,
    URL_TEMPLATE,
)

# Default store for city_weather_scan.
PILOT_STORE = 13


def month_manifest(
    spark: SparkSession,
    source: Source,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    url_template: str = URL_TEMPLATE,
) -> DataFrame:
    """List the monthly weather page URLs for every city with a store, without fetching them."""
    months = weather_pages.city_months(
        Tables.of(spark, source).stores, first_year, last_year
    )
    return months.withColumn("url", weather_pages.page_url(url_template))


def pending_weather_months(
    spark: SparkSession,
    source: Source,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """List pending months as ``not_fetched``, or ``no_days`` if no fetched page has daily data."""
    tables = Tables.of(spark, source)
    pages = tables.pages.where(weather_pages.within_years(first_year, last_year))
    fetched = (
        ensure_parallelism(pages)
        .withColumn("done", weather_pages.has_calendar_day())
        .groupBy(*CITY_MONTH)
        .agg(F.count("*").alias("n_pages"), F.bool_or("done").alias("done"))
    )
    return (
        weather_pages.city_months(tables.stores, first_year, last_year)
        .join(fetched, CITY_MONTH, "left")
        .where("done IS NOT TRUE")
        .drop("done")
        .fillna({"n_pages": 0})
        .withColumn(
            "status", F.when(F.col("n_pages") == 0, "not_fetched").otherwise("no_days")
        )
    )


def calendar_page_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract daily readings from all saved calendar pages, without deduplicating days or pages."""
    readings = weather_pages.parse_calendar_days(
        ensure_parallelism(Tables.of(spark, source).pages)
    )
    return readings.select("page_id", "city", "date", *WEATHER_READINGS)


def history_table_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract daily readings from the observation table of each saved history page."""
    return weather_pages.parse_history_days(
        ensure_parallelism(Tables.of(spark, source).pages)
    )


def weather_pages_to_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    n_waves: int = 4,
) -> DataFrame:
    """Export one CSV of daily weather per city, using the latest usable page for each month.

    The export is incremental: ``daily_weather`` tracks exported cities with a fingerprint of their
    pages, and only new or changed cities are parsed and written. Regardless of the number of
    cities, there are at most ``n_waves`` batches of one partitioned write each, and an interruption
    loses only the current batch. ``empty_months`` lists the months with no daily readings.
    """
    tables = Tables.of(spark, source)
    folder = output_folder(spark, output, "weather_pages_to_csv")
    csv_table = WeatherCsvTable(
        spark, f"{folder}/daily_weather", one_file_per_city=True
    )
    pages = tables.pages.where(weather_pages.within_years(first_year, last_year))
    fingerprint = F.bit_xor(F.xxhash64(*pages.columns)).alias("stamp")
    cities = checkpoint(pages.groupBy("city").agg(fingerprint))
    exported = csv_table.finished_cities()
    pending = cities.join(exported, ["city", "stamp"], "left_anti")
    pending = checkpoint(
        pending.withColumn("wave", F.expr(section_by_hash("city", n_waves)))
    )

    def export_batch(batch_cities: DataFrame) -> None:
        batch_pages = ensure_parallelism(
            join_lookup(pages, batch_cities, ["city"], "left_semi")
        )
        latest = weather_pages.latest_page_per_month(
            weather_pages.parse_calendar_pages(batch_pages)
        )
        csv_table.put_cities(
            latest.select("city", F.inline("days")), batch_cities, wanted=cities
        )

    batch_ids = sorted(row.wave for row in pending.select("wave").distinct().collect())
    for batch_id in batch_ids:
        export_batch(sized_for_join(pending.where(F.col("wave") == batch_id)))
    if not batch_ids and not (
        csv_table.exists() and exported.join(cities, "city", "anti").isEmpty()
    ):
        export_batch(pending)

    expected_months = weather_pages.city_months(tables.pages, first_year, last_year)
    readings = csv_table.read()
    covered_months = readings.selectExpr(
        "city", "year(date) AS year", "month(date) AS month"
    ).distinct()
    StoredTable(spark, f"{folder}/empty_months").replace(
        expected_months.join(covered_months, CITY_MONTH, "anti")
    )
    return readings


def city_weather_scan(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    store_nbr: int = PILOT_STORE,
) -> DataFrame:
    """Write all daily weather as CSV partitioned by city, then read back the given store's city."""
    tables = Tables.of(spark, source)
    folder = output_folder(spark, output, "city_weather_scan")
    csv_table = WeatherCsvTable(spark, f"{folder}/daily_weather")
    csv_table.replace(tables.weather)
    store = tables.stores.where(F.col(STORE) == store_nbr).first()
    return csv_table.read_city(store.city if store else None)


def weather_upsert(
    spark: SparkSession, source: Source, output: str | None = None, period: str = "year"
) -> DataFrame:
    """Upsert daily readings from saved calendar pages into the ``daily_weather`` table.

    The first run seeds the table from the city weather source. For each city and date, the reading
    from the latest page containing it replaces all existing rows. Only the affected ``period``
    partitions are rewritten.
    """
    tables = Tables.of(spark, source)
    folder = output_folder(spark, output, "weather_upsert")
    table = SectionedTable(
        spark, f"{folder}/daily_weather", section_by_period("date", period)
    )
    if not table.exists():
        table.replace(tables.weather.withColumn("source", F.lit("table")))

    merge_key = ["city", "date"]
    order_by = [*weather_pages.newest_page_first(), F.col("cell_no")]
    latest = first_per_key(
        weather_pages.parse_calendar_days(ensure_parallelism(tables.pages)),
        merge_key,
        order_by,
    )
    updates = checkpoint(
        latest.select(*merge_key, *WEATHER_READINGS, F.lit("page").alias("source"))
    )
    unchanged = table.touched_by(updates).join(updates, merge_key, "left_anti")
    table.replace_sections(unchanged.unionByName(updates))
    return table.read()


def weekly_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Return temperature min/max/means and bad, cloudy and sunny day counts per city and week."""
    return weather.summarise_weeks(Tables.of(spark, source).weather)


def weather_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count each store's trading weeks with weather data and find the longest coverage gap."""
    tables = Tables.of(spark, source)
    weeks = trading_weeks(tables.sales).join(tables.stores, STORE, "left")
    return weather.coverage(weeks, tables.weather)

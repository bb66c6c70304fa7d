"""Parse daily weather from scraped monthly pages and list the pages to fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import WEATHER_READINGS
from shelfcast.functions import markup
from shelfcast.functions.calendar import try_make_date
from shelfcast.functions.numbers import parse_decimal
from shelfcast.operators.ordering import first_per_key

FIRST_YEAR = 2012
LAST_YEAR = 2017
URL_TEMPLATE = "https://weather.example/calendar/%s/date/%04d-%02d"
CITY_MONTH = ["city", "year", "month"]

# HTML selectors for observed weather in the two page layouts.
CALENDAR_CELL_CLASSES = ("calendar-day", "current-month", "history")
HISTORY_TABLE_TAG = "lib-city-history-observation"


def city_months(locations: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return one row per non-null ``city`` and month.

    Months run from December of ``first_year`` through December of ``last_year``.
    """
    if last_year < first_year:
        raise ValueError(
            f"The last year, {last_year}, lies before the first, {first_year}"
        )
    month_indices = F.sequence(F.lit(first_year * 12 + 11), F.lit(last_year * 12 + 11))
    return (
        locations.select("city")
        .dropna()
        .distinct()
        .select("city", F.explode(month_indices).alias("n"))
        .selectExpr("city", "int(n div 12) AS year", "n % 12 + 1 AS month")
    )


def within_years(first_year: int, last_year: int) -> Column:
    """Return a predicate matching pages in the month range of :func:`city_months`."""
    year, month = F.col("year"), F.col("month")
    return year.between(first_year, last_year) & ((year > first_year) | (month == 12))


def page_url(template: str = URL_TEMPLATE) -> Column:
    """Build a monthly page URL by formatting ``template`` with the city slug, year and month."""
    slug = F.translate(F.lower("city"), " ", "-")
    return F.format_string(template, slug, "year", "month")


def newest_page_first() -> list[Column]:
    """Return the sort order for deduplicating pages: latest fetch, then highest page ID."""
    return [F.desc("fetched_at"), F.desc("page_id")]


def _parse_reading(html: Column) -> Column:
    return F.trim(F.translate(markup.extract_text(html), "°", ""))


def _parse_date(day_html: Column, day_pattern: str) -> Column:
    day = F.regexp_extract(
        markup.extract_text(day_html), rf"\A{day_pattern}\z", 0
    ).try_cast("int")
    return try_make_date(F.col("year"), F.col("month"), day).alias("date")


def _calendar_cells() -> Column:
    html = F.col("html")
    cells = markup.extract_list_items(
        markup.normalize_html(html), CALENDAR_CELL_CLASSES
    )
    return F.when(html.contains(CALENDAR_CELL_CLASSES[0]), cells)


def _required_fields(cell: Column, temperature: Column) -> dict[str, Column]:
    return {
        "date": _parse_date(markup.extract_first_by_class(cell, "date"), "[0-9]+"),
        "phrase": markup.extract_text(markup.extract_first_by_class(cell, "phrase")),
        "max_temp": _parse_reading(markup.extract_first_by_class(temperature, "hi")),
    }


def _is_complete(date: Column, phrase: Column, max_temp: Column) -> Column:
    return date.isNotNull() & (phrase != "") & (max_temp != "")


def has_calendar_day() -> Column:
    """Return a predicate matching pages for which :func:`parse_calendar_days` produces rows.

    Evaluation short-circuits at the first valid cell.
    """

    def is_valid_day(cell: Column) -> Column:
        return _is_complete(
            **_required_fields(cell, markup.extract_by_class(cell, "temperature"))
        )

    return F.coalesce(F.exists(_calendar_cells(), is_valid_day), F.lit(False))


def parse_calendar_days(pages: DataFrame) -> DataFrame:
    """Return one row per calendar cell with a valid date, a phrase and a maximum temperature.

    Rows keep their page identifiers, and ``cell_no`` is the cell's position on the page. Readings
    that are not plain numbers become null. No shuffle is required.
    """
    cell = F.col("cell")
    temperature = F.col("temperature")
    required = _required_fields(cell, temperature)
    precipitation = markup.extract_by_class(cell, "precipitation")
    optional = {
        "min_temp": _parse_reading(markup.extract_first_by_class(temperature, "low")),
        "precip_in": markup.extract_text(
            markup.extract_first_by_class(precipitation, "wu-value")
        ),
    }
    # The inline generator blocks predicate pushdown, which would extract the fields a second time.
    fields = F.struct(
        *(expr.alias(name) for name, expr in (required | optional).items())
    )
    return (
        pages.select("*", F.posexplode(_calendar_cells()).alias("cell_no", "cell"))
        .withColumn("temperature", markup.extract_by_class(cell, "temperature"))
        .select("*", F.inline(F.array(fields)))
        .drop("url", "html", "cell", "temperature")
        .where(_is_complete(*map(F.col, required)))
        .withColumns(
            {name: parse_decimal(F.col(name)) for name in ("max_temp", *optional)}
        )
    )


def parse_history_days(pages: DataFrame) -> DataFrame:
    """Parse the observation tables into one row per page and date.

    Only the first table row for each date is used. It is dropped if it has fewer than four cells,
    meaning that it ends before the minimum temperature.
    """
    table_html = markup.extract_by_tag(
        markup.normalize_html(F.col("html")), HISTORY_TABLE_TAG
    )
    pages = pages.where(F.col("html").rlike(f"(?i)<{HISTORY_TABLE_TAG}"))
    day, phrase, high, low, precipitation = (
        F.expr(f"nvl(get(cells, {i}), '')") for i in range(5)
    )
    observations = (
        pages.select(
            "page_id", *CITY_MONTH, F.posexplode(markup.extract_table_rows(table_html))
        )
        .withColumn("cells", markup.extract_row_cells(F.col("col")))
        .select(
            "page_id",
            "city",
            _parse_date(day, "[1-9][0-9]?"),
            markup.extract_text(phrase).alias("phrase"),
            parse_decimal(_parse_reading(high)).alias("max_temp"),
            parse_decimal(_parse_reading(low)).alias("min_temp"),
            parse_decimal(_parse_reading(precipitation)).alias("precip_in"),
            "pos",
            F.size("cells").alias("n_cells"),
        )
        .where("date IS NOT NULL")
    )
    deduped = first_per_key(observations, ["page_id", "date"], [F.col("pos")]).where(
        "n_cells >= 4"
    )
    return deduped.withColumn("phrase", F.nullif("phrase", F.lit(""))).drop(
        "pos", "n_cells"
    )


def parse_calendar_pages(pages: DataFrame) -> DataFrame:
    """Return one row per calendar page with valid days, with a ``days`` array instead of HTML."""
    return (
        parse_calendar_days(pages)
        .groupBy(*CITY_MONTH, "fetched_at", "page_id")
        .agg(F.collect_list(F.struct("date", *WEATHER_READINGS)).alias("days"))
    )


def latest_page_per_month(parsed_pages: DataFrame) -> DataFrame:
    """Return the latest page per city and month from the output of :func:`parse_calendar_pages`."""
    return first_per_key(parsed_pages, CITY_MONTH, newest_page_first())


def explode_days(parsed_pages: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_calendar_pages` into daily weather rows."""
    return parsed_pages.select("city", F.inline("days"))

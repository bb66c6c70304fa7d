"""Streaming job that aggregates scraped weather pages into weekly weather."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.weather import summarise_weeks
from shelfcast.runtime import ensure_parallelism, output_folder
from shelfcast.sources.stored import HASH_SECTIONS, SectionedTable, section_by_hash
from shelfcast.sources.tables import Source, Tables
from shelfcast.sources.weather_pages import (
    CITY_MONTH,
    explode_days,
    latest_page_per_month,
    parse_calendar_pages,
)
from shelfcast.streaming.runner import FILES_PER_BATCH, run_incremental_stream


def stream_weekly_weather(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_sections: int = HASH_SECTIONS,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update ``weekly_weather`` from the latest page for each city and month.

    ``newest_pages`` stores the parsed days of those pages. A week can span two pages, and a newer
    page can omit days, so all weeks are recomputed for each affected city.
    """
    output_dir = output_folder(spark, output, "stream_weekly_weather")
    section_expr = section_by_hash("city", n_sections)
    pages_table = SectionedTable(
        spark, f"{output_dir}/newest_pages", section_expr, CITY_MONTH
    )
    weekly_table = SectionedTable(
        spark, f"{output_dir}/weekly_weather", section_expr, ["city"]
    )

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        if not pages_table.has_batch(batch_id):
            candidates = parse_calendar_pages(ensure_parallelism(pages))
            if pages_table.exists():
                candidates = pages_table.matching(pages, CITY_MONTH).unionByName(
                    candidates
                )
            pages_table.upsert(latest_page_per_month(candidates), batch_id)
        weekly_table.upsert(
            summarise_weeks(explode_days(pages_table.matching(pages, ["city"]))),
            batch_id,
        )

    stream_df = Tables.of(spark, source).stream("weather_pages", files_per_batch)
    return run_incremental_stream(weekly_table, stream_df, process_batch, interval)

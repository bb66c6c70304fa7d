"""Streaming jobs for sales ingestion, enrichment and weekly aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    SERIES_WEEK_KEY,
    ITEM,
    LOCALE_FLAGS,
    OIL_PRICE,
    SALE_KEY,
    STORE_DAY_KEY,
    WEEK,
)
from shelfcast.operators.item_weeks import weekly_demand
from shelfcast.operators.store_weeks import with_store_holidays
from shelfcast.runtime import checkpoint, output_folder
from shelfcast.sources.sales_feed import current_sales, rejected_lines, valid_sales
from shelfcast.sources.stored import SectionedTable, StoredTable, section_by_period
from shelfcast.sources.tables import Source, Tables
from shelfcast.streaming.runner import FILES_PER_BATCH, run_incremental_stream

SALE_CONTEXT = ["family", "perishable", "city", "state", OIL_PRICE, "transactions"]


def stream_sales_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    period: str = "month",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest valid record for each date, store and item into ``current_sales``.

    Rejected lines are appended to ``quarantine``.
    """
    output_dir = output_folder(spark, output, "stream_sales_ingest")
    table = SectionedTable(
        spark,
        f"{output_dir}/current_sales",
        section_by_period("date", period),
        SALE_KEY,
    )
    quarantine = StoredTable(spark, f"{output_dir}/quarantine")

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        if not quarantine.has_batch(batch_id):
            quarantine.append(rejected_lines(lines), batch_id)
        incoming_sales = checkpoint(valid_sales(lines))
        candidates = table.matching(incoming_sales, SALE_KEY).unionByName(
            incoming_sales
        )
        table.upsert(current_sales(candidates), batch_id)

    stream_df = Tables.of(spark, source).stream("sales_feed", files_per_batch)
    return run_incremental_stream(table, stream_df, process_batch, interval)


def stream_sales_enrichment(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    period: str = "month",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate and enrich sales records, then append them to ``enriched_sales``.

    Records are joined with item, store, transaction, oil price and holiday data. Duplicates share
    a date, so deduplication reads only the stored IDs within the batch's date and ID ranges.
    """
    tables = Tables.of(spark, source)
    output_dir = output_folder(spark, output, "stream_sales_enrichment")
    table = SectionedTable(
        spark, f"{output_dir}/enriched_sales", section_by_period("date", period)
    )

    def process_batch(sales: DataFrame, batch_id: int) -> None:
        existing_ids = table.matching(sales, ["date", "id"]).select("id")
        new_sales = sales.distinct().join(existing_ids, "id", "left_anti")
        joined = (
            new_sales.join(tables.transactions, STORE_DAY_KEY, "left")
            .join(tables.items, ITEM, "left")
            .join(tables.oil, "date", "left")
        )
        enriched = with_store_holidays(
            joined, tables.stores, tables.holidays, tables.country
        )
        columns = [*sales.columns, *SALE_CONTEXT, *LOCALE_FLAGS.values()]
        table.append(enriched.select(*columns), batch_id)

    return run_incremental_stream(
        table, tables.stream("daily_sales", files_per_batch), process_batch, interval
    )


def stream_weekly_item_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    period: str = "month",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate sales by store, item and week into ``weekly_sales``, including late data."""
    tables = Tables.of(spark, source)
    output_dir = output_folder(spark, output, "stream_weekly_item_sales")
    table = SectionedTable(
        spark,
        f"{output_dir}/weekly_sales",
        section_by_period(WEEK, period),
        SERIES_WEEK_KEY,
    )

    def process_batch(sales: DataFrame, batch_id: int) -> None:
        totals = weekly_demand(sales, tables.holidays)
        if table.exists():
            totals = checkpoint(totals)
            grouped = (
                table.matching(totals, SERIES_WEEK_KEY)
                .unionByName(totals)
                .groupBy(*SERIES_WEEK_KEY)
            )
            totals = grouped.agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum("unit_sales").alias("unit_sales"),
                F.bool_or("onpromotion").alias("onpromotion"),
            )
        table.upsert(totals, batch_id)

    return run_incremental_stream(
        table, tables.stream("daily_sales", files_per_batch), process_batch, interval
    )

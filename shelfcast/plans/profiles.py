"""Jobs that profile the daily table and the weekly panel before model training.

The daily table is never materialized. Each column is aggregated at the grain with the fewest rows
(day, item or sale), with each row weighted by the number of daily rows it represents.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_WEEK_KEY, ITEM, LABEL, OIL_PRICE, SERIES_KEY, STORE
from shelfcast.operators import cohorts, daily, grid, profile
from shelfcast.operators.joins import join_lookup, union_all
from shelfcast.operators.ordering import top_per_key
from shelfcast.plans.features import feature_panel
from shelfcast.runtime import checkpoint, output_folder
from shelfcast.sources.stored import StoredTable, write_tables
from shelfcast.sources.tables import Source, Tables

DAY_COLUMNS = [
    "date",
    *daily.HOLIDAY_TEXT,
    "transferred",
    OIL_PRICE,
    "transactions",
    "city",
    "state",
]
ITEM_COLUMNS = [ITEM, "family", "class", "perishable"]
SALE_COLUMNS = ["id", "unit_sales", "onpromotion"]

PROFILED_COLUMNS = [*SALE_COLUMNS, *ITEM_COLUMNS, *DAY_COLUMNS]
DENSITY_COLUMNS = ["unit_sales", OIL_PRICE, "class", "perishable", "transactions"]
COUNTED_COLUMNS = [
    name
    for name in PROFILED_COLUMNS
    if name not in ("id", "unit_sales", OIL_PRICE, "transactions")
]


def _daily_value_counts(
    tables: Tables, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    grains = [
        (daily.daily_table_by_day(tables, columns), DAY_COLUMNS),
        (daily.daily_table_by_item(tables), ITEM_COLUMNS),
        (daily.daily_table_by_sale(tables), SALE_COLUMNS),
    ]
    return union_all(
        profile.count_values(
            df, [name for name in grain_cols if name in columns], group_cols
        )
        for df, grain_cols in grains
    )


def _ranked_value_counts(value_counts: DataFrame) -> DataFrame:
    # The item catalog stores the boolean perishable flag as a number.
    value_expr = "if(column_name = 'perishable', string(value_text != '0'), value_text) AS value_text"
    categorical_counts = value_counts.where(F.col("column_name").isin(COUNTED_COLUMNS))
    grouped = categorical_counts.groupBy("column_name", "is_null", F.expr(value_expr))
    return profile.rank_value_counts(grouped.agg(F.sum("n_rows").alias("n_rows")))


def daily_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return ranked value counts for the daily table's thirteen categorical columns."""
    return _ranked_value_counts(
        checkpoint(_daily_value_counts(Tables.of(spark, source), COUNTED_COLUMNS))
    )


def daily_density(spark: SparkSession, source: Source) -> DataFrame:
    """Return plot-ready density curves for the daily table's five numeric columns."""
    value_counts = _daily_value_counts(Tables.of(spark, source), DENSITY_COLUMNS).drop(
        "value_text"
    )
    return profile.density_curves(
        checkpoint(value_counts), "column_name", "value_number"
    )


def item_frequency_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return summary statistics of the number of daily rows per item, for each store."""
    frequencies = daily.item_frequencies(Tables.of(spark, source))
    return frequencies.groupBy(STORE).agg(
        F.count("*").alias("n_items"), *profile.describe("n_rows", "freq")
    )


def daily_profile_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run all daily table profiles and return column statistics per store.

    Writes ``column_profile`` (the result plus each column's data type), ``daily_value_counts``,
    ``item_frequency_stats`` and ``daily_density``.
    """
    tables = Tables.of(spark, source)
    date_ranges = tables.sales.groupBy(STORE).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    column_types = F.create_map(*map(F.lit, chain(*daily.daily_table(tables).dtypes)))
    column_profile = (
        profile.summarise_columns(
            _daily_value_counts(tables, PROFILED_COLUMNS, [STORE]), [STORE]
        )
        .join(date_ranges, STORE)
        .withColumn("column_type", column_types[F.col("column_name")])
    )
    reports = {
        "column_profile": column_profile,
        "daily_value_counts": daily_value_counts(spark, tables),
        "item_frequency_stats": item_frequency_stats(spark, tables),
        "daily_density": daily_density(spark, tables),
    }
    saved_reports = write_tables(
        output_folder(spark, output, "daily_profile_report"), reports
    )
    return saved_reports["column_profile"].drop("column_type")


def item_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the labelled weeks followed by a sale, for each store and item."""
    tables = Tables.of(spark, source)
    totals = cohorts.with_order_total(grid.order_histories(tables.sales))
    return (
        totals.selectExpr(*SERIES_KEY, "bigint(n_weeks - 1) AS n_weeks", "order_total")
        .join(tables.items, ITEM, "left")
        .select(*SERIES_KEY, "family", "n_weeks", "order_total")
    )


def _family_density_curves(totals: DataFrame) -> DataFrame:
    value_counts = totals.groupBy("family", "order_total").agg(
        F.count("*").alias("n_rows")
    )
    return profile.density_curves(checkpoint(value_counts), "family", "order_total")


def family_density(spark: SparkSession, source: Source) -> DataFrame:
    """Return the density curve of item order totals for each product family."""
    return _family_density_curves(item_order_totals(spark, source))


def panel_profile_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Profile the panel and return its size and order total distribution per store.

    Writes ``store_profile`` (the result), ``store_families``, ``item_order_totals`` and
    ``family_density``.
    """
    folder = output_folder(spark, output, "panel_profile_report")
    totals = item_order_totals(spark, source)
    totals = StoredTable(spark, f"{folder}/item_order_totals").replace(totals)
    families = totals.select(STORE, "family").dropna().distinct()
    store_profile = totals.groupBy(STORE).agg(
        F.sum("n_weeks").alias("n_rows"),
        F.max("n_weeks").alias("n_weeks"),
        F.count("*").alias("n_items"),
        F.count_distinct("family").alias("n_families"),
        *profile.describe("order_total", "total", percents=(25, 30, 50, 70, 75)),
    )
    reports = {
        "store_profile": store_profile,
        "store_families": families,
        "family_density": _family_density_curves(totals),
    }
    return write_tables(folder, reports)["store_profile"]


def quantile_cohort_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Return labelled rows for each store's mid-quantile items, which are hard to forecast."""
    histories = cohorts.filter_quantile_range(
        grid.order_histories(Tables.of(spark, source).sales)
    )
    cohort_cols = ["order_total", "band_low", "band_high"]
    return grid.labelled_cells(histories).select(
        *SERIES_WEEK_KEY, "ordered", LABEL, *cohort_cols
    )


def panel_null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls and affected stores for each column of the feature panel."""
    null_counts = profile.null_profile(feature_panel(spark, source), STORE)
    return null_counts.withColumnRenamed("groups_affected", "stores_affected")


def top_items(spark: SparkSession, source: Source, n_items: int = 20) -> DataFrame:
    """Return each store's top ``n_items`` items, ranked by number of days with a sale."""
    tables = Tables.of(spark, source)
    order_by = [F.desc("sale_days"), F.col(ITEM)]
    ranked = top_per_key(
        cohorts.sale_days(tables.sales), [STORE], order_by, n_items, "item_rank"
    )
    return ranked.join(tables.items, ITEM, "left").select(
        *SERIES_KEY, "item_rank", "sale_days", "first_date", "last_date", "family"
    )


def family_sales_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by store and product family, with each family's share of the store's rows."""
    tables = Tables.of(spark, source)
    item_sales = tables.sales.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if("onpromotion").alias("promoted_rows"),
        F.sum(F.coalesce("unit_sales", F.lit(0.0))).alias("unit_sales"),
    )
    family_sales = (
        item_sales.join(tables.items, ITEM, "left")
        .groupBy(STORE, F.coalesce("family", F.lit("UNKNOWN")).alias("family"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_items"),
            F.sum("promoted_rows").alias("promoted_rows"),
            F.sum("unit_sales").alias("unit_sales"),
        )
    )
    with_totals = join_lookup(
        family_sales, tables.sales.groupBy(STORE).count(), [STORE]
    )
    return with_totals.select(
        *family_sales.columns, F.expr("n_rows / count AS row_share")
    )

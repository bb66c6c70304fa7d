"""Streaming jobs that maintain the latest demand features and forecast for each item."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    SERIES_WEEK_KEY,
    DEMAND_COLUMNS,
    ROLLING_WEEKS,
    SERIES_KEY,
    STORE,
    rolling_column_name,
)
from shelfcast.functions.calendar import week_start
from shelfcast.models.base import FORECAST_KEY
from shelfcast.models.logistic import Logistic, LogisticModel
from shelfcast.operators import grid
from shelfcast.operators.item_weeks import weekly_demand
from shelfcast.runtime import checkpoint, output_folder
from shelfcast.sources.stored import (
    HASH_SECTIONS,
    SectionedTable,
    StoredTable,
    section_by_hash,
)
from shelfcast.sources.tables import Source, Tables
from shelfcast.streaming.runner import FILES_PER_BATCH, run_incremental_stream

ORDER_INPUTS = [
    "ordered",
    *(rolling_column_name("ordered", weeks) for weeks in ROLLING_WEEKS),
]


def _latest_cells(item_weeks: DataFrame) -> DataFrame:
    """Return each item's row for its store's latest week, with ``recent`` sales as update state.

    A store's calendar only grows, so a week that has left the rolling window never re-enters it.
    The state therefore only needs each item's last few weeks with a sale.
    """
    recent_df = grid.recent_histories(
        grid.item_histories(item_weeks), max(ROLLING_WEEKS)
    )
    measure_cols = [
        name for name in DEMAND_COLUMNS if name in ("ordered", *item_weeks.columns)
    ]
    rolling_means = grid.rolling_means(measure_cols)
    latest_df = grid.cells(recent_df, rolling_means).where(grid.is_last_week())
    return latest_df.select(*SERIES_WEEK_KEY, *measure_cols, *rolling_means, "recent")


def _upsert_latest_cells(
    sales: DataFrame,
    table: SectionedTable,
    aggregate_weekly: Callable[[DataFrame], DataFrame],
    postprocess: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> DataFrame:
    """Upsert each item's latest-week row into ``table`` for every micro-batch of ``sales``.

    ``aggregate_weekly`` aggregates a batch by item and week, including ``unit_sales`` if it should
    be stored. A new week updates every item in the store. Within a week, only items with new sales
    are written.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        weekly_df = aggregate_weekly(batch_df)
        if not table.exists():
            table.upsert(postprocess(_latest_cells(weekly_df)), batch_id)
            return
        existing_df = checkpoint(
            table.matching(batch_df.select(STORE).distinct(), [STORE])
        )
        history_df = existing_df.select(*SERIES_KEY, F.inline("recent")).select(
            weekly_df.columns
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in weekly_df.columns
            if name not in SERIES_WEEK_KEY
        ]
        merged_df = (
            history_df.union(weekly_df)
            .groupBy(*SERIES_WEEK_KEY)
            .agg(F.count("*"), *sum_exprs)
        )
        table.upsert(
            postprocess(_latest_cells(merged_df.select(weekly_df.columns))).subtract(
                existing_df
            ),
            batch_id,
        )

    return run_incremental_stream(table, sales, upsert_batch, interval).drop("recent")


def stream_current_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_sections: int = HASH_SECTIONS,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``current_features``: item demand and rolling means for each store's latest week."""
    output_dir = output_folder(spark, output, "stream_current_features")
    path = f"{output_dir}/current_features"
    tables = Tables.of(spark, source)
    return _upsert_latest_cells(
        tables.stream("daily_sales", files_per_batch),
        SectionedTable(spark, path, section_by_hash(STORE, n_sections), SERIES_KEY),
        lambda sales: weekly_demand(sales, tables.holidays).select(
            *SERIES_WEEK_KEY, "unit_sales"
        ),
        lambda df: df,
        interval,
    )


def stream_order_scoring(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_sections: int = HASH_SECTIONS,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``order_scores``: each item's probability of selling in its store's next week.

    The first run fits a logistic regression on the available sales and saves it as ``model``. The
    stream and all later runs score with the saved model.
    """
    tables = Tables.of(spark, source)
    output_dir = output_folder(spark, output, "stream_order_scoring")
    if not StoredTable(spark, f"{output_dir}/model").exists():
        histories = grid.order_histories(tables.sales)
        labelled_df = grid.labelled_cells(histories, grid.rolling_means(["ordered"]))
        train_df = checkpoint(labelled_df.select(*FORECAST_KEY, *ORDER_INPUTS))
        Logistic().fit(train_df, ORDER_INPUTS).save(spark, f"{output_dir}/model")
    model = LogisticModel.load(spark, f"{output_dir}/model")
    return _upsert_latest_cells(
        tables.stream("daily_sales", files_per_batch),
        SectionedTable(
            spark,
            f"{output_dir}/order_scores",
            section_by_hash(STORE, n_sections),
            SERIES_KEY,
        ),
        lambda sales: sales.select(*SERIES_KEY, week_start()).distinct(),
        lambda df: model.forecast(df, keep=df.columns),
        interval,
    )

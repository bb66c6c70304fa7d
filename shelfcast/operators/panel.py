"""The feature panel: one row (cell) per store, item and trading week, with all model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    SERIES_WEEK_KEY,
    LABEL,
    FEATURE_COLUMNS,
    OIL_PRICE,
    PANEL_COLUMNS,
    PANEL_LABEL,
    SERIES_KEY,
    STORE,
    STORE_DAY_KEY,
    STORE_WEEK_KEY,
    WEEK,
)
from shelfcast.functions.calendar import seasonal_terms
from shelfcast.operators import grid, store_weeks
from shelfcast.operators.holidays import holiday_entry_flags
from shelfcast.operators.item_weeks import roll_up_daily_rows, weekly_demand_and_traffic
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.layout import StorePartitioning
from shelfcast.operators.ordering import BLOCK
from shelfcast.operators.traffic import TRAFFIC, fill_traffic, materialise_histories
from shelfcast.operators.weather import fill_gaps, with_weather
from shelfcast.runtime import checkpoint, run_concurrently, task_count
from shelfcast.sources.tables import HOME_COUNTRY, Source, Tables

CELL_ID_COLUMNS = [*SERIES_WEEK_KEY, "week_no", "n_weeks", LABEL]
PANEL_TABLES = (
    *("daily_sales", "holiday_events", "oil_prices", "item_catalog"),
    *("store_transactions", "stores", "city_weather"),
)


def _with_oil_and_holidays(days: DataFrame, tables: Tables) -> DataFrame:
    days = store_weeks.with_store_holidays(
        days, tables.stores, tables.holidays, tables.country
    )
    return store_weeks.with_oil_price(days, tables.oil)


def weekly_oil_and_holidays(tables: Tables) -> DataFrame:
    """Return the mean oil price and holiday flags per store and trading week."""
    days = store_weeks.trading_days(tables.sales, tables.holidays)
    return store_weeks.roll_up_days(_with_oil_and_holidays(days, tables))


def _store_week_features(
    days: DataFrame, stores: DataFrame, weather: DataFrame
) -> DataFrame:
    weeks = store_weeks.roll_up_days(days).join(
        stores.select(STORE, "city"), STORE, "left"
    )
    feature_exprs = (
        store_weeks.oil_history()
        | store_weeks.lagged_holiday_flags()
        | seasonal_terms()
    )
    return (
        fill_gaps(with_weather(weeks, weather))
        .withColumns(feature_exprs)
        .drop("city", "is_last_week")
    )


def _estimate_roll_up_partitions(days: DataFrame) -> int:
    """Estimate the partition count from the number of sales rows.

    Sales compress so well that partitions sized by bytes would hold millions of rows and spill.
    """
    return task_count(days.sparkSession, days.agg(F.sum("n_rows")).first()[0] or 0)


def _item_histories(
    item_weeks: DataFrame, days: DataFrame, items: DataFrame, n_partitions: int
) -> DataFrame:
    """Build dense item histories with their item attributes.

    The result is repartitioned by series, as a shuffle join leaves a large store in one partition.
    """
    histories = grid.item_histories(item_weeks, store_weeks.trading_weeks(days))
    enriched = join_lookup(
        histories, items, [k for k in SERIES_KEY if k in items.columns]
    )
    return grid.densify(enriched.repartition(n_partitions, *SERIES_KEY))


def _with_week_features(
    cells: DataFrame, weeks: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add store-week features by joining on store, then looking up each cell's week by index.

    Both sides are already partitioned by store, so the join needs no shuffle.
    """
    sorted_weeks = F.sort_array(F.collect_list(F.struct(WEEK, *features))).alias(
        "calendar"
    )
    joined = cells.join(
        weeks.groupBy(STORE).agg(sorted_weeks).hint("merge"), STORE, "left"
    )
    return joined.withColumns(
        {name: F.expr(f"get(calendar, week_no).{name}") for name in features}
    )


@dataclass(frozen=True)
class Panel:
    """A compact representation of the panel that generates rows and columns on demand.

    Most columns are time-shifted item values, or are constant within a store and week.
    ``histories`` (one row per store and item) and ``store_weeks`` hold each value once, in a
    fraction of the space, and generating cells from them is faster than reading materialised ones.
    Two panels have the same ``origin`` only if they are known to contain the same cells.
    """

    histories: DataFrame
    store_weeks: DataFrame
    week_conditions: Sequence[Column] = ()
    cell_conditions: Sequence[Column] = ()
    origin: str = field(default_factory=lambda: uuid4().hex)
    layout: StorePartitioning | None = None

    @staticmethod
    def of(spark: SparkSession, source: "PanelSource") -> "Panel":
        """Return ``source`` if it is already a panel; otherwise build one from its raw tables."""
        return (
            source
            if isinstance(source, Panel)
            else Panel.build(Tables.of(spark, source))
        )

    @classmethod
    def build(cls, tables: Tables, dedupe_holidays: bool = False) -> Self:
        """Build the panel from raw tables. Sales are scanned twice, first just for trading days."""
        tables.open(
            "sales", "holidays", "transactions", "items", "oil", "stores", "weather"
        )
        sales, holidays = tables.sales, tables.holidays
        days = checkpoint(store_weeks.trading_days(sales, holidays, dedupe_holidays))
        n_partitions = _estimate_roll_up_partitions(days)
        transactions = tables.transactions
        item_weeks = weekly_demand_and_traffic(
            sales, holidays, transactions, dedupe_holidays, n_partitions
        )
        item_weeks = item_weeks.repartition(n_partitions, *SERIES_KEY)
        return cls._kept(
            _item_histories(item_weeks, days, tables.items.drop("class"), n_partitions),
            _store_week_features(
                _with_oil_and_holidays(days, tables), tables.stores, tables.weather
            ),
        )

    @classmethod
    def from_daily(
        cls, daily: DataFrame, weather: DataFrame, country: str = HOME_COUNTRY
    ) -> Self:
        """Build the panel from a DataFrame with the daily table's schema, counting each row once.

        Conflicting values for a store's city, or for an item's family or perishability within a
        store, are resolved by taking the maximum.
        """
        daily = daily.withColumns(
            {c: F.expr(f"nanvl({c}, NULL)") for c in ("unit_sales", OIL_PRICE)}
        )
        flags = [
            F.max(value).alias(name)
            for name, value in holiday_entry_flags(country).items()
        ]
        days = daily.groupBy(*STORE_DAY_KEY, OIL_PRICE, "city").agg(
            F.count("*").alias("n_rows"), *flags
        )
        days = checkpoint(days)
        stores = days.groupBy(STORE).agg(F.max("city").alias("city"))
        item_aggs = [F.max(name).alias(name) for name in ("family", "perishable")]
        # Deduplicate first, because max() on strings uses a sort-based aggregation.
        item_attrs = daily.select(*SERIES_KEY, "family", "perishable").distinct()
        items = item_attrs.groupBy(*SERIES_KEY).agg(*item_aggs)
        n_partitions = _estimate_roll_up_partitions(days)
        item_weeks = roll_up_daily_rows(
            daily.repartition(n_partitions, *SERIES_KEY), F.lit(1)
        )
        return cls._kept(
            _item_histories(item_weeks, days, items, n_partitions),
            _store_week_features(store_weeks.impute_oil_price(days), stores, weather),
        )

    @classmethod
    def _kept(cls, histories: DataFrame, weeks: DataFrame) -> Self:
        jobs = [lambda: materialise_histories(histories), lambda: checkpoint(weeks)]
        materialised = run_concurrently(histories.sparkSession, jobs)
        return cls(*materialised, layout=StorePartitioning.of(*materialised))

    @property
    def spark(self) -> SparkSession:
        """The panel's Spark session."""
        return self.histories.sparkSession

    def where(self, condition: Column) -> Self:
        """Filter weeks by a condition on store, week, ``week_no`` and ``n_weeks``."""
        return self._narrowed(week_conditions=[*self.week_conditions, condition])

    def where_cells(self, condition: Column) -> Self:
        """Filter like :meth:`where`, but also allow conditions on items.

        The filter runs after traffic imputation, so excluded items still supply fill values.
        """
        return self._narrowed(cell_conditions=[*self.cell_conditions, condition])

    def of_stores(self, stores: DataFrame) -> Self:
        """Filter the panel to the stores listed in ``stores``."""
        return self._narrowed(
            histories=join_lookup(self.histories, stores, [STORE], "left_semi")
        )

    def cells(self, features: Sequence[str] = ()) -> DataFrame:
        """Return the cells with their keys, ``week_no``, ``n_weeks``, ``label`` and ``features``.

        Item-level features need no shuffle. For traffic imputation and store-week features,
        histories are partitioned by store and expanded into cells within each partition. Only the
        cells of stores too large for one partition are shuffled, once, by store and week.
        """
        week_features = [
            name
            for name in dict.fromkeys(self._shared(features))
            if name not in STORE_WEEK_KEY
        ]
        weeks = self.store_weeks.selectExpr(*STORE_WEEK_KEY, *week_features)
        columns = list(dict.fromkeys([*CELL_ID_COLUMNS, *features]))
        layout = self.layout

        def build_cells_by_week(histories: DataFrame, weeks: DataFrame) -> DataFrame:
            df = self._item_cells(histories, features)
            return (
                df.join(weeks, STORE_WEEK_KEY, "left") if week_features else df
            ).selectExpr(*columns)

        if layout is None or not (
            week_features or any(name in TRAFFIC for name in features)
        ):
            return build_cells_by_week(self.histories, weeks)
        df = self._item_cells(layout.whole_stores(self.histories.drop(BLOCK)), features)
        if week_features:
            df = _with_week_features(df, layout.whole_stores(weeks), week_features)
        df = df.selectExpr(*columns)
        if layout.spread is None:
            return df
        return build_cells_by_week(
            *map(layout.spread_stores, (self.histories, weeks))
        ).unionByName(df)

    def table(self) -> DataFrame:
        """Return the cells with all 91 columns."""
        cells = self.cells([*FEATURE_COLUMNS, "family"])
        return cells.withColumnRenamed(LABEL, PANEL_LABEL).selectExpr(*PANEL_COLUMNS)

    def by_grain(self, features: Sequence[str]) -> list[tuple[DataFrame, list[str]]]:
        """Group features by grain, pairing each group with its values and labels at that grain.

        Store-week features have one row per store, week and label; ``n_rows`` is its cell count.
        """
        feature_groups = [
            self._own(features),
            [name for name in features if name in TRAFFIC],
        ]
        datasets = [(self.cells(group), group) for group in feature_groups if group]
        if week_features := self._shared(features):
            counts = (
                self.cells()
                .groupBy(*STORE_WEEK_KEY, LABEL)
                .agg(F.expr("count(*) AS n_rows"))
            )
            datasets.append(
                (counts.join(self.store_weeks, STORE_WEEK_KEY, "left"), week_features)
            )
        return datasets

    def _item_cells(self, histories: DataFrame, features: Sequence[str]) -> DataFrame:
        feature_exprs = grid.lags() | grid.rolling_means()
        df = grid.cells(
            histories, {c: feature_exprs[c] for c in features if c in feature_exprs}
        )
        df = reduce(DataFrame.where, self.week_conditions, df)
        if any(name in TRAFFIC for name in features):
            df = fill_traffic(df)
        return reduce(DataFrame.where, self.cell_conditions, df)

    def _narrowed(self, **changes: object) -> Self:
        return replace(self, origin=uuid4().hex, **changes)

    def _shared(self, features: Sequence[str]) -> list[str]:
        return [name for name in features if name in self.store_weeks.columns]

    def _own(self, features: Sequence[str]) -> list[str]:
        return [
            name
            for name in features
            if name not in (*self.store_weeks.columns, *TRAFFIC)
        ]


# Input to a model job: the raw tables, or a panel that is already built or persisted.
PanelSource = Source | Panel


def source_fingerprint(spark: SparkSession, source: PanelSource) -> str:
    """Return a fingerprint that changes whenever the panel for ``source`` may have changed."""
    if isinstance(source, Panel):
        return source.origin
    return Tables.of(spark, source).stamp(*PANEL_TABLES)

"""Tests for feature panel invariants and hand-computed values on a small dataset."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast import Tables
from shelfcast.columns import FEATURE_COLUMNS, PANEL_COLUMNS, WEATHER_COLUMNS
from shelfcast.functions.calendar import (
    week_start_sql,
    seasonal_terms,
    week_index_sql,
    week_start,
)
from shelfcast.operators import grid, traffic, weather
from shelfcast.operators.ordering import BLOCK
from shelfcast.operators.panel import Panel
from shelfcast.plans.features import feature_panel
from shelfcast.plans.features_sql import FEATURE_PANEL
from tests import made_up
from tests.compare import assert_matches_sql
from tests.made_up import date_at_offset


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    """Two items over four trading weeks, with a closed week and two holidays on the first day."""
    days = [date(2020, 12, d) for d in (21, 27, 28)] + [
        date(2021, 1, d) for d in (11, 18)
    ]
    sales = zip(days, (10, 10, 20, 10, 20), (2.0, 3.0, 4.0, -1.0, 5.0), strict=True)
    source = made_up.write_tables(
        tmp_path_factory.mktemp("tiny"),
        daily_sales=[
            (n, d, 1, item, units, None) for n, (d, item, units) in enumerate(sales)
        ],
        holiday_events=[
            (days[0], "Holiday", "Local", "Alpha", "Fair", False),
            (days[0], "Event", "Local", "Beta", "Race", False),
        ],
        oil_prices=[(days[0], 40.0), (days[2], 50.0), (days[3], None), (days[4], 60.0)],
        item_catalog=[(10, "A", 1, 0), (20, "B", 1, 1)],
        store_transactions=[(days[0], 1, 100), (days[1], 1, 50), (days[2], 1, 70)],
        stores=[(1, "Alpha", "North", "A", 1)],
        city_weather=[
            ("Alpha", days[2], "Sunny", 70.0, None, 0.0),
            ("Alpha", days[4], "Foggy", None, 30.0, 0.0),
        ],
    )
    return Tables(spark, source)


def test_panel_matches_hand_computed_values(spark, tiny):
    panel = (
        feature_panel(spark, tiny).toPandas().sort_values(["item_nbr", "week_start"])
    )
    assert list(panel.columns) == PANEL_COLUMNS
    assert (len(PANEL_COLUMNS), len(FEATURE_COLUMNS)) == (91, 87)
    expected = {
        "week_number": [52, 53, 2] * 2,
        "unit_sales": [7, 0, -1, 0, 4, 0],
        "ordered": [1, 0, 1, 0, 1, 0],
        "transactions": [250, 70, 0] * 2,
        "dcoilwtico": [125 / 3, 50, 45] * 2,
        "local_holiday": [1, 0, 0] * 2,
        "holiday_event": [0] * 6,
        "holiday_holiday_lag_1": [0, 1, 0] * 2,
        "unit_sales_lag_1": [0, 7, 0, 0, 0, 4],
        "unit_sales_rolling_mean_4": [7, 3.5, 2, 0, 2, 4 / 3],
        "max_temp_max": [70] * 6,
        "ordered_next_week": [0, 1, 0, 1, 0, 1],
    }
    for name, values in expected.items():
        assert list(panel[name]) == pytest.approx(values), name
    assert list(panel.family) == list("AAABBB")
    assert panel.min_temp_min.isna().all()


def test_dedupe_holidays_counts_each_date_once(spark, tiny):
    first_row = (
        feature_panel(spark, tiny, dedupe_holidays=True)
        .sort("item_nbr", "week_start")
        .first()
    )
    assert (first_row.unit_sales, first_row.transactions, first_row.dcoilwtico) == (
        5,
        150,
        45,
    )


def test_last_week_has_features_but_no_label(tiny):
    features = ["unit_sales_lag_1", "max_temp_max", "min_temp_min"]
    last_week_df = Panel.build(tiny).where(grid.is_last_week()).cells(features)
    rows = last_week_df.select("item_nbr", "label", *features).collect()
    assert sorted(rows) == [(10, None, -1, 70, 30), (20, None, 0, 70, 30)]


def test_filtered_out_items_still_contribute_traffic(tiny):
    cells_df = (
        Panel.build(tiny).where_cells(F.col("item_nbr") == 20).cells(["transactions"])
    )
    assert [row.transactions for row in cells_df.sort("week_start").collect()] == [
        250,
        70,
        0,
        0,
    ]


def test_single_store_panel_matches_filtered_full_panel(spark, awkward_chain):
    single_store_df = feature_panel(
        spark, Tables(spark, awkward_chain, only_stores=[2])
    )
    assert_matches_sql(
        single_store_df, awkward_chain, f"FROM ({FEATURE_PANEL}) WHERE store_nbr = 2"
    )


def test_traffic_is_filled_in_blocks_when_store_exceeds_window_limit(
    spark, awkward_chain, many_tasks, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "15"})
    monkeypatch.setattr(traffic, "MAX_ITEMS_PER_WINDOW", 3)
    histories_df = Panel.build(Tables(spark, awkward_chain)).histories
    assert histories_df.where("store_nbr = 13").select(BLOCK).distinct().count() > 2
    assert_matches_sql(
        feature_panel(spark, awkward_chain), awkward_chain, FEATURE_PANEL
    )


def test_weather_without_city_column_applies_to_all_cities(spark):
    readings = [
        ("Partly Cloudy", 70.0, 50.0),
        ("Foggy", 60.0, None),
        ("Rain", 65.0, 40.0),
    ]
    daily_weather_df = spark.createDataFrame(
        [(date_at_offset(n), *reading) for n, reading in enumerate(readings)],
        "date date, phrase string, max_temp double, min_temp double",
    )
    city_weeks_df = spark.createDataFrame(
        [("A", date_at_offset(0)), (None, date_at_offset(0))],
        "city string, week_start date",
    )
    actual = (
        weather.with_weather(city_weeks_df, daily_weather_df)
        .select(*WEATHER_COLUMNS)
        .collect()
    )
    assert actual == [(70, 65, 40, 45, 1, 1, 0)] * 2


def test_week_arithmetic_is_correct_before_and_after_epoch(spark):
    dates_df = spark.range(-800, 800).selectExpr("date_from_unix_date(int(id)) AS date")
    monday = F.trunc("date", "week")
    monday_from_index = F.expr(week_start_sql(week_index_sql("date")))
    assert dates_df.where(
        (week_start() != monday) | (monday_from_index != monday)
    ).isEmpty()


def test_annual_sine_term_is_exactly_zero_at_mid_year(spark):
    weeks_df = spark.createDataFrame([(date(2021, 6, 28),)], "week_start date")
    row = weeks_df.withColumns(seasonal_terms()).first()
    assert (row.week_number, row.sin_2_pi, row.cos_2_pi, row.sin_1_pi) == (26, 0, -1, 1)

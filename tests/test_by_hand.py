"""Job tests on a small dataset, with expected values computed independently of the library."""

from statistics import NormalDist, fmean, stdev

import pyarrow.parquet as pq
import pytest

from shelfcast import StoredTable
from shelfcast.plans import baselines, daily, features, profiles, profiles_sql, weather
from tests import made_up
from tests.compare import assert_matches_sql
from tests.made_up import date_at_offset

# Weekly flags per item for a single store: "1" means one unit is sold on that week's Monday.
WEEKLY_SALES_FLAGS = {1: "111111111", 2: "101010101", 3: "110001011", 4: "100000000"}
SALES = [
    (10 * item + week, date_at_offset(7 * week), 1, item, 1.0, False)
    for item, flags in WEEKLY_SALES_FLAGS.items()
    for week, flag in enumerate(flags)
    if flag == "1"
]
HOLIDAY_TYPES = ["Additional", "Bridge", "Event", "Holiday", "Transfer", "Work Day"]
HOLIDAY_LOCALES = [
    ("Local", "Port"),
    ("Regional", "Coast"),
    ("National", "Tavorenia"),
] * 2
TABLES = {
    "daily_sales": SALES,
    "holiday_events": [
        *(
            (date_at_offset(7 * n), holiday_type, *HOLIDAY_LOCALES[n], "", False)
            for n, holiday_type in enumerate(HOLIDAY_TYPES)
        ),
        (date_at_offset(0), "Event", "Local", "Coast", "", True),
    ],
    "item_catalog": [(1, "A", 5, 1), (2, "A", 5, 0), (3, "B", 5, None)],
    "stores": [(1, "Port", "Coast", "A", 1)],
    "oil_prices": [
        (date_at_offset(0), 40.0),
        (date_at_offset(7), None),
        (date_at_offset(14), 50.0),
    ],
    "store_transactions": [(date_at_offset(0), 1, 10), (date_at_offset(7), 1, None)],
    "city_weather": [
        ("Port", date_at_offset(7 * week), "Rain", 1.0, 1.0, 0.0)
        for week in (0, 3, 3, 6, 8)
    ],
}


@pytest.fixture
def only(tmp_path):
    """Return a function that writes only the named tables and any overrides to a temp directory."""

    def write(*names, **overrides):
        for name, rows in ({name: TABLES[name] for name in names} | overrides).items():
            made_up.write_rows(tmp_path / f"{name}.parquet", name, rows)
        return str(tmp_path)

    return write


def assert_matches_gaussian_kde(rows, values):
    bandwidth = stdev(values) * len(values) ** -0.2
    low = min(values) - 3 * bandwidth
    high = max(values) + 3 * bandwidth
    assert [row.point_no for row in sorted(rows)] == list(range(200))
    for row in rows:
        x = low + (high - low) * row.point_no / 199
        expected = fmean(NormalDist(value, bandwidth).pdf(x) for value in values)
        assert (row.x, row.density) == pytest.approx((x, expected))


def test_holidays_set_locale_and_type_flags(spark, only):
    source = only("daily_sales", "holiday_events", "stores")
    rows = daily.store_holiday_flags(spark, source).collect()
    assert [
        [n for n, v in row.asDict().items() if v == 1][1:] for row in sorted(rows)
    ] == [
        ["local_holiday", "holiday_additional"],
        ["regional_holiday", "holiday_bridge"],
        ["national_holiday", "holiday_event"],
        ["local_holiday", "holiday_holiday"],
        ["regional_holiday", "holiday_transfer"],
        ["national_holiday", "holiday_work_day"],
        *[[]] * 3,
    ]


def test_weekly_weather_counts_days_by_phrase_category(spark, only):
    phrases = [
        "Tornado",
        "Foggy",
        "Scattered Showers",
        "Bad Weather",
        "Cloudy",
        "Mostly Cloudy",
    ]
    phrases += ["Partly Cloudy", "Sunny", "Mostly Sunny", "sunny", "Rain"]
    weather_rows = [
        ("Port", date_at_offset(n % 7), phrase, 60.0 + n, None, 0.0)
        for n, phrase in enumerate(phrases)
    ]
    [week] = weather.weekly_weather(spark, only(city_weather=weather_rows)).collect()
    assert week[:6] == ("Port", date_at_offset(0), 70, 65, None, None)
    assert (week.bad_weather_days, week.cloudy_days, week.sunny_days) == (4, 3, 2)


def test_panel_row_has_expected_lag_rolling_and_seasonal_features(spark, only):
    sales = [
        (week, date_at_offset(7 * week), 1, 1, float(week), False) for week in range(27)
    ]
    panel_df = features.feature_panel(spark, only(*TABLES, daily_sales=sales))
    row = panel_df.where(panel_df.week_start == date_at_offset(7 * 25)).first().asDict()
    assert len(row) == 91
    assert [row[f"unit_sales_lag_{n}"] for n in range(1, 13)] == list(range(24, 12, -1))
    assert [row[f"unit_sales_rolling_mean_{n}"] for n in (4, 8, 12)] == [
        23.5,
        21.5,
        19.5,
    ]
    fourier_terms = [
        row[f"{func}_{freq}_pi"]
        for freq in ("0_5", "1", "2", "4")
        for func in ("sin", "cos")
    ]
    assert row["week_number"] == 13
    assert fourier_terms == pytest.approx(
        [0.3826834, 0.9238795, 0.5**0.5, 0.5**0.5, 1, 0, 0, -1]
    )


def test_value_counts_duplicate_sales_on_dates_with_multiple_holidays(spark, only):
    source = only("daily_sales", "holiday_events", "item_catalog", "stores")
    counts = {
        row[:2]: row[2:] for row in profiles.daily_value_counts(spark, source).collect()
    }
    assert [counts["item_nbr", item] for item in "1234"] == [
        (10, 1),
        (6, 2),
        (6, 2),
        (2, 4),
    ]
    assert [counts["perishable", "true"], counts["city", "Port"]] == [(10, 1), (24, 1)]


def test_daily_density_matches_gaussian_kde(spark, only):
    tables = (
        "daily_sales",
        "holiday_events",
        "oil_prices",
        "item_catalog",
        "store_transactions",
    )
    rows = profiles.daily_density(spark, only(*tables)).collect()
    assert {row.column_name for row in rows} == {"dcoilwtico", "perishable"}
    assert_matches_gaussian_kde(
        [row for row in rows if row.column_name == "dcoilwtico"], [40] * 8 + [50] * 2
    )
    assert_matches_gaussian_kde(
        [row for row in rows if row.column_name == "perishable"], [1] * 10 + [0] * 6
    )


def test_panel_profile_report_and_side_outputs(spark, only, tmp_path):
    source = only("daily_sales", "item_catalog")
    [row] = profiles.panel_profile_report(spark, source, f"{tmp_path}/out").collect()
    assert row == pytest.approx(
        (1, 32, 8, 4, 2, 4, stdev([8, 4, 4, 0]), 0, 8, 3, 3.6, 4, 4.4, 5)
    )
    families, totals, densities = (
        sorted(StoredTable(spark, f"{tmp_path}/out/{name}").read().collect())
        for name in ("store_families", "item_order_totals", "family_density")
    )
    assert families == [(1, "A"), (1, "B")]
    assert [total[2:] for total in totals] == [
        ("A", 8, 8),
        ("A", 8, 4),
        ("B", 8, 4),
        (None, 8, 0),
    ]
    assert_matches_gaussian_kde(densities, [8, 4])


def test_daily_profile_report_writes_side_outputs(spark, only, tmp_path):
    source = only(*TABLES)
    profiles.daily_profile_report(spark, source, f"{tmp_path}/out")
    column_profiles = (
        StoredTable(spark, f"{tmp_path}/out/column_profile").read().collect()
    )
    assert len(column_profiles) == 17
    assert (
        1,
        "dcoilwtico",
        24,
        14,
        2,
        date_at_offset(0),
        date_at_offset(56),
        "double",
    ) in column_profiles
    for name in ("daily_value_counts", "item_frequency_stats", "daily_density"):
        output_df = StoredTable(spark, f"{tmp_path}/out/{name}").read()
        assert_matches_sql(output_df, source, getattr(profiles_sql, name.upper()))


def test_weather_coverage_reports_earliest_longest_gap(spark, only):
    coverage_df = weather.weather_coverage(
        spark, only("daily_sales", "stores", "city_weather")
    )
    assert coverage_df.collect() == [(1, "Port", 9, 4, 2, date_at_offset(7))]


def test_integrity_counts(spark, only):
    anomalous_sales = [
        SALES[0],
        (900, date_at_offset(7), 1, 1, -2.0, None),
        (901, date_at_offset(1), 2, 1, None, None),
    ]
    report_df = daily.source_integrity_report(
        spark, only(*TABLES, daily_sales=SALES + anomalous_sales)
    )
    assert sorted(report_df.collect()) == [
        (1, True, 22, 1, 1, 1, 17, 15, 5, 0, 1),
        (2, False, 1, 0, 0, 0, 1, 1, 0, 1, 0),
    ]


def test_quantile_cohort_and_persistence_baseline(spark, only, tmp_path):
    source = only("daily_sales")
    cells = profiles.quantile_cohort_panel(spark, source).collect()
    assert len(cells) == 16 and {(c.item_nbr, *c[5:]) for c in cells} == {
        (2, 4, 3.6, 4.4),
        (3, 4, 3.6, 4.4),
    }
    report = sorted(
        baselines.persistence_baseline(spark, source, f"{tmp_path}/out").collect()
    )
    assert report[1] == (1, "1", 0.25, 0.25, 0.25, 8, 0.25)
    confusion_matrix = (
        StoredTable(spark, f"{tmp_path}/out/confusion_matrix").read().collect()
    )
    assert [row.n_rows for row in sorted(confusion_matrix)] == [2, 6, 6, 2]


def test_baseline_predicts_only_items_strictly_above_mean(spark, only):
    # With one more sale of the last item, the training totals are 6, 3, 2 and 1, with a mean of 3.
    source = only(daily_sales=[*SALES, (99, date_at_offset(7), 1, 4, 1.0, False)])
    assert baselines.above_average_baseline(spark, source).collect() == [
        (1, 1, 2, 0, 3, 3, 5 / 8)
    ]


def test_weekly_cells_are_globally_sorted_across_files(
    spark, awkward_chain, many_tasks, tmp_path
):
    features.sorted_panel_head(spark, awkward_chain, str(tmp_path))
    files = sorted(tmp_path.glob("weekly_cells/v*/*.parquet"))
    keys = [
        tuple(row.values())[:3]
        for path in files
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(files) > 1 and keys == sorted(set(keys))

"""Column names and order for the weekly panel, and the constants they are derived from."""

STORE = "store_nbr"
ITEM = "item_nbr"
WEEK = "week_start"
LABEL = "label"
PANEL_LABEL = "ordered_next_week"

SERIES_KEY = [STORE, ITEM]
SERIES_WEEK_KEY = [STORE, ITEM, WEEK]
STORE_DAY_KEY = [STORE, "date"]
STORE_WEEK_KEY = [STORE, WEEK]
SALE_KEY = ["date", STORE, ITEM]

# Lookback periods for lag and rolling features, in trading weeks.
LAG_WEEKS = tuple(range(1, 13))
ROLLING_WEEKS = (4, 8, 12)

# Fourier term frequencies, in half cycles per 52 weeks: 2 is the annual cycle.
FOURIER_FREQUENCIES = (0.5, 1, 2, 4)

# Flag column for each holiday locale and holiday type.
LOCALE_FLAGS = {
    "Local": "local_holiday",
    "Regional": "regional_holiday",
    "National": "national_holiday",
}
TYPE_FLAGS = {
    "Additional": "holiday_additional",
    "Bridge": "holiday_bridge",
    "Event": "holiday_event",
    "Holiday": "holiday_holiday",
    "Transfer": "holiday_transfer",
    "Work Day": "holiday_work_day",
}
HOLIDAY_FLAGS = [*LOCALE_FLAGS.values(), *TYPE_FLAGS.values()]

# Weather condition phrases included in each weekly day count. Other phrases are ignored.
WEATHER_CONDITION_PHRASES = {
    "bad_weather_days": ("Bad Weather", "Tornado", "Foggy", "Scattered Showers"),
    "cloudy_days": ("Cloudy", "Mostly Cloudy", "Partly Cloudy"),
    "sunny_days": ("Sunny", "Mostly Sunny"),
}
WEATHER_COLUMNS = [
    "max_temp_max",
    "max_temp_avg",
    "min_temp_min",
    "min_temp_avg",
    *WEATHER_CONDITION_PHRASES,
]
WEATHER_READINGS = ["phrase", "max_temp", "min_temp", "precip_in"]

OIL_PRICE = "dcoilwtico"
DEMAND_COLUMNS = ("ordered", "unit_sales")


def lag_column_name(column: str, weeks: int) -> str:
    """Return the column name for ``column`` lagged by ``weeks`` trading weeks."""
    return f"{column}_lag_{weeks}"


def rolling_column_name(column: str, weeks: int) -> str:
    """Return the column name for the rolling mean of ``column`` over ``weeks`` trading weeks."""
    return f"{column}_rolling_mean_{weeks}"


def fourier_column_name(func_name: str, frequency: float) -> str:
    """Return a Fourier term's column name, replacing dots, which Spark parses as field access."""
    return f"{func_name}_{frequency:g}_pi".replace(".", "_")


PANEL_COLUMNS = [
    WEEK,
    ITEM,
    STORE,
    "unit_sales",
    "onpromotion",
    "transferred",
    "family",
    "perishable",
    "transactions",
    OIL_PRICE,
    *HOLIDAY_FLAGS,
    "ordered",
    *(
        lag_column_name(column, weeks)
        for column in (*DEMAND_COLUMNS, OIL_PRICE)
        for weeks in LAG_WEEKS
    ),
    *(rolling_column_name(OIL_PRICE, weeks) for weeks in ROLLING_WEEKS),
    *(lag_column_name(flag, 1) for flag in HOLIDAY_FLAGS),
    *(
        rolling_column_name(column, weeks)
        for column in DEMAND_COLUMNS
        for weeks in ROLLING_WEEKS
    ),
    "week_number",
    *(
        fourier_column_name(func, frequency)
        for frequency in FOURIER_FREQUENCIES
        for func in ("sin", "cos")
    ),
    *WEATHER_COLUMNS,
    PANEL_LABEL,
]
FEATURE_COLUMNS = [
    name for name in PANEL_COLUMNS if name not in (WEEK, ITEM, "family", PANEL_LABEL)
]
FEATURE_GROUPS = {
    "demand": [name for name in FEATURE_COLUMNS if name.startswith(DEMAND_COLUMNS)],
    "oil": [name for name in FEATURE_COLUMNS if name.startswith(OIL_PRICE)],
    "holidays": [
        name for name in FEATURE_COLUMNS if "holiday" in name or name == "transferred"
    ],
    "season": [
        name
        for name in FEATURE_COLUMNS
        if name.startswith(("week_number", "sin_", "cos_"))
    ],
    "weather": WEATHER_COLUMNS,
}

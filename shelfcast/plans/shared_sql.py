"""Shared SQL fragments for the DuckDB reference queries that tests compare job output against.

The queries are deliberately naive: they fan out rows, cross join items with weeks and run windows
over whole tables, so they share no optimizations with the Spark plans. They read the source tables
through views of the same name.
"""

import re
from collections.abc import Iterable
from itertools import product

from shelfcast.columns import (
    DEMAND_COLUMNS,
    HOLIDAY_FLAGS,
    LAG_WEEKS,
    FEATURE_COLUMNS,
    OIL_PRICE,
    PANEL_COLUMNS,
    ROLLING_WEEKS,
    WEATHER_CONDITION_PHRASES,
    TYPE_FLAGS,
    FOURIER_FREQUENCIES,
    WEATHER_COLUMNS,
    fourier_column_name,
)
from shelfcast.sources.tables import HOME_COUNTRY


def expand_template(template: str, *iterables: Iterable) -> str:
    """Format ``template`` over the Cartesian product of ``iterables`` and join with commas."""
    return ", ".join(template.format(*values) for values in product(*iterables))


def lags(*columns: str) -> str:
    """Build lag expressions over the window ``w``."""
    return expand_template(
        "coalesce(lag({0}, {1}) OVER w, 0) AS {0}_lag_{1}", columns, LAG_WEEKS
    )


def rolling_means(*columns: str) -> str:
    """Build trailing mean expressions over the window ``w``."""
    template = "avg({0}) OVER (w ROWS {1} - 1 PRECEDING) AS {0}_rolling_mean_{1}"
    return expand_template(template, columns, ROLLING_WEEKS)


def split(table: str, divisor: int) -> str:
    """Build SQL that adds ``split``, marking each series' latest ``n // divisor`` weeks as test."""
    return f"""
        SELECT *, CASE WHEN count(*) OVER series < {divisor} THEN 'test'
                       WHEN row_number() OVER (series ORDER BY week_start DESC)
                            <= count(*) OVER series // {divisor} THEN 'test'
                       ELSE 'train' END AS split
        FROM {table} WINDOW series AS (PARTITION BY store_nbr, item_nbr)"""


def week_folds(train_table: str) -> str:
    """Build SQL that emits each row once per expanding fold that uses it, with ``fold_role``."""
    return f"""
        SELECT t.*, fold::INT AS fold,
               CASE WHEN i < n - (3 - fold) * (n // 4) THEN 'train' ELSE 'validate' END AS fold_role
        FROM {train_table} t
        JOIN (SELECT week_start, row_number() OVER (ORDER BY week_start) - 1 AS i,
                     count(*) OVER () AS n
              FROM {train_table} GROUP BY week_start) USING (week_start), range(3) folds(fold)
        WHERE n >= 4 AND i < n - (2 - fold) * (n // 4)"""


def anova(long_table: str, group_by: str) -> str:
    """Build SQL for ANOVA ``f_value`` and ``f_rank`` per group and feature of long-format data."""
    return f"""
        SELECT *, row_number() OVER (
                   PARTITION BY {group_by} ORDER BY f_value DESC NULLS LAST, place DESC)::INT AS f_rank
        FROM (SELECT {group_by}, feature, place,
                     CASE WHEN min(low) = max(high) OR count(*) < 2 OR sum(n) < 3 THEN NULL
                          WHEN bool_and(low = high) THEN 'inf'::DOUBLE
                          ELSE product(n) / sum(n) * pow(max(mean) - min(mean), 2)
                               / (sum(n * variance) / (sum(n) - 2)) END AS f_value
              FROM (SELECT {group_by}, feature, place, label, count(*) AS n, favg(x) AS mean,
                           var_pop(x) AS variance, min(x) AS low, max(x) AS high
                    FROM {long_table} GROUP BY ALL)
              GROUP BY ALL)"""


def unpivot_features(table: str) -> str:
    """Build SQL that unpivots ``inputs`` into ``feature``, position ``place`` and value ``x``."""
    return f"""
        SELECT * EXCLUDE (inputs), unnest(inputs) AS x, unnest({FEATURE_COLUMNS}) AS feature,
               unnest(range(1, {len(FEATURE_COLUMNS)} + 1)) AS place
        FROM {table}"""


def density(table: str, group_by: str) -> str:
    """Build SQL for the kernel density curve of column ``v`` in each group of ``table``."""
    return f"""
        SELECT {group_by}, point_no::INT AS point_no, x, CASE WHEN d < 1e-12 THEN 0 ELSE d END AS density
        FROM (SELECT {group_by}, point_no, x,
                     sum(c * exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) / sum(c) AS d
              FROM (SELECT *, low - 3 * h + point_no * (high - low + 6 * h) / 199 AS x
                    FROM (SELECT {group_by}, stddev_samp(v) * pow(count(v), -0.2) AS h,
                                 min(v) AS low, max(v) AS high
                          FROM {table} GROUP BY ALL HAVING count(DISTINCT v) > 1),
                         range(200) points(point_no))
              JOIN (SELECT {group_by}, v, count(v) AS c FROM {table} GROUP BY ALL) USING ({group_by})
              GROUP BY ALL)"""


WEATHER_AGGREGATES = ", ".join(
    [
        "max(max_temp) AS max_temp_max, avg(max_temp) AS max_temp_avg",
        "min(min_temp) AS min_temp_min, avg(min_temp) AS min_temp_avg",
        *(
            f"count(*) FILTER (phrase IN {phrases}) AS {name}"
            for name, phrases in WEATHER_CONDITION_PHRASES.items()
        ),
    ]
)
FOURIER_TERMS = ", ".join(
    f"round({trig_func}({frequency} * pi() * weekofyear(week_start) / 52), 12)"
    f" AS {fourier_column_name(trig_func, frequency)}"
    for frequency in FOURIER_FREQUENCIES
    for trig_func in ("sin", "cos")
)
OUTCOME_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn"""
SERIES_WINDOW = "WINDOW w AS (PARTITION BY store_nbr, item_nbr ORDER BY week_start)"
STORE_WINDOW = "WINDOW w AS (PARTITION BY store_nbr ORDER BY week_start)"

_GAP_FILL_TEMPLATE = """coalesce(last_value({0} IGNORE NULLS) OVER w, first_value({0} IGNORE NULLS)
    OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {0}"""
_TYPE_FLAGS = ", ".join(
    f"max(((is_local OR is_regional OR is_national) AND holiday_type = '{holiday_type}') IS TRUE)::INT"
    f" AS {name}"
    for holiday_type, name in TYPE_FLAGS.items()
)

# Shared CTEs in dependency order: each must come after the CTEs it references.
STEPS = {
    "joined": """
        SELECT s.*, h.type AS holiday_type, locale, locale_name, description, transferred,
               dcoilwtico, family, class, perishable, transactions, city, state
        FROM daily_sales s
        LEFT JOIN holiday_events h USING (date)
        LEFT JOIN oil_prices USING (date)
        LEFT JOIN item_catalog USING (item_nbr)
        LEFT JOIN store_transactions USING (store_nbr, date)
        LEFT JOIN stores USING (store_nbr)""",
    "dated": f"""
        SELECT *, date_trunc('week', date)::DATE AS week_start,
               median(dcoilwtico) OVER (PARTITION BY store_nbr) AS store_median,
               locale = 'Local' AND locale_name = city AS is_local,
               locale = 'Regional' AND locale_name = state AS is_regional,
               locale = 'National' AND locale_name = '{HOME_COUNTRY}' AS is_national
        FROM joined""",
    "day_flags": f"""
        SELECT store_nbr, date, week_start, max(is_local IS TRUE)::INT AS local_holiday,
               max(is_regional IS TRUE)::INT AS regional_holiday,
               max(is_national IS TRUE)::INT AS national_holiday, {_TYPE_FLAGS}
        FROM dated GROUP BY ALL""",
    "week_flags": f"""
        SELECT store_nbr, week_start, {expand_template("max({0}) AS {0}", HOLIDAY_FLAGS)}
        FROM day_flags GROUP BY ALL""",
    "flag_lags": f"""
        SELECT store_nbr, week_start, {expand_template("lag({0}, 1, 0) OVER w AS {0}_lag_1", HOLIDAY_FLAGS)}
        FROM week_flags {STORE_WINDOW}""",
    "week_oil": """
        SELECT store_nbr, week_start, avg(coalesce(dcoilwtico, store_median)) AS dcoilwtico
        FROM dated GROUP BY ALL""",
    "oil_history": f"SELECT *, {lags(OIL_PRICE)}, {rolling_means(OIL_PRICE)} FROM week_oil {STORE_WINDOW}",
    "city_weeks": f"""
        SELECT city, date_trunc('week', date)::DATE AS week_start, {WEATHER_AGGREGATES}
        FROM city_weather GROUP BY ALL""",
    "trading_weeks": "SELECT DISTINCT store_nbr, city, state, week_start FROM dated",
    "filled_weather": f"""
        SELECT store_nbr, week_start, {expand_template(_GAP_FILL_TEMPLATE, WEATHER_COLUMNS)}
        FROM (FROM trading_weeks QUALIFY week_start < max(week_start) OVER (PARTITION BY store_nbr))
        LEFT JOIN city_weeks USING (city, week_start) {STORE_WINDOW}""",
    "sold": """
        SELECT store_nbr, item_nbr, week_start, sum(coalesce(unit_sales, 0)) AS unit_sales,
               sum(coalesce(transactions, 0))::BIGINT AS transactions,
               bool_or(onpromotion IS TRUE) AS onpromotion,
               bool_and(transferred IS TRUE) AS transferred, family, perishable
        FROM dated GROUP BY ALL""",
    "dense": """
        SELECT store_nbr, item_nbr, week_start, (unit_sales IS NOT NULL)::INT AS ordered,
               coalesce(unit_sales, 0) AS unit_sales, onpromotion IS TRUE AS onpromotion,
               items.family, items.perishable, city, state, transactions, transferred, first_week
        FROM (SELECT store_nbr, item_nbr, family, perishable, min(week_start) AS first_week
              FROM dated GROUP BY ALL) items
        JOIN trading_weeks USING (store_nbr)
        LEFT JOIN sold USING (store_nbr, item_nbr, week_start)""",
    "traffic": f"""
        SELECT store_nbr, item_nbr, week_start, {expand_template(_GAP_FILL_TEMPLATE, ("transactions", "transferred"))},
               ordered = 0 AS is_filled
        FROM dense
        WINDOW w AS (PARTITION BY store_nbr, week_start ORDER BY first_week, item_nbr)""",
    "labelled": f"""
        SELECT * EXCLUDE (transactions, transferred), lead(ordered) OVER w AS label,
               {lags(*DEMAND_COLUMNS)}, {rolling_means(*DEMAND_COLUMNS)}
        FROM dense {SERIES_WINDOW} QUALIFY label IS NOT NULL""",
    "recorded": f"""
        SELECT store_nbr, item_nbr, week_start, coalesce(units, 0) AS units,
               lead(ordered) OVER w AS label
        FROM dense
        LEFT JOIN (SELECT store_nbr, item_nbr, date_trunc('week', date)::DATE AS week_start,
                          sum(unit_sales) AS units
                   FROM daily_sales GROUP BY ALL) USING (store_nbr, item_nbr, week_start)
        {SERIES_WINDOW}""",
    "held_out": split("labelled", 4),
    "train_cells": "FROM held_out WHERE split = 'train'",
    "fold_cells": week_folds("train_cells"),
    "totals": """
        SELECT store_nbr, item_nbr, family, count(*) AS n_weeks, sum(label)::BIGINT AS order_total
        FROM labelled GROUP BY ALL""",
    "cohort": """
        SELECT store_nbr, item_nbr, week_start, ordered, label, order_total, band_low, band_high
        FROM labelled JOIN totals USING (store_nbr, item_nbr)
        JOIN (SELECT store_nbr, round(quantile_cont(order_total, 0.3), 6) AS band_low,
                     round(quantile_cont(order_total, 0.7), 6) AS band_high
              FROM totals GROUP BY ALL) USING (store_nbr)
        WHERE order_total BETWEEN band_low AND band_high""",
    "panel": f"""
        SELECT {", ".join(PANEL_COLUMNS)}
        FROM (SELECT *, label AS ordered_next_week, weekofyear(week_start)::INT AS week_number,
                     {FOURIER_TERMS}
              FROM labelled
              JOIN traffic USING (store_nbr, item_nbr, week_start)
              JOIN week_flags USING (store_nbr, week_start)
              JOIN flag_lags USING (store_nbr, week_start)
              JOIN oil_history USING (store_nbr, week_start)
              JOIN filled_weather USING (store_nbr, week_start))""",
    "examples": f"""
        SELECT store_nbr, item_nbr, week_start, ordered_next_week AS label,
               [{expand_template("coalesce({}::DOUBLE, 0)", FEATURE_COLUMNS)}] AS inputs
        FROM panel""",
}


def build_query(select: str, **extra_ctes: str) -> str:
    """Build a full query by prepending the shared and extra CTEs that ``select`` depends on."""
    required_ctes, combined_sql = [], select
    for name, cte_sql in reversed((STEPS | extra_ctes).items()):
        if re.search(rf"\b{name}\b", combined_sql):
            required_ctes.insert(0, f"{name} AS ({cte_sql})")
            combined_sql += f" {cte_sql}"
    return f"WITH {', '.join(required_ctes)} {select}" if required_ctes else select

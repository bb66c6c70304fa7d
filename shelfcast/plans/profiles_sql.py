"""DuckDB reference queries for the jobs in :mod:`shelfcast.plans.profiles`."""

from collections.abc import Sequence

from shelfcast.columns import PANEL_COLUMNS
from shelfcast.plans.profiles import COUNTED_COLUMNS, DENSITY_COLUMNS, PROFILED_COLUMNS
from shelfcast.plans.shared_sql import density, expand_template, build_query


def _unpivot(columns: Sequence[str], kind: str) -> str:
    return f"unnest({list(columns)}) AS column_name, unnest([{expand_template('{}::' + kind, columns)}]) AS v"


def _describe_sql(value: str, prefix: str, percents: Sequence[int]) -> str:
    quantiles = expand_template(f"quantile_cont({value}, 0.{{0}}) AS q{{0}}", percents)
    return f"""avg({value}) AS {prefix}_mean, stddev_samp({value}) AS {prefix}_std,
               min({value}) AS {prefix}_min, max({value}) AS {prefix}_max, {quantiles}"""


DAILY_PROFILE_REPORT = build_query(f"""
    SELECT store_nbr, column_name, count(*) AS n_rows, count(*) - count(v) AS n_null,
           count(DISTINCT v) AS n_distinct, min(date) AS first_date, max(date) AS last_date
    FROM (SELECT store_nbr, date, {_unpivot(PROFILED_COLUMNS, "VARCHAR")} FROM joined)
    GROUP BY ALL""")

DAILY_VALUE_COUNTS = build_query(f"""
    SELECT column_name, v AS value_text, count(*) AS n_rows,
           rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS count_rank
    FROM (SELECT {_unpivot(COUNTED_COLUMNS, "VARCHAR")}
          FROM (SELECT * REPLACE (perishable <> 0 AS perishable) FROM joined))
    WHERE v IS NOT NULL GROUP BY column_name, v""")

DAILY_DENSITY = build_query(
    density("numbers", "column_name"),
    numbers=f"SELECT {_unpivot(DENSITY_COLUMNS, 'DOUBLE')} FROM joined",
)

ITEM_FREQUENCY_STATS = build_query(
    f"""
    SELECT store_nbr, count(*) AS n_items, {_describe_sql("n", "freq", (25, 50, 75))}
    FROM (SELECT store_nbr, item_nbr, count(*) AS n FROM joined GROUP BY ALL) GROUP BY ALL"""
)

ITEM_ORDER_TOTALS = build_query("SELECT * FROM totals")

FAMILY_DENSITY = build_query(
    density("numbers", "family"), numbers="SELECT family, order_total AS v FROM totals"
)

PANEL_PROFILE_REPORT = build_query(f"""
    SELECT *
    FROM (SELECT store_nbr, count(*) AS n_rows, count(DISTINCT week_start) AS n_weeks,
                 count(DISTINCT item_nbr) AS n_items, count(DISTINCT family) AS n_families
          FROM labelled GROUP BY ALL)
    JOIN (SELECT store_nbr, {_describe_sql("order_total", "total", (25, 30, 50, 70, 75))}
          FROM totals GROUP BY ALL) USING (store_nbr)""")

QUANTILE_COHORT_PANEL = build_query("SELECT * FROM cohort")

PANEL_NULL_PROFILE = build_query(f"""
    SELECT column_name, count(store_nbr) AS n_rows, count(*) FILTER (missing) AS n_null,
           count(*) FILTER (NOT missing) AS n_filled,
           count(DISTINCT store_nbr) FILTER (missing) AS stores_affected
    FROM (SELECT unnest({PANEL_COLUMNS}) AS column_name)
    LEFT JOIN (SELECT store_nbr, unnest({PANEL_COLUMNS}) AS column_name,
                      unnest([{expand_template("{} IS NULL", PANEL_COLUMNS)}]) AS missing
               FROM panel) USING (column_name)
    GROUP BY ALL""")

TOP_ITEMS = """
    SELECT store_nbr, item_nbr,
           row_number() OVER (PARTITION BY store_nbr ORDER BY count(DISTINCT date) DESC, item_nbr)
               ::INT AS item_rank,
           count(DISTINCT date) AS sale_days, min(date) AS first_date, max(date) AS last_date,
           family
    FROM daily_sales LEFT JOIN item_catalog USING (item_nbr)
    GROUP BY store_nbr, item_nbr, family QUALIFY item_rank <= 20"""

FAMILY_SALES_SUMMARY = """
    SELECT store_nbr, coalesce(family, 'UNKNOWN') AS family, count(*) AS n_rows,
           count(DISTINCT item_nbr) AS n_items, count(*) FILTER (onpromotion) AS promoted_rows,
           sum(coalesce(unit_sales, 0)) AS unit_sales,
           count(*) / sum(count(*)) OVER (PARTITION BY store_nbr) AS row_share
    FROM daily_sales LEFT JOIN item_catalog USING (item_nbr) GROUP BY 1, 2"""

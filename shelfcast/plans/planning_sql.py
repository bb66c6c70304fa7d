"""DuckDB reference queries for the jobs in :mod:`shelfcast.plans.planning`."""

PROMOTION_LIFT = """
    WITH days AS (
        SELECT *, avg(unit_sales) FILTER (NOT onpromotion) OVER series AS usual_units
        FROM (FROM daily_sales
              QUALIFY row_number() OVER (
                  PARTITION BY date, store_nbr, item_nbr ORDER BY id DESC) = 1)
        WHERE unit_sales > 0 AND onpromotion IS NOT NULL
        WINDOW series AS (PARTITION BY store_nbr, item_nbr)
        QUALIFY count(DISTINCT onpromotion) OVER series = 2)
    SELECT *, promoted_units / expected_units AS lift,
           sum(promoted_units) OVER kin / sum(expected_units) OVER kin AS family_lift
    FROM (SELECT item_nbr, coalesce(family, 'UNKNOWN') AS family,
                 count(DISTINCT store_nbr) AS n_stores,
                 count(*) FILTER (onpromotion) AS promoted_days,
                 count(*) FILTER (NOT onpromotion) AS regular_days,
                 sum(unit_sales) FILTER (onpromotion) AS promoted_units,
                 sum(usual_units) FILTER (onpromotion) AS expected_units
          FROM days LEFT JOIN item_catalog USING (item_nbr) GROUP BY 1, 2)
    WINDOW kin AS (PARTITION BY family)"""

SUSPECTED_STOCKOUTS = """
    WITH sold AS (
        FROM (FROM daily_sales
              QUALIFY row_number() OVER (
                  PARTITION BY date, store_nbr, item_nbr ORDER BY id DESC) = 1)
        WHERE unit_sales > 0),
    series AS (
        SELECT store_nbr, item_nbr, min(date) AS first_sale, max(date) AS last_sale,
               count(*) AS sale_days, sum(unit_sales) AS units
        FROM sold GROUP BY ALL),
    days AS (
        SELECT *, count(id) OVER (PARTITION BY store_nbr, item_nbr ORDER BY date) AS sales_so_far,
               count(*) FILTER (date <= last_sale)
                   OVER (PARTITION BY store_nbr, item_nbr) AS span_days
        FROM series JOIN (SELECT DISTINCT store_nbr, date FROM daily_sales) USING (store_nbr)
        LEFT JOIN sold USING (store_nbr, item_nbr, date)
        WHERE date >= first_sale)
    SELECT store_nbr, item_nbr, min(date) AS gap_start, max(date) AS gap_end, count(*) AS gap_days,
           sales_so_far = sale_days AS is_open, sale_days, span_days,
           count(*) * units / span_days AS lost_units
    FROM days WHERE id IS NULL
    GROUP BY store_nbr, item_nbr, sales_so_far, sale_days, span_days, units
    HAVING count(*) * sale_days >= 7 * span_days"""

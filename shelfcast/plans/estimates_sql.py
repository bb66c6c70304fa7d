"""DuckDB reference query for the job in :mod:`shelfcast.plans.estimates` with exact results."""

APPROX_FREQUENT_VALUES = """
    SELECT column_name, frequent_value, count(*) AS estimated_rows,
           (SELECT count(*) FROM daily_sales) AS total_rows
    FROM (SELECT unnest(['store_nbr', 'item_nbr', 'class']) AS column_name,
                 unnest([store_nbr, item_nbr, class]) AS frequent_value
          FROM daily_sales LEFT JOIN item_catalog USING (item_nbr))
    WHERE frequent_value IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) * 1000 >= (SELECT count(*) FROM daily_sales)"""

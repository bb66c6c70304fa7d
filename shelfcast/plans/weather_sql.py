"""DuckDB reference queries for the jobs in :mod:`shelfcast.plans.weather`.

Jobs that parse pages have no reference query. They are tested against a real HTML parser.
"""

from shelfcast.plans.shared_sql import build_query
from shelfcast.plans.weather import PILOT_STORE

MONTH_MANIFEST = """
    SELECT DISTINCT city, year(m)::INT AS year, month(m)::INT AS month,
           'https://weather.example/calendar/' || replace(lower(city), ' ', '-')
               || '/date/' || strftime(m, '%Y-%m') AS url
    FROM stores, generate_series(DATE '2012-12-01', DATE '2017-12-01', INTERVAL 1 MONTH) months(m)
    WHERE city IS NOT NULL"""

CITY_WEATHER_SCAN = f"""
    SELECT * REPLACE (nullif(phrase, '') AS phrase) FROM city_weather
    WHERE city = (SELECT city FROM stores WHERE store_nbr = {PILOT_STORE})"""

WEEKLY_WEATHER = build_query("SELECT * FROM city_weeks")

WEATHER_COVERAGE = build_query(
    """
    SELECT store_nbr, city, count(*) AS n_weeks, count(*) FILTER (covered) AS covered_weeks,
           coalesce(gap, 0) AS longest_gap, gap_start
    FROM marked LEFT JOIN longest USING (store_nbr) GROUP BY ALL""",
    marked="""
        SELECT store_nbr, city, week_start, sunny_days IS NOT NULL AS covered,
               row_number() OVER (PARTITION BY store_nbr ORDER BY week_start)
               - row_number() OVER (PARTITION BY store_nbr, covered ORDER BY week_start) AS island
        FROM trading_weeks LEFT JOIN city_weeks USING (city, week_start)""",
    longest="""
        SELECT store_nbr, count(*) AS gap, min(week_start) AS gap_start
        FROM marked WHERE NOT covered GROUP BY store_nbr, island
        QUALIFY row_number() OVER (PARTITION BY store_nbr ORDER BY gap DESC, gap_start) = 1""",
)

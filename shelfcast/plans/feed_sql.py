"""DuckDB reference queries for the jobs in :mod:`shelfcast.plans.feed`."""

from shelfcast.plans.shared_sql import build_query

FEED_STEPS = {
    "fielded": r"""
        SELECT *, list_transform(regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,])*)', 1),
                                 lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS f
        FROM sales_feed WHERE line_no <> 1 AND line <> ''""",
    "judged": r"""
        SELECT *, CASE
            WHEN len(f) <> 6 OR len(string_split(line, '"')) % 2 = 0 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '\d{1,18}') THEN 'id'
            WHEN NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d') THEN 'date'
            WHEN coalesce(year(try_cast(f[2] AS DATE)), 0) < 1 THEN 'date'
            WHEN NOT regexp_full_match(f[3], '\d{1,18}') THEN 'store_nbr'
            WHEN NOT regexp_full_match(f[4], '\d{1,18}') THEN 'item_nbr'
            WHEN NOT regexp_full_match(f[5], '(-?\d+(\.\d+)?)?') THEN 'unit_sales'
            WHEN f[6] NOT IN ('', 'True', 'False') THEN 'onpromotion' END AS reason
        FROM fielded""",
    "typed": """
        SELECT line_id, try_cast(f[1] AS BIGINT) AS id, try_cast(f[2] AS DATE) AS date,
               try_cast(f[3] AS BIGINT) AS store_nbr, try_cast(f[4] AS BIGINT) AS item_nbr,
               try_cast(f[5] AS DOUBLE) AS unit_sales, nullif(f[6], '') = 'True' AS onpromotion
        FROM judged WHERE reason IS NULL""",
}

SALES_CSV_INGEST = build_query("SELECT * FROM typed", **FEED_STEPS)

SALES_CSV_REJECTS = build_query(
    "SELECT * EXCLUDE (f) FROM judged WHERE reason IS NOT NULL", **FEED_STEPS
)

SALES_UPSERT = build_query(
    """
    SELECT * EXCLUDE (line_id)
    FROM (SELECT *, 'table' AS source FROM daily_sales
          UNION ALL BY NAME SELECT *, 'feed' AS source FROM typed)
    QUALIFY row_number() OVER (
        PARTITION BY date, store_nbr, item_nbr ORDER BY id DESC, source, line_id DESC) = 1""",
    **FEED_STEPS,
)

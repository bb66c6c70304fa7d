"""DuckDB reference queries for the jobs in :mod:`shelfcast.plans.splits`."""

from shelfcast.plans.shared_sql import split, build_query

HOLDOUT_SPLIT = build_query(
    f"SELECT store_nbr, item_nbr, week_start, label, split FROM ({split('labelled', 5)})"
)

SPLIT_DATE_RANGES = build_query("""
    SELECT store_nbr, split, min(week_start) AS first_week, max(week_start) AS last_week,
           count(DISTINCT week_start) AS n_weeks, count(*) AS n_rows,
           sum(label)::BIGINT AS n_positive
    FROM held_out GROUP BY store_nbr, split""")

EXPANDING_ROW_FOLDS = build_query("""
    SELECT store_nbr, item_nbr, week_start, row_position,
           CASE WHEN row_position >= n - n // 4 THEN 2
                WHEN row_position >= n - 2 * (n // 4) THEN 1
                WHEN row_position >= n - 3 * (n // 4) THEN 0 END AS validation_fold
    FROM (SELECT *, count(*) OVER () AS n,
                 row_number() OVER (ORDER BY store_nbr, item_nbr, week_start) - 1 AS row_position
          FROM train_cells)""")

EXPANDING_WEEK_FOLDS = build_query(
    "SELECT fold, store_nbr, item_nbr, week_start, fold_role FROM fold_cells"
)

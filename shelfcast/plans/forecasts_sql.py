"""DuckDB reference queries for the k-NN jobs in :mod:`shelfcast.plans.forecasts`.

They compute all pairwise distances within each store, so they are only practical on small tables.
"""

from shelfcast.plans.inputs_sql import selection_steps
from shelfcast.plans.shared_sql import SERIES_WINDOW, expand_template, build_query

_MANHATTAN = " + ".join(f"abs(q.x{n} - t.x{n})" for n in range(1, 21))
KNN_FORECAST = build_query(
    f"""
    SELECT q.store_nbr, q.item_nbr, q.week_start, q.label,
           coalesce(list_avg(
               min_by(t.label, (round({_MANHATTAN}, 6), t.item_nbr, t.week_start), 5)
           ), 0) AS score,
           (score > 0.5)::INT AS prediction
    FROM (FROM points WHERE split = 'test') q
    LEFT JOIN (FROM points WHERE split = 'train') t USING (store_nbr)
    GROUP BY 1, 2, 3, 4""",
    **selection_steps(5, 20),
    points=f"SELECT *, {expand_template('features[{0}] AS x{0}', range(1, 21))} FROM matrix",
)

_SQUARED_EUCLIDEAN = " + ".join(f"pow(q.x{n} - t.x{n}, 2)" for n in range(4))
KNN_DISTANCE_VOTE = build_query(
    """
    SELECT store_nbr, item_nbr, week_start,
           coalesce(avg(label) FILTER (d = 0), sum(label / sqrt(d)) / sum(1 / sqrt(d)), 0) AS score,
           (round(score, 9) > 0.5)::INT AS prediction
    FROM neighbours GROUP BY 1, 2, 3""",
    points=f"""
        SELECT *, {expand_template("lag(units, {0}, 0) OVER w AS x{0}", range(4))}
        FROM recorded {SERIES_WINDOW}""",
    neighbours=f"""
        SELECT q.store_nbr, q.item_nbr, q.week_start, t.label, round({_SQUARED_EUCLIDEAN}, 6) AS d
        FROM (FROM points WHERE label IS NULL) q
        LEFT JOIN (FROM points WHERE label IS NOT NULL) t USING (store_nbr)
        QUALIFY row_number() OVER (
            PARTITION BY q.store_nbr, q.item_nbr ORDER BY d, t.item_nbr, t.week_start) <= 5""",
)

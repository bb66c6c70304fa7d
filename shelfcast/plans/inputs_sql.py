"""DuckDB reference queries for the jobs in :mod:`shelfcast.plans.inputs` with exact results."""

from shelfcast.columns import FEATURE_COLUMNS
from shelfcast.plans.shared_sql import anova, unpivot_features, split, build_query


def selection_steps(divisor: int, n_features: int) -> dict[str, str]:
    """Return the CTEs that build ``matrix``, with each row's split and selected ``features``."""
    return {
        "parted": split("examples", divisor),
        "long_train": unpivot_features("parted WHERE split = 'train'"),
        "ranking": anova("long_train", "split"),
        "matrix": f"""
            SELECT store_nbr, item_nbr, week_start, split, label,
                   list_select(inputs, (SELECT list(place ORDER BY place) FROM ranking
                                        WHERE f_rank <= {n_features})) AS features
            FROM parted""",
    }


def scaling_stats_sql(long_table: str, ranking_table: str, group_by: str) -> str:
    """Return SQL for per-group ``scales``: the position, mean and stddev of the top 20 features."""
    return f"""
        SELECT {group_by}, list({{place: place, mean: mean, sd: sd}} ORDER BY place) AS scales
        FROM (SELECT {group_by}, place, avg(x) AS mean,
                     CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 1 END AS sd
              FROM {long_table} GROUP BY ALL)
        JOIN {ranking_table} USING ({group_by}, place) WHERE f_rank <= 20 GROUP BY ALL"""


SCALED_INPUTS = "list_transform(scales, lambda s: (inputs[s.place] - s.mean) / s.sd)"

ANOVA_SELECT = build_query(
    f"""
    SELECT feature, f_value, coalesce(f_rank, 88 - place)::INT AS f_rank,
           coalesce(f_rank, 88 - place) <= 25 AS selected
    FROM (SELECT unnest({FEATURE_COLUMNS}) AS feature, unnest(range(1, 88)) AS place)
    LEFT JOIN ranking USING (feature, place)""",
    **selection_steps(4, 25),
)

SELECTED_FEATURE_MATRIX = build_query("SELECT * FROM matrix", **selection_steps(4, 25))

STANDARD_SCALE = build_query(
    f"""
    SELECT store_nbr, item_nbr, week_start, parted.split, label, {SCALED_INPUTS} AS features
    FROM parted, ({scaling_stats_sql("long_train", "ranking", "split")})""",
    **selection_steps(5, 20),
)


def _cdf_gap_sql(partition_by: str) -> str:
    """Return SQL for the absolute difference between the train and test empirical CDFs at ``x``."""
    train_cdf, test_cdf = (
        f"sum({count_column}) OVER (PARTITION BY {partition_by} ORDER BY x) "
        f"/ nullif(sum({count_column}) OVER (PARTITION BY {partition_by}), 0)"
        for count_column in ("in_train", "in_test")
    )
    return f"abs({train_cdf} - {test_cdf})"


INPUT_DRIFT_REPORT = build_query(
    """SELECT store_nbr, feature, n_train, n_test, store_drift,
              max(chain_gap) OVER (PARTITION BY feature) AS chain_drift, n_outside
       FROM (SELECT store_nbr, feature, sum(in_train)::BIGINT AS n_train,
                    sum(in_test)::BIGINT AS n_test, max(store_gap) AS store_drift,
                    max(chain_gap) AS chain_gap,
                    sum(if(x < low OR x > high, in_test, 0))::BIGINT AS n_outside
             FROM compared_values GROUP BY store_nbr, feature)
       QUALIFY n_train > 0""",
    counted_values=f"""
        SELECT store_nbr, feature, x, count(*) FILTER (split = 'train') AS in_train,
               count(*) FILTER (split = 'test') AS in_test
        FROM (SELECT store_nbr, split, unnest({FEATURE_COLUMNS}) AS feature,
                     round(unnest(inputs), 6) + 0.0 AS x
              FROM ({split("examples", 4)}))
        GROUP BY ALL""",
    compared_values=f"""
        SELECT *, {_cdf_gap_sql("store_nbr, feature")} AS store_gap, {_cdf_gap_sql("feature")} AS chain_gap,
               min(if(in_train > 0, x, NULL)) OVER own AS low,
               max(if(in_train > 0, x, NULL)) OVER own AS high
        FROM counted_values WINDOW own AS (PARTITION BY store_nbr, feature)""",
)

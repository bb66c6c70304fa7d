"""Feature selection and scaling, based on the per-label moments of each feature."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, FEATURE_COLUMNS, WEEK
from shelfcast.models.base import input_sql, assemble_features, number_sql
from shelfcast.operators.joins import union_all
from shelfcast.operators.panel import Panel
from shelfcast.operators.splits import Fold
from shelfcast.runtime import run_concurrently

# Labelled rows: a compact panel, or any DataFrame with one column per feature. If the DataFrame
# has an n_rows column, it is used as a frequency weight.
Cells = Panel | DataFrame

N_FEATURES = 25
N_NEIGHBOUR_FEATURES = 20

# One-way ANOVA for two labels. Constant values are detected with min/max, as variance is inexact.
_F_VALUE = """
    CASE WHEN min(low) = max(high) OR count(*) < 2 OR sum(n) < 3 THEN NULL
         WHEN every(low = high) THEN double('inf')
         ELSE try_divide(min(n) / sum(n) * max(n) * pow(max(mean) - min(mean), 2),
                         sum(n * variance) / (sum(n) - 2)) END"""

# The count, mean and variance of x, either unweighted or weighted by n_rows. The weighted
# variance is derived from covariances, which Spark aggregates in a numerically stable way.
_UNWEIGHTED_MOMENTS = {"n": "count(*)", "mean": "avg(x)", "variance": "var_pop(x)"}
_WEIGHTED_MOMENTS = {
    "n": "sum(n_rows)",
    "mean": "sum(n_rows * x) / sum(n_rows)",
    "variance": """(covar_pop(n_rows * x, x) - covar_pop(n_rows, x) * sum(n_rows * x) / sum(n_rows))
                   / avg(n_rows)""",
}
# Partial moments are summed in a fixed order so that identical features get identical F-values.
_POOLED_MOMENTS = (
    *("sum(n) AS n", "min(low) AS low", "max(high) AS high"),
    "sort_array(collect_list(struct(stretch, n, mean, variance))) AS parts",
)


def _compute_moments(
    train: Cells,
    inputs: Sequence[str],
    group_cols: Sequence[str],
    derived_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute moments per group and feature index (``place``).

    Features are exploded to long format because hundreds of aggregate columns would be slower.
    """
    moment_dfs = []
    for df, names in (
        train.by_grain(inputs) if isinstance(train, Panel) else [(train, inputs)]
    ):
        weight_cols = ["n_rows"] if "n_rows" in df.columns else []
        aggregates = (_WEIGHTED_MOMENTS if weight_cols else _UNWEIGHTED_MOMENTS) | {
            "low": "min(x)",
            "high": "max(x)",
        }
        indices_sql = ", ".join(str(inputs.index(name)) for name in names)
        moment_dfs.append(
            df.withColumns(dict(derived_cols or {}))
            .select(
                *group_cols,
                *weight_cols,
                F.posexplode(assemble_features(names)).alias("place", "x"),
            )
            .groupBy(*group_cols, "place")
            .agg(*(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
            .withColumn("place", F.expr(f"array({indices_sql})[place]"))
        )
    return union_all(moment_dfs)


def rank_features(
    train: Cells,
    inputs: Sequence[str] = FEATURE_COLUMNS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Rank features within each group by ANOVA F-value, as ``f_value`` and ``f_rank``.

    Null F-values rank last, and ties go to the higher index (``place``) in ``inputs``. MLlib's
    selector is not used because it ranks by p-value, which is 0 for every strong feature.
    """
    return _rank_by_f_value(
        _compute_moments(train, inputs, [*group_cols, LABEL]), group_cols
    )


def _rank_by_f_value(moments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc_nulls_last("f_value"), F.desc("place")
    )
    return (
        moments.groupBy(*group_cols, "place")
        .agg(
            F.expr(_F_VALUE).alias("f_value"),
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_labels"),
        )
        .withColumn("f_rank", F.row_number().over(rank_window))
    )


def f_values(
    train: Cells, inputs: Sequence[str] = FEATURE_COLUMNS
) -> dict[str, float | None]:
    """Return each feature's F-value over all of ``train``, in rank order."""
    return _f_values_by_name(rank_features(train, inputs).collect(), inputs)


def f_values_by_fold(
    train: Panel, folds: Sequence[Fold], inputs: Sequence[str] = FEATURE_COLUMNS
) -> list[dict[str, float | None]]:
    """Compute :func:`f_values` on each fold's training rows.

    Folds split by week need only one pass: moments are computed for each segment of weeks between
    consecutive cutoffs, and each fold pools the segments before its own cutoff.
    """
    if len(folds) < 2 or any(fold.order != (WEEK,) for fold in folds):
        jobs = [
            partial(f_values, train.where_cells(fold.trains()), inputs)
            for fold in folds
        ]
        return run_concurrently(train.spark, jobs)
    sorted_folds = sorted(folds, key=lambda fold: fold.first)
    segment_cols = {"stretch": sum((~fold.trains()).cast("int") for fold in folds)}
    moments = _compute_moments(
        train.where(sorted_folds[-1].trains()), inputs, ["stretch", LABEL], segment_cols
    )
    pooled = (
        moments.withColumn(
            "fold", F.explode(F.sequence("stretch", F.lit(len(folds) - 1)))
        )
        .groupBy("fold", LABEL, "place")
        .agg(*map(F.expr, _POOLED_MOMENTS))
        .withColumn("mean", _pooled_mean("part.mean"))
        .withColumn(
            "variance", _pooled_mean("part.variance + pow(part.mean - mean, 2)")
        )
    )
    ranks = _rank_by_f_value(pooled, ["fold"]).collect()
    return [
        _f_values_by_name([r for r in ranks if r.fold == sorted_folds.index(f)], inputs)
        for f in folds
    ]


def _pooled_mean(value_sql: str) -> Column:
    return F.expr(
        f"aggregate(parts, 0D, (total, part) -> total + part.n * ({value_sql})) / n"
    )


def _f_values_by_name(
    ranks: Iterable[Row], inputs: Sequence[str]
) -> dict[str, float | None]:
    ranked = sorted(ranks, key=lambda row: row.f_rank)
    return {inputs[row.place]: row.f_value for row in ranked} or dict.fromkeys(
        reversed(inputs)
    )


def select_top_features(
    ranking: Iterable[str], n_features: int, inputs: Sequence[str]
) -> list[str]:
    """Return the top ``n_features`` names in ``ranking``, ordered as in ``inputs``."""
    return sorted(list(ranking)[:n_features], key=inputs.index)


def select_features(
    train: Cells, n_features: int, inputs: Sequence[str] = FEATURE_COLUMNS
) -> list[str]:
    """Select the top ``n_features`` features by F-value on ``train``, ordered as in ``inputs``."""
    return select_top_features(f_values(train, inputs), n_features, inputs)


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each feature's training mean and population standard deviation."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, train: Cells, inputs: Sequence[str]) -> "Scaler":
        """Fit the scaler. Constant features get a scale of 1, so they are only centred."""
        moments = dict.fromkeys(inputs, (0.0, 1.0))
        for row in _compute_moments(train, inputs, []).collect():
            has_variance = row.low < row.high
            moments[inputs[row.place]] = (
                (row.mean, row.variance**0.5) if has_variance else (row.low, 1.0)
            )
        return cls(moments)

    def vector(self) -> Column:
        """Return the standardised features as an array column named ``vector``."""
        scaled = (
            f"({input_sql(name)} - {number_sql(mean)}) / {number_sql(stddev)}"
            for name, (mean, stddev) in self.moments.items()
        )
        return F.expr(f"array({', '.join(scaled)})").alias("vector")

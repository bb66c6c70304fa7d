"""Descriptive statistics: value counts, nulls, quantiles and density curves."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import sum_where
from shelfcast.operators.joins import join_lookup

CURVE_POINTS = 200
CURVE_MARGIN_BANDWIDTHS = 3
NEGLIGIBLE_DENSITY = 1e-12


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``n_rows`` per distinct value, including null, for several columns in one aggregation.

    The result has ``column_name``, ``is_null``, ``value_text``, ``value_number`` and ``n_rows``.
    Values are grouped in their original types and cast only after aggregation.
    """
    grouped = df.groupingSets([[*by, name] for name in columns], *by, *columns)
    when_clauses = " ".join(
        f"WHEN grouping(`{name}`) = 0 THEN '{name}'" for name in columns
    )
    value_counts = grouped.agg(
        F.expr(f"CASE {when_clauses} END AS column_name"), F.expr("sum(n_rows) n_rows")
    )

    def cast_value(dtype: str) -> str:
        return f"coalesce({', '.join(f'try_cast(`{name}` AS {dtype})' for name in columns)})"

    is_numeric = all(
        dict(df.dtypes)[name] in ("int", "bigint", "double") for name in columns
    )
    return value_counts.selectExpr(
        *by,
        "column_name",
        " AND ".join(f"`{name}` IS NULL" for name in columns) + " AS is_null",
        f"{cast_value('string')} AS value_text",
        f"{cast_value('double') if is_numeric else 'double(NULL)'} AS value_number",
        "n_rows",
    )


def summarise_columns(value_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each column's row, null and exact distinct counts from its value counts."""
    return value_counts.groupBy(*by, "column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        sum_where(F.col("is_null"), "n_rows").alias("n_null"),
        F.count_if(~F.col("is_null")).alias("n_distinct"),
    )


def rank_value_counts(value_counts: DataFrame) -> DataFrame:
    """Rank each column's non-null values by descending frequency.

    ``count_rank`` is 1 plus the number of more frequent values. The window runs over distinct
    counts, of which N rows have fewer than sqrt(2N), regardless of the column's cardinality.
    """
    non_null = value_counts.where("NOT is_null").select(
        "column_name", "value_text", "n_rows"
    )
    rank_window = Window.partitionBy("column_name").orderBy(F.desc("n_rows"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        non_null.groupBy("column_name", "n_rows").count().withColumn("count_rank", rank)
    )
    return join_lookup(non_null, ranks, ["column_name", "n_rows"]).select(
        *non_null.columns, "count_rank"
    )


def null_profile(df: DataFrame, group_col: str) -> DataFrame:
    """Count each column's rows, nulls, non-nulls and ``group_col`` groups containing a null."""
    non_null_counts = ", ".join(f"count(`{name}`)" for name in df.columns)
    count_aggs = [
        F.expr("count(*) AS n_rows"),
        F.expr(f"array({non_null_counts}) AS filled"),
    ]
    group_counts = df.groupBy(group_col).agg(*count_aggs)
    # A row of zero counts keeps every column in the result when the input is empty.
    zero_counts = df.sparkSession.sql(f"SELECT 0L, array_repeat(0L, {len(df.columns)})")
    return (
        group_counts.drop(group_col)
        .union(zero_counts)
        .select("n_rows", F.posexplode("filled").alias("position", "n_filled"))
        .groupBy(F.lit(df.columns)[F.col("position")].alias("column_name"))
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_rows - n_filled) AS n_null"),
            F.expr("sum(n_filled) AS n_filled"),
            F.expr("count_if(n_filled < n_rows) AS groups_affected"),
        )
    )


def describe(
    column: str, prefix: str, percents: Sequence[int] = (25, 50, 75)
) -> list[Column]:
    """Build aggregates for mean, sample standard deviation, min, max and exact quantiles.

    Quantiles are interpolated. Intended for low-cardinality columns such as counts, because Spark
    keeps one entry per distinct value.
    """
    return [
        F.avg(column).alias(f"{prefix}_mean"),
        F.stddev_samp(column).alias(f"{prefix}_std"),
        F.min(column).alias(f"{prefix}_min"),
        F.max(column).alias(f"{prefix}_max"),
        *(
            F.percentile(column, percent / 100).alias(f"q{percent}")
            for percent in percents
        ),
    ]


def density_curves(value_counts: DataFrame, by: str, value_col: str) -> DataFrame:
    """Estimate a Gaussian kernel density per ``by`` group, weighting ``value_col`` by ``n_rows``.

    The bandwidth follows Scott's rule. A group with fewer than two distinct values has no curve.
    ``value_counts`` is read three times, so it should be materialised.
    """
    values = value_counts.select(
        by, F.col(value_col).cast("double").alias("value"), "n_rows"
    ).dropna()
    means = values.groupBy(by).agg(F.expr("sum(value * n_rows) / sum(n_rows) AS mean"))
    variance = "try_divide(sum(n_rows * pow(value - mean, 2)), sum(n_rows) - 1)"
    kde_params = (
        join_lookup(values, means, [by])
        .groupBy(by)
        .agg(
            F.expr("sum(n_rows) AS n"),
            F.expr(f"sqrt({variance}) * pow(sum(n_rows), -1 / 5) AS bandwidth"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .where("low < high")
    )
    margin = CURVE_MARGIN_BANDWIDTHS * F.col("bandwidth")
    step = (F.col("high") - F.col("low") + 2 * margin) / (CURVE_POINTS - 1)
    kernel = F.expr("n_rows / n / bandwidth * exp(-z * z / 2)") / math.sqrt(2 * math.pi)
    density = F.when(F.sum(kernel) >= NEGLIGIBLE_DENSITY, F.sum(kernel)).otherwise(0.0)
    return (
        join_lookup(values, kde_params, [by], "inner")
        .withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(CURVE_POINTS - 1)))
        )
        .withColumn("x", F.col("low") - margin + F.col("point_no") * step)
        .withColumn("z", F.expr("(x - value) / bandwidth"))
        .groupBy(by, "point_no")
        .agg(F.max("x").alias("x"), density.alias("density"))
    )

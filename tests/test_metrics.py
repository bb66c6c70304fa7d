"""Tests for evaluation metrics against hand-computed values and brute-force pairwise results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import ordering


def _make_predictions_df(spark, labels, scores):
    rows = [
        (label, score, int(score > 0.5))
        for label, score in zip(labels, scores, strict=True)
    ]
    return spark.createDataFrame(rows, "label int, score double, prediction int")


def test_skewed_group_is_ranked_across_multiple_blocks(spark, many_tasks):
    df = spark.range(1000).selectExpr("if(id < 900, 0, id % 7) AS shop", "id")
    order_by = [F.desc("id")]
    block_sizes_df = (
        ordering.in_blocks(df, order_by, ["shop"]).groupBy(ordering.BLOCK).count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 300
    ranked = ordering.with_rank(df, order_by, "rank", ["shop"]).toPandas()
    assert (ranked["rank"] == ranked.groupby("shop").id.rank(ascending=False)).all()

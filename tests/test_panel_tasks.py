"""Tests for partitioning panel rows and writing them without a sort."""

import pytest
from pyspark.sql import functions as F

from shelfcast import StoredTable, runtime
from shelfcast.operators.panel import Panel
from shelfcast.sources.stored import PartitionedTable
from tests import made_up


def test_large_store_partitions_are_sized_by_row_count(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 50)
    sales = [
        (n, made_up.date_at_offset(7 * (n // 200)), 1, n % 200, 1.0, False)
        for n in range(400)
    ]
    panel = Panel.of(spark, made_up.write_tables(tmp_path, daily_sales=sales))
    partition_sizes = [
        n for _, n in panel.histories.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        partition_sizes == pytest.approx([25] * 8, abs=15)
        and sum(partition_sizes) == 200
    )


def test_partitioned_table_round_trips_with_empty_partition(spark, tmp_path):
    df = spark.range(9).selectExpr(
        "id", "if(id < 6, 'a', 'b') AS split", "array(id / 2) AS x"
    )
    PartitionedTable(spark, str(tmp_path), "split", ["a", "b", "c"]).replace(df)
    assert sorted(StoredTable(spark, str(tmp_path)).read().collect()) == df.collect()
    assert list(tmp_path.glob("v1-*/split=b/*.zstd.parquet"))

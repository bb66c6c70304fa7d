"""Tests that key lookups return the correct rows while scanning only part of a stored table."""

import pytest
from pyspark.sql import DataFrame

from shelfcast.runtime import create_small_df
from shelfcast.sources.stored import SectionedTable, section_by_hash

N_STORES, N_ITEMS = 1000, 400
KEY_COLUMNS = ["store_nbr", "item_nbr"]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Load every store-item pair in item order, then upsert a second version of item 7."""
    df = spark.range(N_STORES * N_ITEMS).selectExpr(
        f"id % {N_STORES} AS store_nbr", f"id DIV {N_STORES} AS item_nbr"
    )
    stored_table = SectionedTable(
        spark,
        str(tmp_path_factory.mktemp("keys")),
        section_by_hash(KEY_COLUMNS[0], 2),
        KEY_COLUMNS,
    )
    stored_table.upsert(df.selectExpr("*", "1 AS version"))
    stored_table.upsert(df.where("item_nbr = 7").selectExpr("*", "2 AS version"))
    return stored_table


def count_scanned_rows(executed_df: DataFrame) -> int:
    def count_subtree_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            return count_subtree_rows(node.plan())
        return sum(
            count_subtree_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_subtree_rows(
        executed_df._jdf.queryExecution().executedPlan().executedPlan()
    )


def test_single_store_lookup_avoids_full_partition_scan(spark, table):
    matched_df = table.matching(
        create_small_df(spark, [(500,)], "store_nbr long"), KEY_COLUMNS[:1]
    )
    assert sorted(matched_df.collect()) == [
        (500, item, 1 + (item == 7)) for item in range(N_ITEMS)
    ]
    rows_per_partition = N_STORES * N_ITEMS / 2
    assert N_ITEMS < count_scanned_rows(matched_df) < rows_per_partition / 4


@pytest.mark.parametrize(
    "keys, expected",
    [
        (
            [(0, 7), (999, 399), (999, 399), (5, 400), (None, 1)],
            [(0, 7, 2), (999, 399, 1)],
        ),
        ([(None, None)], []),
        ([], []),
    ],
)
def test_lookup_handles_sparse_missing_and_null_keys(spark, table, keys, expected):
    keys_df = create_small_df(spark, keys, "store_nbr long, item_nbr long")
    assert sorted(table.matching(keys_df, KEY_COLUMNS).collect()) == expected

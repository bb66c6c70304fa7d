"""Tests that approximate neighbor search is independent of how its curves are partitioned."""

from shelfcast.models import similar


def test_search_is_partition_invariant_and_re_sorts_only_boundary_rows(
    spark, monkeypatch
):
    cells_df = spark.range(0, 3000, 1, 2).selectExpr(
        *("1L AS store_nbr", "id AS item_nbr", "date'2016-01-04' AS week_start"),
        *(
            "id % 3 = 0 AS is_query",
            "id % 41 * 1D AS a",
            "if(id % 5 = 0, 0, id % 53) * 1D AS b",
        ),
    )
    sorted_row_counts = []
    original_in_blocks = similar.in_blocks

    def spy_in_blocks(df, *args):
        sorted_row_counts.append(df.count())
        return original_in_blocks(df, *args)

    def search(n_partitions):
        monkeypatch.setattr(similar, "task_count", lambda *_: n_partitions)
        return sorted(
            similar.approximate_neighbours(cells_df, ["a", "b"], 5, window=8).collect()
        )

    monkeypatch.setattr(similar, "in_blocks", spy_in_blocks)
    expected = search(1)
    assert len(expected) == 5000 and search(11) == expected
    assert sorted_row_counts[0] < sorted_row_counts[1] < 1000

"""Approximate nearest-neighbour search across all stores, at the cost of a sort.

Queries and candidates are sorted together along a Z-order curve, which tends to preserve locality,
and each query is compared only with the candidates in a window around it (Zhang, Li and Jestes,
2012). Additional curves are shifted so that their discontinuities fall elsewhere. Most queries are
resolved within their sorted partition. Rows near partition boundaries are sorted again and split
into segments by candidate rank. Segments overlap by the window, so splits do not affect results.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.columns import SERIES_WEEK_KEY, SERIES_KEY
from shelfcast.models.arrays import to_matrix
from shelfcast.operators.ordering import in_blocks, top_per_key, with_running_totals
from shelfcast.runtime import checkpoint, task_count

NEIGHBOUR_KEY = ["neighbour_store", "neighbour_item", "neighbour_week"]
N_CURVES = 2
WINDOW = 2048
WINDOWS_PER_STRETCH = 16

# Values are quantised into 32 log-scale levels, covering up to about two thousand units.
_LEVEL_BITS = 5
_CURVE_BITS = 60
_LEVELS_PER_LOG = 4
_CURVE_SHIFT = 2.7
_FOUND = """store_nbr long, item_nbr long, neighbour_store long, neighbour_item long,
            neighbour_week date, distance double"""


def approximate_neighbours(
    df: DataFrame,
    values: Sequence[str],
    k: int,
    n_curves: int = N_CURVES,
    window: int = WINDOW,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours of each ``is_query`` row among the non-query rows.

    On each of ``n_curves`` curves, a query is compared with the ``window`` candidates on either
    side. Increasing either improves accuracy at the cost of runtime. ``distance`` is the exact
    Manhattan distance over the ``values`` columns, and ``neighbour_rank`` starts at 1.
    """
    if n_curves < 1 or window < k:
        raise ValueError(
            f"The search needs a curve or more, and a window of at least {k}"
        )
    # Keep identical vectors adjacent, with their queries spread evenly among their candidates.
    tiebreaker = F.shiftleft(F.xxhash64("vector"), 32).bitwiseXOR(
        F.hash(*SERIES_WEEK_KEY).bitwiseAND(2**31 - 1)
    )
    keyed = df.withColumn("curve", F.explode(F.lit(list(range(n_curves))))).select(
        *(*SERIES_WEEK_KEY, "is_query", "curve", F.array(*values).alias("vector")),
        _z_order_key(values).alias("place"),
    )
    sort_cols = [F.col(name) for name in ("place", "ties", *SERIES_WEEK_KEY)]
    n_partitions = task_count(df.sparkSession, n_curves * df.count())
    partitioned = keyed.repartitionByRange(
        n_partitions, "curve", "place", tiebreaker, *SERIES_WEEK_KEY
    )
    partitioned = partitioned.withColumn("ties", tiebreaker).sortWithinPartitions(
        "curve", *sort_cols
    )
    interior_matches, boundary_rows = _search_partitions(
        partitioned, len(values), k, window
    )
    counts = {"n_passed": F.expr("int(NOT is_query)")}
    indexed = with_running_totals(
        in_blocks(boundary_rows, sort_cols, ["curve"]), sort_cols, counts, ["curve"]
    )

    segment_size = WINDOWS_PER_STRETCH * window
    overlap = f"if(is_query, 0, {window})"
    segments_sql = f"sequence((n_passed - {overlap}) div {segment_size}, (n_passed + {overlap}) div {segment_size})"
    boundary_matches = (
        indexed.select(*SERIES_WEEK_KEY, "is_query", "vector", "curve", "n_passed")
        .withColumn("stretch", F.explode(F.expr(segments_sql)))
        .groupBy("curve", "stretch")
        .applyInArrow(
            lambda rows: _search_segment(rows, len(values), k, window), _FOUND
        )
    )
    nearest_first = [F.col(name) for name in ("distance", *NEIGHBOUR_KEY)]
    deduplicated = (
        boundary_matches.unionByName(interior_matches)
        .repartition(*SERIES_KEY)
        .distinct()
    )
    ranked = top_per_key(deduplicated, SERIES_KEY, nearest_first, k, "neighbour_rank")
    return ranked.select(*SERIES_KEY, "neighbour_rank", *NEIGHBOUR_KEY, "distance")


def _z_order_key(values: Sequence[str]) -> Column:
    """Quantise the values and interleave their bits, using a different offset per ``curve``."""
    n_dims = len(values)
    bits = min(_LEVEL_BITS, _CURVE_BITS // n_dims)
    coarse_levels = (level >> (_LEVEL_BITS - bits) for level in range(2**_LEVEL_BITS))
    morton_codes = [
        sum((level >> bit & 1) << bit * n_dims for bit in range(bits))
        for level in coarse_levels
    ]
    lookup_sql = f"array({', '.join(f'{code}L' for code in morton_codes)})"
    terms = []
    for dim, name in enumerate(values):
        level = (
            f"{_LEVELS_PER_LOG} * log1p(abs(`{name}`)) + curve * {_CURVE_SHIFT}D % 8"
        )
        code = f"get({lookup_sql}, try_cast(least({level}, {len(morton_codes) - 1}) AS int))"
        terms.append(f"shiftleft({code}, {dim})")
    return F.expr(" | ".join(terms))


def _search_partitions(
    sorted_df: DataFrame, n_dims: int, k: int, window: int
) -> tuple[DataFrame, DataFrame]:
    """Find neighbours for queries whose entire window lies within their sorted partition.

    Returns the matches and the boundary rows: the remaining queries and the candidates they need.
    """
    match_schema = StructType.fromDDL(_FOUND)
    fields = {field.name: field for field in [*sorted_df.schema, *match_schema]}
    schema = StructType(list(fields.values())).toNullable()
    empty_table = to_arrow_schema(schema).empty_table()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        table = pa.Table.from_batches(buffered)
        for curve in table["curve"].unique():
            rows = table.filter(pc.equal(table["curve"], curve))
            is_query = rows["is_query"].to_numpy()
            candidate_rank = np.cumsum(~is_query)
            edge_distance = np.minimum(
                candidate_rank, candidate_rank[-1] - candidate_rank
            )
            interior = rows.append_column("n_passed", [candidate_rank]).filter(
                ~is_query | (edge_distance >= window)
            )
            boundary = rows.filter(
                np.where(is_query, edge_distance < window, edge_distance <= 2 * window)
            )
            tables = [
                empty_table,
                _search_segment(interior, n_dims, k, window),
                boundary,
            ]
            combined = pa.concat_tables(tables, promote_options="permissive")
            yield from combined.cast(empty_table.schema).to_batches()

    combined = checkpoint(sorted_df.mapInArrow(search_partition, schema))
    matches = combined.where("is_query IS NULL")
    boundary_rows = combined.where("is_query IS NOT NULL")
    return matches.select(match_schema.names), boundary_rows.select(sorted_df.columns)


def _search_segment(rows: pa.Table, n_dims: int, k: int, window: int) -> pa.Table:
    """Find the ``k`` nearest candidates in each query's window within one curve segment."""
    rows = rows.sort_by([("n_passed", "ascending"), ("is_query", "ascending")])
    is_query = rows["is_query"].to_numpy()
    queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(~is_query)
    vectors = to_matrix(rows["vector"], n_dims).T
    candidate_vectors = vectors[:, candidates].copy()
    pairs = [np.empty((3, 0))]
    for query, centre in zip(queries, candidates.searchsorted(queries), strict=True):
        window_slice = slice(max(centre - window, 0), centre + window)
        distances = np.abs(
            candidate_vectors[:, window_slice] - vectors[:, [query]]
        ).sum(axis=0)
        nearest = distances.argpartition(min(k, len(distances)) - 1)[:k]
        pairs.append(
            [
                np.full(len(nearest), query),
                candidates[window_slice][nearest],
                distances[nearest],
            ]
        )
    query, candidate, distance = np.hstack(pairs)
    query_keys = rows.select(SERIES_KEY).take(query.astype(int))
    neighbour_keys = rows.select(SERIES_WEEK_KEY).take(candidate.astype(int))
    names = [*SERIES_KEY, *NEIGHBOUR_KEY, "distance"]
    return pa.table([*query_keys.columns, *neighbour_keys.columns, distance], names)

"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with few rows per key onto ``df``, whose join keys may be skewed.

    There is no broadcast hint, because lookup tables grow with the retail chain: Spark broadcasts
    one only if it is small enough, and otherwise splits the skewed partitions of a shuffle join.
    It skips that optimisation if the join shares its partitioning with an upstream or downstream
    aggregation, which is the usual case here. Adding a hash of the keys as an extra join key gives
    the join its own partitioning.
    """
    key_hash = F.hash(*keys).alias("_route")
    joined = df.select("*", key_hash).join(
        lookup.select("*", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def sized_for_join(df: DataFrame) -> DataFrame | None:
    """Return a narrow, materialised table with a broadcast hint if small, or ``None`` if empty.

    Spark has no size statistics for a checkpoint, and would shuffle the other side of the join
    before learning its size.
    """
    n_rows = df.count()
    if n_rows == 0:
        return None
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)

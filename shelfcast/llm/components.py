"""Connected components from an edge list or from pairwise comparisons within groups."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import to_bytes_and_offsets
from shelfcast.operators.joins import join_lookup, sized_for_join, union_all
from shelfcast.runtime import checkpoint

LINKS_PER_TASK = 500_000
BLOCK_MEMBERS = 256
# Members are weighted by payload size in units of this many bytes, which also bounds block bytes.
MEMBER_BYTES = 32 << 10
# A group is oversized if it has more blocks than this outside its largest component.
CROWD_BLOCKS = 64
_LINKS = "node long, component long"

# Returns a boolean matrix indicating which left payloads match which right payloads.
PairComparator = Callable[[Sequence[np.ndarray], Sequence[np.ndarray]], np.ndarray]
# Assigns nodes to new groups. Both endpoints of every required edge must still share a group.
RegroupFn = Callable[[DataFrame], DataFrame]


def _label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the minimum node reachable via edges ``a``-``b``."""
    parent = np.arange(n_nodes)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        a, b = parent[a], parent[b]
    return parent


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to its local component's minimum."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edges:
        nodes, indices = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        roots = nodes[_label_components(len(nodes), *indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[roots < nodes], "component": roots[roots < nodes]}
        )


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` and its ``component``, the minimum reachable node (the root).

    ``edges`` has two columns of non-null nodes. Each iteration redirects every edge to its target's
    minimum neighbour and contracts the edges within each partition. High-degree nodes are never
    grouping keys, only join keys, where Spark can split skewed partitions. Iteration stops once the
    edges form star graphs or fit in a single task.
    """
    a, b = edges.columns
    oriented = edges.select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    )
    edges = checkpoint(oriented.where("node != component").distinct())
    while (n_tasks := math.ceil(edges.count() / links_per_task)) > 1:
        parents = edges.groupBy("node").agg(
            F.min("component").alias("above"), F.count("*")
        )
        parents = parents.toDF("component", "above", "n_parents")
        joined = join_lookup(edges, parents, ["component"])
        if (
            parents.where("n_parents > 1").isEmpty()
            and joined.where("above IS NOT NULL").isEmpty()
        ):
            return edges
        redirected = joined.select("node", F.coalesce("above", "component"))
        contracted = redirected.repartition(n_tasks, "node").mapInArrow(
            _contract_edges, _LINKS
        )
        edges = checkpoint(contracted.distinct())
    return checkpoint(edges.coalesce(1).mapInArrow(_contract_edges, _LINKS))


def _compare_block_pairs(
    members: DataFrame, block: Column, partner: Column, comparator: PairComparator
) -> DataFrame:
    """Compare ``block`` with ``partner`` in each group and return a spanning forest per block pair.

    A block pair emits at most one edge per member, regardless of how many member pairs match.
    """

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            data, offsets = to_bytes_and_offsets(batch["payload"])
            payloads = (data[start:end] for start, end in pairwise(offsets.tolist()))
            yield from zip(
                *(column.to_numpy().tolist() for column in batch.columns[:-1]), payloads
            )

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = set()
        for (_, low, high), rows in groupby(iter_rows(batches), itemgetter(0, 1, 2)):
            *_, blocks, nodes, payloads = zip(*rows)
            n_left = blocks.count(low)
            if low == high:
                a, b = np.nonzero(comparator(payloads, payloads))
            elif 0 < n_left < len(nodes):
                a, b = np.nonzero(comparator(payloads[:n_left], payloads[n_left:]))
                b = b + n_left
            else:
                continue
            roots = _label_components(len(nodes), a, b).tolist()
            edges.update(
                (nodes[i], nodes[root]) for i, root in enumerate(roots) if root < i
            )
            if len(edges) >= LINKS_PER_TASK:
                yield pa.record_batch(list(zip(*edges)), ["node", "component"])
                edges.clear()
        if edges:
            yield pa.record_batch(list(zip(*edges)), ["node", "component"])

    low = F.least(block, partner).alias("low")
    high = F.greatest(block, partner).alias("high")
    return (
        members.select("group", low, high, block.alias("own"), "node", "payload")
        .repartition("group", "low", "high")
        .sortWithinPartitions("group", "low", "high", "own", "node")
        .mapInArrow(build_spanning_forests, _LINKS)
    )


def _compare_outer_blocks(members: DataFrame, comparator: PairComparator) -> DataFrame:
    """Compare the ``n_outer`` blocks outside each group's ``core`` with all blocks in the group."""
    in_core = F.expr("component = core")
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    row_hash = F.xxhash64("group", "node")
    block = F.when(in_core, n_outer + F.pmod(row_hash, n_inner)).otherwise(
        F.pmod(row_hash, n_outer)
    )
    n_partners = F.when(in_core, n_outer).otherwise(n_outer + n_inner)
    paired = members.select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
    )
    return _compare_block_pairs(paired, F.col("block"), F.col("partner"), comparator)


def components_within_groups(
    members: DataFrame,
    comparator: PairComparator,
    block_members: int = BLOCK_MEMBERS,
    regroup: RegroupFn | None = None,
) -> DataFrame:
    """Return the ``connected_components`` of same-group node pairs that ``comparator`` matches.

    ``members`` has integer ``group`` and ``node`` columns and a binary ``payload``. The result is
    exact without materializing all pairs, and a task holds at most two blocks of about
    ``block_members`` members:

    1. Large groups are split into blocks, and each block is compared with itself. One in eight
       members is replicated to a second block, so a group of duplicates connects at linear cost.
    2. Members still outside their group's largest component are compared with all of the group's
       blocks. The cost is the number of such members times the group size.
    3. If those members fill more than ``CROWD_BLOCKS`` blocks and ``regroup`` is provided, the
       group's nodes are regrouped instead, and steps 1 and 2 run on the new groups.
    """
    weight = F.ceil(F.length("payload") / MEMBER_BYTES).alias("weight")
    members = checkpoint(members.select("group", "node", "payload", weight))
    block = F.col("block")
    row_hash = F.xxhash64("group", "node")

    def count_blocks(total_weight: Column) -> Column:
        return F.ceil(total_weight / block_members)

    sizes = members.groupBy("group").agg(
        count_blocks(F.sum("weight")).alias("n_blocks")
    )
    large_groups = sized_for_join(checkpoint(sizes.where("n_blocks > 1")))
    if large_groups is None:
        return connected_components(
            _compare_block_pairs(members, F.lit(0), F.lit(0), comparator)
        )

    primary = F.pmod(row_hash, F.coalesce("n_blocks", F.lit(1)))
    replica = F.when(
        F.pmod(F.xxhash64(row_hash), F.lit(8)) == 0, F.floor(primary / 2)
    ).otherwise(primary)
    blocks = F.explode(F.array_distinct(F.array(primary, replica)))
    assigned = join_lookup(members, large_groups, ["group"]).withColumn("block", blocks)
    components = connected_components(
        _compare_block_pairs(assigned, block, block, comparator)
    )

    labelled = join_lookup(members, large_groups, ["group"], "inner").join(
        components, "node", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    group_stats = (
        labelled.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max_by("component", "weight").alias("core"),
            count_blocks(F.max("weight")).alias("n_inner"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("n_outer"),
        )
    )
    group_stats = checkpoint(group_stats.where("n_outer > 0"))
    is_oversized = F.col("n_outer") > CROWD_BLOCKS if regroup else F.lit(False)
    new_edges = []
    if (
        unresolved_groups := sized_for_join(group_stats.where(~is_oversized))
    ) is not None:
        new_edges.append(
            _compare_outer_blocks(
                join_lookup(labelled, unresolved_groups, ["group"], "inner"), comparator
            )
        )
    if (
        oversized_groups := sized_for_join(group_stats.where(is_oversized))
    ) is not None:
        to_regroup = join_lookup(members, oversized_groups, ["group"], "inner").select(
            "node", "payload"
        )
        to_regroup = checkpoint(to_regroup.distinct())
        regrouped = regroup(to_regroup.select("node")).join(to_regroup, "node")
        new_edges.append(components_within_groups(regrouped, comparator, block_members))
    return (
        connected_components(union_all([components, *new_edges]))
        if new_edges
        else components
    )

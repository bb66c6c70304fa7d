"""Split large candidate groups that share only a passage or template, without losing matches.

Combines the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008), and reapplies them within any group that is still oversized.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import BLOCK_MEMBERS
from shelfcast.llm.tables import materialize_table
from shelfcast.operators.joins import join_lookup, union_all
from shelfcast.runtime import checkpoint

_MEMBER_COLUMNS = ["group", "member", "node", "size"]


def _rank_shared_parts(entries: DataFrame) -> DataFrame:
    """Return each member's shared parts, with cumulative weight ``rest`` from most common to rarest.

    A ``part`` represents all shingles that occur in the same members of a group, such as those of
    one phrase. Its ID is the XOR of those members' hashes.
    """
    shingle_counts = entries.groupBy("group", "shingle").agg(
        F.bit_xor("member"), F.count("*")
    )
    shingle_counts = shingle_counts.toDF("group", "shingle", "part", "n_holders").where(
        "n_holders > 1"
    )
    frequency_window = Window.partitionBy(*_MEMBER_COLUMNS).orderBy(
        F.desc("n_holders"), "part"
    )
    parts = (
        join_lookup(entries, shingle_counts, ["group", "shingle"], "inner")
        .groupBy(*_MEMBER_COLUMNS, "part", "n_holders")
        .agg(F.sum("weight").alias("weight"))
    )
    return materialize_table(
        parts.withColumn("rest", F.sum("weight").over(frequency_window)), "parts"
    )


def _build_subgroups(ranked_parts: DataFrame, percent: int) -> DataFrame:
    """Assign candidates to subgroups by shared part, adding each one's ``name`` and ``n_members``."""
    join_keys = ["group", "part"]
    suffix_size = F.col("rest")
    size = F.col("size")
    prefix_parts = ranked_parts.where(100 * suffix_size >= percent * size)
    min_sizes = prefix_parts.groupBy(*join_keys).agg(F.min(size).alias("smallest"))
    candidates = join_lookup(prefix_parts, min_sizes, join_keys, "inner").where(
        100 * suffix_size >= percent * (size + F.col("smallest") - suffix_size)
    )
    subgroup_stats = candidates.groupBy(*join_keys).agg(
        F.bit_xor("member"), F.count("*")
    )
    subgroup_stats = subgroup_stats.toDF(*join_keys, "name", "n_members").where(
        "n_members > 1"
    )
    members = join_lookup(candidates, subgroup_stats, join_keys, "inner").withColumn(
        "subgroup", F.xxhash64(*join_keys)
    )
    return checkpoint(
        members.select(
            *_MEMBER_COLUMNS,
            suffix_size.alias("reach"),
            "subgroup",
            "name",
            "n_members",
        )
    )


def group_by_rare_shingles(
    shingle_sets: DataFrame, percent: int, max_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return ``node`` and ``group`` so that any two sets at least ``percent`` similar share a group.

    ``shingle_sets`` has a ``node`` and an array of its distinct ``shingles``. Two sets are grouped
    by their rarest shared shingle. With shingles ordered rarest first, their overlap is bounded by
    each set's suffix from that shingle, so a set joins a shingle's group only if its suffix is long
    enough to match the group's smallest set. A text with enough unique words therefore never joins
    a template's groups.

    Groups larger than ``max_members`` are split the same way using their members' suffixes, which
    groups them by pairs of shingles, then triples, and so on. A group is left intact only if
    splitting would not halve its candidate pairs, for example when its members are duplicates.
    """
    ranked_parts = _rank_shared_parts(
        shingle_sets.select(
            F.lit(0).cast("long").alias("group"),
            F.xxhash64("node", "shingles").alias("member"),
            "node",
            F.size("shingles").cast("long").alias("size"),
            F.explode("shingles").alias("shingle"),
            F.lit(1).alias("weight"),
        )
    )
    groups, finalized, is_oversized = (
        _build_subgroups(ranked_parts, percent),
        [],
        F.col("n_members") > max_members,
    )
    while not (oversized := groups.where(is_oversized)).isEmpty():
        suffixes = (
            oversized.toDF(*oversized.columns)
            .join(ranked_parts, _MEMBER_COLUMNS)
            .where("rest <= reach")
        )
        ranked_parts = _rank_shared_parts(
            suffixes.selectExpr(
                "subgroup AS `group`", *_MEMBER_COLUMNS[1:], "part AS shingle", "weight"
            )
        )
        subgroups = _build_subgroups(ranked_parts, percent)
        pair_counts = (
            subgroups.groupBy("group").sum("n_members").toDF("subgroup", "n_pairs")
        )
        unsplit = join_lookup(oversized, pair_counts, ["subgroup"]).where(
            "2 * n_pairs > pow(n_members, 2)"
        )
        finalized += [
            df.select("node", "name") for df in (groups.where(~is_oversized), unsplit)
        ]
        unsplit_ids = unsplit.selectExpr("subgroup AS `group`").distinct()
        groups = checkpoint(join_lookup(subgroups, unsplit_ids, ["group"], "left_anti"))
    return (
        union_all([*finalized, groups.select("node", "name")])
        .toDF("node", "group")
        .distinct()
    )

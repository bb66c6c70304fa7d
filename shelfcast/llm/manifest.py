"""Merkle manifest of a dataset: a single root hash, plus a witness (inclusion proof) for each row.

Each source has a tree over its rows, ordered by id, and a top-level tree combines the per-source
``subroot``s. An internal node is the SHA-256 of its children's hex digests, even if it has only one
child.

Each tree is partitioned into aligned blocks, and a task appends a block's leaves sequentially. The
block roots then serve as the leaves of the next tier, so a source of any size is distributed across
all tasks. The manifest stores the upper part of a witness once per block and computes the rest on
demand. Full witnesses are as large as the texts and are never shuffled.

The manifest also stores the block roots to support incremental appends: rows with higher ids
rebuild only the last block of their source, and existing text is never reread.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.files import HadoopPath
from shelfcast.llm.witnesses import MerkleFrontier
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ordering import with_rank
from shelfcast.runtime import checkpoint

_BLOCK_KEY = ["tree", "block"]
_LEAF_ORDER = ["doc_id", "digest"]
_TABLES = ("leaves", "roots", "blocks")
_WITNESS_SCHEMA = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class MerkleLayout:
    """Merkle tree settings: the ``fields`` hashed into each leaf and the node ``arity``.

    ``block_levels`` is the height of the subtree whose leaves a task holds in memory at once. It
    does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3
    block_levels: int = 6

    def __post_init__(self):
        if not self.fields or self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A manifest needs a field, an arity from 2 and blocks from one level"
            )

    def leaf(self) -> Column:
        """Hash a row's fields, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
        values = (F.col(name).cast("string") for name in self.fields)
        length_prefixed = (
            F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
        )

    @property
    def block_size(self) -> int:
        """The number of nodes in a full block."""
        return self.arity**self.block_levels

    def block(self) -> Column:
        """Return the block index for a node's ``position``."""
        return F.expr(f"position DIV {self.block_size}")

    def height(self, nodes: pa.Table) -> int:
        """Return a block's height, which can be below ``block_levels`` only in a single-block tree."""
        is_first_block = nodes["block"][0].as_py() == 0
        valid_heights = (
            n
            for n in range(self.block_levels)
            if is_first_block and self.arity**n >= len(nodes)
        )
        return next(valid_heights, self.block_levels)


def _assign_positions(
    nodes: DataFrame, order: Sequence[str], layout: MerkleLayout
) -> DataFrame:
    """Add each node's ``position`` and ``block`` within its ``tree``, and checkpoint the result."""
    ranked = with_rank(nodes, [F.col(name) for name in order], "position", ["tree"])
    indexed = ranked.withColumn("position", F.col("position") - 1)
    return checkpoint(indexed.withColumn("block", layout.block()))


def _build_leaves(docs: DataFrame, layout: MerkleLayout) -> DataFrame:
    # Map a null source to the empty string so that it sorts and joins like any other key.
    tree = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    return docs.select(tree, "doc_id", layout.leaf()).toDF("tree", "doc_id", "digest")


def _assign_leaf_positions(leaves: DataFrame, layout: MerkleLayout) -> DataFrame:
    # The serial number is a tiebreaker that lets any number of duplicates be split across ranges.
    leaves = checkpoint(leaves.withColumn("serial", F.monotonically_increasing_id()))
    return _assign_positions(leaves, [*_LEAF_ORDER, "serial"], layout).drop("serial")


def _compute_block_roots(nodes: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Compute the next tier of nodes: each block's root, with the block index as its position."""

    def compute_root(block: pa.Table) -> pa.Table:
        frontier = MerkleFrontier(layout.arity)
        for digest in block.sort_by("position")["digest"].to_pylist():
            frontier.append(digest)
        digest = frontier.close(layout.height(block))
        return pa.table([block["tree"][:1], block["block"][:1], [digest]], schema.names)

    schema = StructType.fromDDL("tree string, position long, digest string")
    roots = (
        nodes.select(*_BLOCK_KEY, "position", "digest")
        .groupBy(*_BLOCK_KEY)
        .applyInArrow(compute_root, schema)
    )
    return checkpoint(roots.withColumn("block", layout.block()))


def _witnessed(nodes: DataFrame, blocks: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Add each block's columns to its nodes, extending the block's ``witness`` down to each node."""
    schema = StructType([*nodes.schema, *blocks.drop(*_BLOCK_KEY).schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def extend_witnesses(block_nodes: pa.Table, block: pa.Table) -> pa.Table:
        block_nodes, [block_row] = (
            block_nodes.sort_by("position"),
            block.drop(_BLOCK_KEY).to_pylist(),
        )
        frontier = MerkleFrontier(layout.arity)
        witnesses = [[] for _ in range(len(block_nodes))]
        for digest, witness in zip(block_nodes["digest"].to_pylist(), witnesses):
            frontier.append(digest, witness)
        frontier.close(layout.height(block_nodes))
        new_columns = {
            name: [value] * len(block_nodes) for name, value in block_row.items()
        }
        block_witness = [(step["left"], step["right"]) for step in block_row["witness"]]
        new_columns["witness"] = [witness + block_witness for witness in witnesses]
        return pa.table(
            dict(zip(block_nodes.column_names, block_nodes.columns)) | new_columns,
            arrow_schema,
        )

    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    nodes, blocks = (
        side.toDF(*side.columns).groupBy(*_BLOCK_KEY) for side in (nodes, blocks)
    )
    return nodes.cogroup(blocks).applyInArrow(extend_witnesses, schema)


def _compute_block_witnesses(
    roots: DataFrame,
    layout: MerkleLayout,
    compute_root_witnesses: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row per block, with the ``witness`` for its root in ``roots``.

    ``compute_root_witnesses`` takes the root ``digest`` of each ``tree`` and returns the rest of
    the witness above it.
    """
    if roots.where("position > 0").isEmpty():
        return compute_root_witnesses(roots).withColumn("block", F.lit(0).cast("long"))
    parent_blocks = _compute_block_witnesses(
        _compute_block_roots(roots, layout), layout, compute_root_witnesses
    )
    witnesses = _witnessed(roots, parent_blocks, layout)
    return witnesses.drop("block", "digest").withColumnRenamed("position", "block")


def _compute_subroot_witnesses(subroots: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Return each source tree's ``subroot``, the dataset ``root`` and the ``witness`` linking them."""

    def with_empty_witness(root: DataFrame) -> DataFrame:
        return root.selectExpr(
            "tree", "digest AS root", f"CAST(array() AS {_WITNESS_SCHEMA}) AS witness"
        )

    nodes = _assign_positions(
        subroots.selectExpr("'' AS tree", "tree AS name", "digest"), ["name"], layout
    )
    blocks = checkpoint(
        _compute_block_witnesses(
            _compute_block_roots(nodes, layout), layout, with_empty_witness
        )
    )
    witnesses = _witnessed(nodes, blocks, layout)
    return witnesses.selectExpr("name AS tree", "digest AS subroot", "root", "witness")


def folded_root(leaf: Column, witness: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its witness."""
    return F.aggregate(
        witness,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's indexed ``leaves``, its block ``roots`` and the witnesses of its ``blocks``."""

    leaves: DataFrame
    roots: DataFrame
    blocks: DataFrame
    layout: MerkleLayout

    @classmethod
    def build(cls, docs: DataFrame, layout: MerkleLayout = MerkleLayout()) -> Self:
        """Build a manifest from rows with ``doc_id``, ``source`` and the layout's fields.

        Null and the empty string hash differently in every field, and texts are never truncated. A
        null source is treated as a separate source. Null sources and null ids sort first. Rows with
        the same id are ordered by digest, and each duplicate row gets its own leaf. Other columns
        are ignored. Empty input produces no leaves and no root.
        """
        leaves = _assign_leaf_positions(_build_leaves(docs, layout), layout)
        return cls._above(leaves, _compute_block_roots(leaves, layout), layout)

    @classmethod
    def _above(cls, leaves: DataFrame, roots: DataFrame, layout: MerkleLayout) -> Self:
        blocks = _compute_block_witnesses(
            roots, layout, lambda subroots: _compute_subroot_witnesses(subroots, layout)
        )
        return cls(leaves, roots, checkpoint(blocks), layout)

    def append(self, docs: DataFrame) -> Self:
        """Return a manifest with ``docs`` appended, equivalent to calling ``build`` on all rows.

        Full blocks before a source's first new row keep their roots. Increasing ids therefore
        rebuild at most one existing block per source, while an out-of-order id rebuilds every block
        from its position onward. Rows already in the manifest are added again as new leaves, and
        empty input changes nothing.
        """
        new_leaves = checkpoint(_build_leaves(docs, self.layout))
        rebuild_starts = self._reopened_by(new_leaves)
        needs_rebuild = F.expr("nvl(block >= reopened, false)")
        existing_leaves = join_lookup(self.leaves, rebuild_starts, ["tree"])
        tail = (
            existing_leaves.where(needs_rebuild)
            .select(new_leaves.columns)
            .union(new_leaves)
        )
        tail = (
            join_lookup(
                _assign_leaf_positions(tail, self.layout), rebuild_starts, ["tree"]
            )
            .withColumn(
                "position",
                F.col("position") + F.col("reopened") * self.layout.block_size,
            )
            .withColumn("block", self.layout.block())
        )
        leaves = (
            existing_leaves.where(~needs_rebuild)
            .unionByName(tail)
            .select(self.leaves.columns)
        )
        roots = join_lookup(self.roots, rebuild_starts, ["tree"]).where(
            "nvl(position < reopened, true)"
        )
        roots = roots.drop("reopened").unionByName(
            _compute_block_roots(tail, self.layout)
        )
        return self._above(checkpoint(leaves), checkpoint(roots), self.layout)

    def _reopened_by(self, new_leaves: DataFrame) -> DataFrame:
        """Find the first block to rebuild (``reopened``) in each ``tree`` that has new leaves."""
        sort_key = F.struct(*_LEAF_ORDER)
        min_new_keys = new_leaves.groupBy("tree").agg(F.min(sort_key).alias("first"))
        preceding = join_lookup(self.leaves, min_new_keys, ["tree"], "inner").where(
            sort_key <= F.col("first")
        )
        insert_positions = preceding.groupBy("tree").agg(F.count("*").alias("position"))
        insert_positions = min_new_keys.join(insert_positions, "tree", "left").fillna(
            {"position": 0}
        )
        return checkpoint(
            insert_positions.select("tree", self.layout.block().alias("reopened"))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a manifest written by ``save``."""
        layout = MerkleLayout(
            **json.loads(HadoopPath(spark, f"{folder}/layout.json").read_text())
        )
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in _TABLES), layout
        )

    def save(self, folder: str) -> None:
        """Save the manifest to a new folder. It stores one digest per row and no document text."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        layout_json = json.dumps(asdict(self.layout))
        HadoopPath(self.leaves.sparkSession, f"{folder}/layout.json").publish_text(
            layout_json
        )

    def root(self) -> str | None:
        """Return the dataset's root digest, or None if the dataset is empty."""
        return next((row.root for row in self.blocks.select("root").take(1)), None)

    def witnesses(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``witness`` per row."""
        return self._with_witnesses(self.leaves)

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify a later copy of the dataset, returning the ``witnesses`` with a ``verified`` flag.

        ``folded_root`` is the root recomputed from the current row and its stored witness, or null
        if the id no longer exists. If several rows share the id, an unchanged row takes precedence;
        otherwise the row with the smallest digest is used.
        """
        join_key = F.struct("doc_id").alias("key")
        current = checkpoint(docs.select(join_key, self.layout.leaf().alias("digest")))
        unchanged = current.selectExpr("digest", "true AS unchanged").distinct()
        min_digest_by_id = current.groupBy("key").agg(F.min("digest").alias("present"))
        leaves = join_lookup(self.leaves.select("*", join_key), unchanged, ["digest"])
        leaves = join_lookup(leaves, min_digest_by_id, ["key"]).selectExpr(
            *self.leaves.columns, "if(unchanged, digest, present) AS present"
        )
        return (
            self._with_witnesses(leaves, "present")
            .withColumn("folded_root", folded_root(F.col("present"), F.col("witness")))
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
            .drop("present")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of rows in ``docs`` that are not in the manifest."""
        current = docs.select("doc_id", self.layout.leaf().alias("leaf"))
        known_digests = self.leaves.selectExpr("digest AS leaf").distinct()
        return join_lookup(current, known_digests, ["leaf"], "left_anti").select(
            current.columns
        )

    def _with_witnesses(self, leaves: DataFrame, *extra_columns: str) -> DataFrame:
        return _witnessed(leaves, self.blocks, self.layout).selectExpr(
            *("doc_id", "substr(nullif(tree, ''), 2) AS source", "digest AS leaf"),
            *("subroot", "root", "witness", *extra_columns),
        )

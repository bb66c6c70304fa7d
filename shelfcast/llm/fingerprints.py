"""Merkle trees of documents, in built-in functions alone.

A text is cut into sections, those into paragraphs, and those into sentences, without losing a
character. A node's digest covers those of its children. Equal roots therefore mean equal texts, and
an edit is found by following only the branches that differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.expressions import (
    array_scan,
    array_sum,
    let,
    text_or_empty,
    with_struct_fields,
)

# Marks that end a sentence in Latin, East Asian, Arabic, Indic, Armenian and Ethiopic writing.
SENTENCE_TERMINATORS = ".!?…。．！？｡؟۔।॥։።"

# Each level below the root, and a pattern whose matches tile the text of the level above. A section
# ends at a blank line or before a Markdown heading, and a paragraph at a line break.
TREE_LEVELS = (
    ("section", r"(?s)(?=.)[^\n]*+(?:\n(?![\r\n]|#{1,6} )[^\n]++)*+[\r\n]*+"),
    ("paragraph", r"(?s)(?=.)[^\n]*+[\r\n]*+"),
    (
        "sentence",
        rf"(?s)(?=.)[^{SENTENCE_TERMINATORS}]*+[{SENTENCE_TERMINATORS}]*+\s*+",
    ),
)
DIGEST_CHARS = 64


def _build_node(text: Column, level: str, below: Sequence[tuple[str, str]]) -> Column:
    def digest(content: Column) -> Column:
        # The level's name keeps a leaf from passing for an inner node.
        return F.sha2(F.concat_ws(":", F.lit(level), content), 256).alias("digest")

    if not below:
        return F.struct(digest(text), F.length(text).cast("long").alias("n_chars"))
    (name, pattern), *rest = below
    parts = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        F.transform(parts, lambda part: _build_node(part, name, rest)),
        lambda nodes: F.struct(
            digest(nodes.digest),
            array_sum(nodes.n_chars).alias("n_chars"),
            nodes.alias("children"),
        ),
    )


def build_merkle_tree(text: Column) -> Column:
    """Nested structs of a SHA-256 ``digest``, ``n_chars`` and ``children``. Null is empty text."""
    return _build_node(F.coalesce(text, F.lit("")), "document", TREE_LEVELS)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add each text's ``tree`` and the digest of its root, the ``fingerprint``.

    Null and empty texts share the fingerprint of a root without children. Every character of a text
    of any length counts. Repeated rows get equal answers, and an empty table gives no rows. Input
    columns with the two added names are replaced.
    """
    fields = let(
        build_merkle_tree(text_or_empty()),
        lambda tree: F.struct(tree.digest.alias("fingerprint"), tree.alias("tree")),
    )
    return with_struct_fields(docs, fields)


def tree_similarity(tree: Column, other: Column) -> Column:
    """From 0 to 1: the Jaccard similarity of two trees' distinct leaves, weighted by their length.

    Equal roots give 1, even for empty texts. Moving a sentence changes the root but not this.
    """

    def leaves(root: Column) -> Column:
        nodes = root.children
        for _ in TREE_LEVELS[1:]:
            nodes = F.flatten(nodes.children)
        return F.transform(
            nodes, lambda leaf: F.concat_ws("", leaf.digest, leaf.n_chars)
        )

    def chars(some: Column) -> Column:
        lengths = F.transform(
            some, lambda leaf: F.substr(leaf, F.lit(DIGEST_CHARS + 1))
        )
        return array_sum(lengths.cast("array<long>"))

    def jaccard(a: Column, b: Column) -> Column:
        return chars(F.array_intersect(a, b)) / chars(F.array_union(a, b))

    overlap = let(leaves(tree), lambda a: let(leaves(other), lambda b: jaccard(a, b)))
    return F.when(tree.digest == other.digest, 1.0).otherwise(overlap)


def locate_edits(versions: DataFrame, old: Column, new: Column) -> DataFrame:
    """The sentences that only one of the trees ``old`` and ``new`` of a ``doc_id`` has.

    Gives ``doc_id``, ``change`` (removed or added), the ``path`` of section, paragraph and sentence
    numbers from 0, and ``start`` and ``end`` in code points of that version. Branches that both
    trees have are not entered, wherever they stand, so a mere move is no edit. Of equal branches,
    the first ones are paired off. Rows with one id count as repeats of one pair of versions.
    """

    def root(change: str, tree: Column) -> Column:
        return F.struct(F.lit(change).alias("change"), tree.alias("node"))

    pairs = versions.select("doc_id", old.alias("old"), new.alias("new"))
    pairs = pairs.where("old.digest != new.digest").dropDuplicates(["doc_id"])
    nodes = pairs.select(
        "doc_id",
        F.inline(F.array(root("removed", F.col("old")), root("added", F.col("new")))),
        F.array().cast("array<int>").alias("path"),
        F.lit(0).cast("long").alias("start"),
    )
    children = F.col("node.children")
    ends = array_scan(children.n_chars, lambda a, b: a + b)
    placed = F.arrays_zip(children.alias("node"), ends.alias("end"))
    copy = F.row_number().over(
        Window.partitionBy("doc_id", "change", "digest").orderBy("start")
    )
    n_sides = F.count("*").over(Window.partitionBy("doc_id", "digest", "copy"))
    for _ in TREE_LEVELS:
        nodes = nodes.select(
            "*", F.posexplode(placed).alias("number", "child")
        ).selectExpr(
            *("doc_id", "change", "child.node", "child.node.digest"),
            "array_append(path, number) AS path",
            "start + child.end - child.node.n_chars AS start",
        )
        nodes = (
            nodes.withColumn("copy", copy)
            .withColumn("n_sides", n_sides)
            .where("n_sides = 1")
        )
    return nodes.selectExpr(
        "doc_id", "change", "path", "start", "start + node.n_chars AS end"
    )

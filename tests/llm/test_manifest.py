"""Test the dataset manifest against an in-memory reference Merkle tree built level by level."""

import hashlib
from dataclasses import replace
from itertools import groupby

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from shelfcast.llm.__main__ import main
from shelfcast.llm.manifest import MerkleLayout, Manifest
from shelfcast.llm.witnesses import MerkleFrontier
from shelfcast.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root of the given digests and a witness (inclusion proof) for each."""
    positions, witnesses = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, witness in zip(positions, witnesses):
            start = position - position % arity
            witness.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], witnesses


def reference_manifest(rows, arity=3):
    """Return each row with its leaf hash, source subtree root, manifest root and witness."""

    def sort_key(row):
        doc_id, source = row[:2]
        source_key = source is not None, (source or "").encode()
        return source_key, doc_id is not None, doc_id, plain_leaf(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        reference_merkle_tree(list(map(plain_leaf, group)), arity)
        for group in source_groups
    ]
    root, source_witnesses = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, plain_leaf(row), subroot, root, witness + source_witness)
        for group, (subroot, witnesses), source_witness in zip(
            source_groups, subtrees, source_witnesses
        )
        for row, witness in zip(group, witnesses)
    ]


def assert_witnesses_match_rows(rows, witnesses_df, arity=3):
    actual = [
        (*row[:-1], list(map(tuple, row.witness))) for row in witnesses_df.collect()
    ]
    expected = [
        (*row[:2], *digests) for row, *digests in reference_manifest(rows, arity)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def make_document_rows(source, ids):
    return [(doc_id, source, "en", 1, f"text {doc_id}") for doc_id in ids]


@settings(max_examples=100, deadline=None)
@given(strategies.integers(1, 90), strategies.integers(2, 5))
def test_incremental_witnesses_match_full_tree(n_leaves, arity):
    leaves = [digest(str(i)) for i in range(n_leaves)]
    root, expected = reference_merkle_tree(leaves, arity)
    frontier = MerkleFrontier(arity)
    witnesses = [[] for _ in leaves]
    for leaf, witness in zip(leaves, witnesses):
        frontier.append(leaf, witness)
    assert all(
        full_witness[: len(prefix)] == prefix
        for prefix, full_witness in zip(witnesses, expected)
    )
    assert (frontier.close(len(expected[0])), witnesses) == (root, expected)


@pytest.mark.parametrize(
    "layout", [MerkleLayout(block_levels=1), MerkleLayout(arity=2, block_levels=3)]
)
def test_block_layout_does_not_affect_digests(spark, many_tasks, layout):
    sizes = {"hot": 25, None: 3, "": 1, "é": 9, "😀": 2, "￿": 4, "Z": 8}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    texts = [*EDGE_CASE_TEXTS, "long " * 50_000]
    rows = [
        (7 - n, s, [None, "-"][n % 2], n or None, texts[n % 8])
        for n, s in enumerate(sources)
    ]
    rows += [rows[0], (None, *rows[1][1:]), (*rows[2][:4], "another text with that id")]
    manifest = Manifest.build(
        with_conflicting_columns(create_small_df(spark, rows, SCHEMA)).repartition(3),
        layout,
    )
    assert_witnesses_match_rows(rows, manifest.witnesses(), layout.arity)


def test_append_matches_full_rebuild(spark):
    ids_by_source = {
        "rising": (range(14), range(14, 23)),
        "full blocks": (range(8), [8]),
        "in between": (range(0, 26, 2), [11, 99]),
        "in front": (range(6), [None, -1]),
        "repeated": ([None, None, 5, 5, 5], [5, 5]),
        "untouched": (range(7), []),
        "new": ([], range(5)),
        None: ([0], [1]),
    }
    existing_rows, new_rows = (
        [
            row
            for source, ids in ids_by_source.items()
            for row in make_document_rows(source, ids[batch_index])
        ]
        for batch_index in (0, 1)
    )
    manifest = Manifest.build(
        create_small_df(spark, existing_rows, SCHEMA),
        MerkleLayout(arity=2, block_levels=2),
    )
    updated = manifest.append(
        with_conflicting_columns(create_small_df(spark, new_rows, SCHEMA))
    )
    assert_witnesses_match_rows(existing_rows + new_rows, updated.witnesses(), arity=2)


def test_append_does_not_rehash_full_blocks(spark):
    rows = make_document_rows("a", range(12))
    manifest = Manifest.build(
        create_small_df(spark, rows[:10], SCHEMA), MerkleLayout(block_levels=2)
    )
    # Deliberately corrupt the full block's leaves so that rehashing them gives the wrong root.
    corrupted_leaves = manifest.leaves.withColumn(
        "digest", F.expr("if(block = 0, '', digest)")
    )
    updated = replace(manifest, leaves=corrupted_leaves).append(
        create_small_df(spark, rows[10:], SCHEMA)
    )
    assert updated.root() == reference_manifest(rows)[0][3]


def test_cli_builds_manifest_incrementally(spark, tmp_path):
    rows = make_document_rows("a", range(4))
    extra_args = []
    for batch_index, batch in enumerate([[], rows, []]):
        batch_dir = f"{tmp_path}/{batch_index}"
        create_small_df(spark, batch, SCHEMA).write.parquet(
            f"{batch_dir}/documents.parquet"
        )
        main(["dataset_manifest", batch_dir, f"{batch_dir}/out", *extra_args])
        extra_args = ["--earlier", f"{batch_dir}/out/files"]
    assert_witnesses_match_rows(rows, spark.read.parquet(f"{batch_dir}/out/rows"))
    with pytest.raises(SystemExit):
        main(["quality_rules", batch_dir, f"{batch_dir}/other", *extra_args])


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(n, "a", "en", 1, text) for n, text in zip([1, 2, 3, 4, 4, None], "uvwxyz")]
    docs = create_small_df(spark, rows, SCHEMA)
    Manifest.build(docs).save(f"{tmp_path}/manifest")
    manifest = Manifest.load(spark, f"{tmp_path}/manifest")
    assert manifest.root() == reference_manifest(rows)[0][3]

    modified_df = docs.withColumn("text", F.replace("text", F.lit("u"), F.lit("")))
    modified_df = with_conflicting_columns(
        modified_df.withColumn("doc_id", F.expr("if(doc_id = 2, 9, doc_id)"))
    )
    audit = manifest.audit(modified_df).collect()
    failed = [
        (row.doc_id, row.folded_root is None) for row in audit if not row.verified
    ]
    assert len(audit) == 6 and sorted(failed) == [(1, False), (2, True)]
    assert sorted(row.doc_id for row in manifest.unlisted(modified_df).collect()) == [
        1,
        9,
    ]


def test_empty_table_has_no_root(spark):
    docs = create_small_df(spark, [], SCHEMA)
    manifest = Manifest.build(docs)
    assert manifest.root() is None and manifest.audit(docs).collect() == []

"""Tests for Merkle fingerprints: tree structure, root equality, similarity and edit detection."""

import hashlib
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.fingerprints import (
    tree_similarity,
    locate_edits,
    build_merkle_tree,
    with_fingerprints,
)
from shelfcast.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
)

TEXT = "# One\nFirst é. Second 😀!\n\nThird.\nFourth. Fifth.\n# Two\nSixth"
PAIRS_SCHEMA = "doc_id long, old string, new string"


def digest(*parts):
    return hashlib.sha256(":".join(parts).encode()).hexdigest()


def _split_text(text, is_boundary):
    boundaries = [i for i in range(1, len(text)) if is_boundary(text[:i], text[i:])]
    return [
        text[start:end] for start, end in pairwise([0, *boundaries, len(text)]) if text
    ]


def _ends_section(done, rest):
    trailing_newlines = done[len(done.rstrip("\n")) :]
    return rest[0] != "\n" and (
        len(trailing_newlines) > 1 or (trailing_newlines and rest.startswith("# "))
    )


def _ends_sentence(done, rest):
    terminators = ".!?。！؟।"
    between_terminators = done[-1] in terminators and rest[0] in terminators
    return (
        done.rstrip(" \n").endswith(tuple(terminators))
        and rest[0] not in " \n"
        and not between_terminators
    )


def reference_tree(text):
    """Split text into nested sections, paragraphs and sentences by checking every position."""
    return [
        [
            _split_text(paragraph, _ends_sentence)
            for paragraph in _split_text(section, lambda a, b: a[-1] == "\n" != b[0])
        ]
        for section in _split_text(text, _ends_section)
    ]


def reference_root_hash(node, levels=("document", "section", "paragraph", "sentence")):
    content = (
        [reference_root_hash(child, levels[1:]) for child in node]
        if levels[1:]
        else [node]
    )
    return digest(levels[0], *content)


def reference_similarity(*texts):
    a, b = (
        {s for section in reference_tree(t) for paragraph in section for s in paragraph}
        for t in texts
    )
    return sum(map(len, a & b)) / sum(map(len, a | b)) if a | b else 1


def test_root_hash_and_similarity_match_reference_on_multilingual_text(spark):
    rng = random.Random(1)
    parts = ["ab", "漢字", "😀", " ", "\n", "\n", "# ", ".", "?", "。", "！", "؟", "।"]
    pairs = [["".join(rng.choices(parts, k=30)) for _ in range(2)] for _ in range(200)]
    chinese = "".join(f"这是第{n}句话。" for n in range(200))
    pairs.append([chinese, chinese.replace("第7句", "第柒句")])
    old_tree = build_merkle_tree(F.col("old"))
    new_tree = build_merkle_tree(F.col("new"))
    pairs_df = create_small_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], PAIRS_SCHEMA
    )
    rows = by_id(
        pairs_df.select(
            "doc_id",
            old_tree.digest.alias("root"),
            tree_similarity(old_tree, new_tree).alias("near"),
        )
    )
    assert [row.root for row in rows] == [
        reference_root_hash(reference_tree(text)) for text, _ in pairs
    ]
    assert [row.near for row in rows] == pytest.approx(
        [reference_similarity(*pair) for pair in pairs]
    )
    assert rows[-1].near > 0.99


def test_root_hash_covers_sections_paragraphs_and_sentences(spark):
    sections = [
        [["# One\n"], ["First é. ", "Second 😀!\n\n"]],
        [["Third.\n"], ["Fourth. ", "Fifth.\n"]],
        [["# Two\n"], ["Sixth"]],
    ]
    fingerprinted_df = with_fingerprints(documents(spark, [TEXT]))
    assert not uses_python_worker(fingerprinted_df)
    assert fingerprinted_df.first().fingerprint == reference_root_hash(sections)


def test_root_hashes_are_equal_iff_texts_are_equal(spark):
    rng = random.Random(0)
    parts = ["a", ".", " ", "\n", "\r", "# ", "?", " "]
    long_texts = [
        generate_text(0, 100_000),
        generate_text(0, 100_000) + " ",
        "x" * 10**6,
        "a\n" * 50_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *long_texts,
        *("".join(rng.choices(parts, k=5)) for _ in range(1500)),
    ]
    docs = with_conflicting_columns(documents(spark, texts, [None, 1] * len(texts)))
    rows = (
        with_fingerprints(docs)
        .select("text", "fingerprint", "tree.n_chars", "row")
        .collect()
    )
    assert len(rows) == len(texts)
    assert all(
        row.n_chars == len(row.text or "") and row.row == "theirs" for row in rows
    )
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )
    assert with_fingerprints(documents(spark, [])).isEmpty()


def test_similarity_is_fraction_of_text_in_shared_leaves(spark):
    pairs = [
        (0, TEXT, TEXT),
        (1, None, ""),
        (2, "Abc. Defgh. ", "Abc. Xy. "),
        (3, TEXT, generate_text(0, 50)),
        (4, TEXT, None),
    ]
    similarity = tree_similarity(
        build_merkle_tree(F.col("old")), build_merkle_tree(F.col("new"))
    ).alias("near")
    rows = by_id(
        create_small_df(spark, pairs, PAIRS_SCHEMA).select("doc_id", similarity)
    )
    assert [row.near for row in rows] == pytest.approx([1, 1, 5 / 16, 0, 0])


def test_locate_edits_reports_added_and_removed_spans(spark):
    long_text = generate_text(0, 20_000)
    pairs = [
        *[(1, TEXT, TEXT.replace("Fifth", "Changed"))] * 2,
        (2, TEXT, TEXT),
        (3, "A. B.\n\nC.\n\n", "C.\n\nA. B.\n\n"),
        (4, "Go. Go. ", "Go. Go. Go. "),
        (5, long_text, "New!\n" + long_text),
        (None, None, "Only."),
    ]
    pairs_df = with_conflicting_columns(create_small_df(spark, pairs, PAIRS_SCHEMA))
    trees = build_merkle_tree(F.col("old")), build_merkle_tree(F.col("new"))
    offset = TEXT.index("Fifth")
    assert sorted(map(tuple, locate_edits(pairs_df, *trees).collect()), key=str) == [
        (1, "added", [1, 1, 1], offset, offset + 9),
        (1, "removed", [1, 1, 1], offset, offset + 7),
        (4, "added", [0, 0, 2], 8, 12),
        (5, "added", [0, 0, 0], 0, 5),
        (None, "added", [0, 0, 0], 0, 5),
    ]
    assert locate_edits(pairs_df.limit(0), *trees).isEmpty()

"""Tests for near-duplicate grouping against a pure-Python all-pairs reference implementation."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import components
from shelfcast.llm import minhash as kernel
from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import MinHash, intersection_sizes, shingle_sets
from shelfcast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfcast.llm.rare_shingles import group_by_rare_shingles
from shelfcast.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def reference_shingles(text, size):
    lowered = [word.encode().lower() for word in words(text)]
    starts = range(max(len(lowered) - size, 0) + 1) if lowered else ()
    return {tuple(lowered[start : start + size]) for start in starts}


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def reference_duplicate_groups(texts: dict, minhash):
    sets = {
        doc_id: reference_shingles(text, minhash.shingle_words)
        for doc_id, text in texts.items()
    }

    def meets_jaccard_threshold(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= minhash.percent * (
            len(a) + len(b) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if meets_jaccard_threshold(sets[a], sets[b])
    ]
    labels = reference_connected_components(sets, edges)
    return [(i, len(sets[i]), labels[i], labels[i] == i) for i in sorted(sets)]


def apply_random_edits(text, n_edits, rng):
    edited_words = words(text)
    for i in rng.sample(range(len(edited_words)), n_edits):
        edited_words[i] = f"w{rng.random()}"
    return " ".join(edited_words)


def test_chunked_intersection_sizes_are_exact(monkeypatch):
    monkeypatch.setattr(kernel, "MATRIX_CELLS", 100)
    texts = [
        apply_random_edits(generate_text(seed % 2, 80), seed, random.Random(seed))
        for seed in range(12)
    ]
    hashed = shingle_sets(pa.array(texts), 3)
    reference = [reference_shingles(text, 3) for text in texts]
    expected = np.array([[len(a & b) for b in reference] for a in reference])
    assert (intersection_sizes(hashed, hashed) == expected).all()
    assert (intersection_sizes(hashed[:5], hashed[5:]) == expected[:5, 5:]).all()


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 100, 170])
def test_similarity_estimates_and_band_collision_rates_match_theory(bits, shared):
    minhash = MinHash(bits=bits)
    similarity = shared / 200
    pools = np.random.default_rng(shared).integers(0, 2**64, (400, 200), np.uint64)
    n_exclusive = (200 - shared) // 2
    a = minhash.minima(pools[:, : shared + n_exclusive])
    b = minhash.minima(pools[:, n_exclusive:])
    assert minhash.signatures(a).shape == (400, 32 * bits)
    estimates = minhash.estimates(
        minhash.signatures(a), minhash.signatures(b)
    ).diagonal()
    match_prob = 0.5**bits + (1 - 0.5**bits) * similarity
    assert estimates.mean() == pytest.approx(similarity, abs=0.012)
    expected_std = (match_prob * (1 - match_prob) / 256) ** 0.5 / (1 - 0.5**bits)
    assert estimates.std() == pytest.approx(expected_std, rel=0.15)
    band_collisions = minhash.band_keys(a) == minhash.band_keys(b)
    assert band_collisions.mean() == pytest.approx(
        similarity**minhash.band_rows, abs=0.015
    )


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 500),
    ]
    edges += [tuple(rng.sample(range(200, 320), 2)) for _ in range(70)]
    components_df = connected_components(
        create_small_df(spark, edges * 2, "a long, b long"), links_per_task=90
    )
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        (n, c) for n, c in labels.items() if n != c
    )


@pytest.mark.parametrize(
    "minhash, block_members", [(MinHash(3, 85), 16), (MinHash(), 256)]
)
def test_groups_match_all_pairs_reference(spark, many_tasks, minhash, block_members):
    rng = random.Random(1)
    edit_chain = [generate_text(1, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    threshold_texts = [" ".join(f"n{i}" for i in range(n)) for n in (87, 102, 121)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *threshold_texts,
        *(
            apply_random_edits(generate_text(2, 150), rng.randint(0, 8), rng)
            for _ in range(130)
        ),
        *(
            generate_text(3, 70) + " " + generate_text(100 + seed, 25)
            for seed in range(50)
        ),
        *[generate_text(4, 40)] * 60,
        *(generate_text(4, 40).upper(), "ÉA b", "éa b", "Two\tWORDS", "two words two"),
        *(
            generate_text(5, 40_000),
            apply_random_edits(generate_text(5, 40_000), 50, rng),
            generate_text(5, 40_000)[:100_000],
        ),
    ]
    ids = rng.sample(range(-(10**15), 10**15), len(texts))
    docs = with_conflicting_columns(documents(spark, texts, ids))
    actual = by_id(find_near_duplicate_groups(docs, minhash, block_members))
    assert list(map(tuple, actual)) == reference_duplicate_groups(
        dict(zip(ids, texts)), minhash
    )


def collect_groups_by_node(spark, sets, percent, max_members=256):
    shingles_df = create_small_df(
        spark, list(enumerate(map(list, sets))), "node long, shingles array<long>"
    )
    groups = defaultdict(set)
    for node, group in group_by_rare_shingles(
        shingles_df, percent, max_members
    ).collect():
        groups[node].add(group)
    return groups


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_rare_shingle_groups_cover_all_similar_pairs(spark, percent):
    rng = random.Random(percent)
    sets = [set(rng.sample(range(24), rng.randint(1, 23))) for _ in range(150)]
    sets += [set(range(100, 117)), set(range(100, 120)), {-1}, {-1}]
    groups = collect_groups_by_node(spark, sets, percent, max_members=30)
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        assert 100 * len(a & b) < percent * len(a | b) or groups[i] & groups[j]


def test_shared_template_alone_does_not_create_candidate_group(spark):
    sets = [{*range(-100, 0), *range(50 * n, 50 * n + 10 + n % 30)} for n in range(200)]
    groups = collect_groups_by_node(spark, [*sets, sets[5] - {-1}], 85)
    assert set(groups) == {5, 200} and len(groups[5]) == 1


def test_grouping_scales_near_linearly_with_only_common_shingles(spark):
    def generate_template_shingles(rng):
        """Return shingles for a template with eight fields, each one of twelve common phrases."""
        phrases = (12 * field + rng.randrange(12) for field in range(8))
        return {
            *range(-40, 0),
            *(5 * phrase + n for phrase in phrases for n in range(5)),
        }

    rng = random.Random(0)
    for n_sets in (600, 2400):
        sets = [generate_template_shingles(rng) for _ in range(n_sets)]
        sets += [shingles - set(range(60)) | set(range(5)) for shingles in sets[:20]]
        groups = collect_groups_by_node(spark, sets, 85, max_members=24)
        sizes = Counter(
            group for node_groups in groups.values() for group in node_groups
        )
        assert max(sizes.values()) <= 24 and sizes.total() <= 4 * n_sets
        membership = np.array(
            [[shingle in shingles for shingle in range(-40, 480)] for shingles in sets],
            float,
        )
        overlap = membership @ membership.T
        edges = np.argwhere(np.triu(100 * overlap >= 85 * (160 - overlap), 1))
        assert len(edges) >= 20 and all(groups[i] & groups[j] for i, j in edges)


def test_splitting_oversized_buckets_preserves_duplicate_groups(spark, monkeypatch):
    monkeypatch.setattr(components, "CROWD_BLOCKS", 1)
    rng, minhash = random.Random(2), MinHash(3, 85)
    texts = [
        f"{generate_text(0, 100)} {generate_text(seed, rng.randint(6, 60))}"
        for seed in range(1, 250)
    ]
    texts += [apply_random_edits(text, rng.randint(1, 5), rng) for text in texts[:60]]
    actual = by_id(
        find_near_duplicate_groups(documents(spark, texts), minhash, block_members=8)
    )
    assert list(map(tuple, actual)) == reference_duplicate_groups(
        dict(enumerate(texts)), minhash
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    texts = [text, text, text + " more", text, other_text, other_text, None, ""]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, 5, 3, 5, 8, 8, 9, 10])
    )
    groups = [(r.component_id, r.kept) for r in by_id(find_near_duplicate_groups(docs))]
    assert groups[:4] == [(None, True), (3, True), (3, False), (3, False)]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in by_id(deduplicated_df)] == [None, 3, 8, 9, 10]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()

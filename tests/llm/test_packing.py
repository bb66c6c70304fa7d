"""Tests for sequence packing: least-squares optimality, packing efficiency and token round trips."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from shelfcast.llm import packing
from shelfcast.llm.packing_plan import (
    best_fit_decreasing,
    find_exact_patterns,
    fit_repeats,
    plan_layouts,
)
from shelfcast.llm.tokenization import read_tokenizer_file
from shelfcast.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def count_sequences(layouts):
    return sum(layout.repeats for layout in layouts)


def assert_layouts_match_histogram(layouts, histogram, capacity):
    packed_counts = Counter()
    for layout in layouts:
        assert layout.repeats > 0 and layout.free == capacity - sum(layout.lengths) >= 0
        for length in layout.lengths:
            packed_counts[length] += layout.repeats
    assert packed_counts == histogram


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


def test_finds_all_exact_patterns_of_up_to_three_chunks():
    counts = np.array([0, 1, 1, 0, 1, 1, 1, 0, 1])
    expected = {(8, 0, 0), (6, 2, 0), (6, 1, 1), (5, 2, 1), (4, 4, 0), (4, 2, 2)}
    assert set(map(tuple, find_exact_patterns(counts).tolist())) == expected


@pytest.mark.parametrize("seed", range(8))
def test_fit_satisfies_nonnegative_least_squares_optimality_conditions(seed):
    counts = np.random.default_rng(seed).integers(0, 50, 41) * np.linspace(
        0, 1, 41
    ) ** (seed % 3)
    counts[0] = 0
    patterns = find_exact_patterns(counts)
    matrix = np.array([np.bincount(pattern, minlength=41) for pattern in patterns]).T[
        1:
    ]
    repeats = fit_repeats(patterns, counts)
    negative_gradient = matrix.T @ (counts[1:] - matrix @ repeats)
    assert repeats.min() >= 0 and negative_gradient.max() < 2e-3
    assert np.abs(negative_gradient[repeats > 0]).max() < 1e-6


@settings(max_examples=60, deadline=None)
@given(strategies.data(), strategies.sampled_from([1, 2, 7, 64, 1024, 1500, 8192]))
def test_plan_includes_every_chunk_exactly_once(data, capacity):
    lengths = strategies.integers(1, capacity)
    counts = strategies.integers(1, 10**11)
    histogram = data.draw(strategies.dictionaries(lengths, counts, max_size=25))
    assert_layouts_match_histogram(
        plan_layouts(histogram, capacity), histogram, capacity
    )


def test_long_sequences_use_exact_lengths_unless_length_step_is_set():
    histogram = {819: 60, 615: 60, 614: 60}
    exact, rounded = (
        count_sequences(plan_layouts(histogram, 2048, step)) for step in (1, 2)
    )
    assert exact == 60 < rounded
    large_histogram = dict.fromkeys(range(1, 5000), 1)
    with pytest.raises(ValueError, match="length_step"):
        plan_layouts(large_histogram, 8192)
    assert_layouts_match_histogram(
        plan_layouts(large_histogram, 8192, length_step=128), large_histogram, 8192
    )


def test_histogram_best_fit_matches_per_chunk_best_fit():
    lengths = random.Random(0).choices(range(1, 41), k=600)
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit:
            free_space.remove(best_fit)
        free_space.append((best_fit or 50) - length)
    layouts = best_fit_decreasing(Counter(lengths), 50, [])
    assert sorted(free_space) == [
        layout.free for layout in layouts for _ in range(layout.repeats)
    ]


def test_pattern_packing_is_optimal_where_best_fit_is_not():
    histogram = {40: 600, 30: 1200}
    assert count_sequences(best_fit_decreasing(histogram, 100, [])) == 700
    assert count_sequences(plan_layouts(histogram, 100)) == 600


def test_falls_back_to_best_fit_when_no_three_chunk_pattern_applies():
    # The optimum of 900 sequences would need a four-chunk pattern: 27 + 27 + 23 + 23.
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(best_fit_decreasing(histogram, 100, [])) == 1100
    assert count_sequences(plan_layouts(histogram, 100)) == 950


def test_documents_round_trip_through_packed_sequences(spark, many_tasks):
    capacity = 32
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    boundary_texts = [" a" * n for n in (30, 31, 32, 63, 64)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(generate_text(seed, 1 + seed) for seed in range(60)),
        generate_text(0, 20_000),
    ]
    chunks_df = packing.chunk_documents(
        with_conflicting_columns(documents(spark, texts)), capacity
    )
    packed_df = packing.pack_chunks(with_conflicting_columns(chunks_df), capacity)
    rows = sorted(packed_df.collect(), key=lambda row: (row.doc_id, row.piece))
    assert_contiguous_packing(rows, capacity)
    assert {(row.size, row["a.b`c"]) for row in rows} == {("theirs", "theirs")}

    sequences = packing.assemble_sequences(packed_df).collect()
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences
    }
    restored = defaultdict(list)
    for row in rows:
        assert row.start == len(restored[row.doc_id])
        assert row.piece == 0 or row.length == capacity
        restored[row.doc_id] += tokens_by_sequence[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert list(restored.values()) == expected
    assert len(rows) == sum(-(-len(ids) // capacity) for ids in expected)


def test_packs_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, ["a b c"] * 6, [1, 1, 1, None, None, 2])
    rows = packing.pack_chunks(packing.chunk_documents(docs, 8), 8).collect()
    assert Counter(row.doc_id for row in rows) == {1: 3, None: 2, 2: 1}
    assert sorted(row.epoch for row in rows if row.doc_id == 1) == [0, 1, 2]
    assert len({row.sequence_id for row in rows}) == 3
    assert_contiguous_packing(rows, 8)


def test_empty_input_returns_no_chunks(spark):
    assert packing.pack_chunks(packing.chunk_documents(documents(spark, []))).isEmpty()


@pytest.mark.parametrize("length", [None, 9])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    chunks_df = create_small_df(
        spark, [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="1 to 8"):
        packing.pack_chunks(chunks_df, 8)

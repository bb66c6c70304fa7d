"""Tests for periodic run detection against a brute-force search of all periods and positions."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from shelfcast.llm.batches import lengths_to_offsets, splitmix64
from shelfcast.llm.periodic import collapse_runs, find_runs, most_repeated_run
from shelfcast.llm.synchronising import periodic_runs, synchronising_set
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    physical_plan,
    generate_text,
    with_conflicting_columns,
    words,
)


def reference_periodic_runs(items, min_words=6, min_repeats=4):
    """Return the start, length and smallest period of every run."""
    runs = {}
    for period in range(1, len(items) // 4 + 1):
        start = 0
        for pos in range(len(items) - period + 1):
            if pos + period == len(items) or items[pos] != items[pos + period]:
                if (length := pos + period - start) >= max(
                    min_words, min_repeats * period
                ):
                    runs.setdefault((start, length), period)
                start = pos + 1
    return sorted(
        ((*run, period) for run, period in runs.items()), key=lambda run: run[::2]
    )


def reference_collapse_runs(items, runs) -> str:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(item for pos, item in enumerate(items) if pos not in dropped)


def _repeat_pattern(unit, tenths):
    return (unit * 7)[: len(unit) * tenths // 10][:400]


# Recursively concatenate and repeat patterns, with repeat counts around the threshold of 4.
NESTED_REPEATS = strategies.recursive(
    strategies.lists(strategies.integers(0, 2), max_size=12),
    lambda children: strategies.builds(
        _repeat_pattern,
        strategies.lists(children, min_size=1, max_size=3).map(
            lambda parts: sum(parts, [])
        ),
        strategies.sampled_from([10, 25, 39, 40, 41, 63]),
    ),
    max_leaves=8,
)


def _assert_finds_all_runs(sequences):
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    expected = [
        [offset + start, offset + start + length, period]
        for offset, sequence in zip(offsets, sequences)
        for start, length, period in reference_periodic_runs(sequence, min_words=0)
    ]
    assert (
        periodic_runs(np.array(sum(sequences, []), np.int32), offsets).tolist()
        == expected
    )


@settings(max_examples=200, deadline=None)
@given(strategies.lists(NESTED_REPEATS, max_size=3))
def test_finds_all_runs_without_crossing_document_boundaries(sequences):
    _assert_finds_all_runs(sequences * 2)


def test_detection_threshold_is_four_repeats_for_every_period():
    rng = np.random.default_rng(0)
    for period in range(1, 70):
        units = (
            rng.integers(0, 2, period).tolist(),
            [0] * (period - 1) + [1],
            list(range(period)),
        )
        _assert_finds_all_runs(
            [(unit * 4)[n_trimmed:] for unit in units for n_trimmed in (0, 1)]
        )


def test_finds_nested_runs_at_multiple_scales():
    shorter, longer = [0], [1]
    for repeats in (4, 3, 5, 2, 4):
        shorter, longer = longer, longer * repeats + shorter
    _assert_finds_all_runs([longer])


def test_synchronising_set_is_sparse_and_locally_consistent():
    hashes = splitmix64(np.arange(20_000, dtype=np.uint64))
    no_runs = np.zeros((0, 3), int)
    positions = synchronising_set(hashes, 64, no_runs)
    assert len(positions) < 2.3 * len(hashes) / 64 and np.diff(positions).max() <= 64
    slice_positions = 5000 + synchronising_set(hashes[5000:6000], 64, no_runs)
    assert slice_positions.tolist() == [
        pos for pos in positions if 5000 <= pos < 6000 - 64
    ]


def test_finds_and_collapses_runs_in_documents(spark):
    repetitive_text = generate_text(1, 30) + f" {generate_text(2, 37)}\n" * 5
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "é\t" * 6 + "x y " * 6,
        ("a " * 7 + "b ") * 4,
        *[repetitive_text] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, texts)).withColumn(
        "Runs", F.lit(1)
    )
    runs_df = find_runs(docs).withColumn("best", most_repeated_run(F.col("runs")))
    for row, text in zip(by_id(runs_df), texts, strict=True):
        runs = reference_periodic_runs(words(text))
        assert list(map(tuple, row.runs)) == runs and row.row == "theirs"
        assert row.collapsed == reference_collapse_runs(words(text), runs)
        assert row.best == max(runs, key=lambda run: run[1] / run[2], default=None)

    collapsed_df = collapse_runs(docs, min_repeats=6, min_words=7)
    assert collapsed_df.columns == docs.columns
    changed_texts = [
        row.text for row in by_id(collapsed_df) if row.text != texts[row.doc_id]
    ]
    assert changed_texts == ["é " * 6 + "x y", "a b a b a b a b"]
    assert find_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 4"):
        find_runs(docs, min_repeats=3)


def test_handles_long_texts_and_periods_without_truncation_or_shuffle(spark):
    unit = " ".join(map(str, range(70_000)))
    docs = documents(spark, [f"start {f'{unit} ' * 4}end", "no " * 500_000], [None, 1])
    assert physical_plan(find_runs(docs)).count("Exchange") == physical_plan(
        docs
    ).count("Exchange")
    assert [
        (row.runs, row.collapsed) for row in by_id(find_runs(docs).drop("text"))
    ] == [
        ([(1, 280_000, 70_000)], f"start {unit} end"),
        ([(0, 500_000, 1)], "no"),
    ]

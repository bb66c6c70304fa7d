"""Test decontamination against a brute-force window comparison. Benchmark items are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pytest

from shelfcast.llm import benchmark_screen, queries
from shelfcast.llm.benchmark_screen import OverlapConfig
from shelfcast.llm.decontamination import drop_contaminated, find_contamination
from shelfcast.llm.decontamination_sql import BENCHMARK_OVERLAP_SQL
from shelfcast.runtime import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def _words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _runs(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def reference_matches(text, items, config):
    """Return the word count, matched word positions and matching benchmark item IDs."""
    hit_positions, matched_ids = set(), set()
    for item_id, item in items:
        window_size = min(len(_words(item)), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        item_windows = {
            ngram: Counter(_runs(ngram, shingle_size))
            for ngram in _runs(_words(item), window_size)
            if ngram
        }
        for start, window in enumerate(_runs(_words(text), window_size)):
            shingles = Counter(_runs(window, shingle_size))
            overlaps = (
                100 * (shingles & item_shingles).total() / item_shingles.total()
                for item_shingles in item_windows.values()
            )
            if (
                window in item_windows
                if config.verbatim
                else any(pct >= config.percent for pct in overlaps)
            ):
                hit_positions.update(range(start, start + window_size))
                matched_ids.add(item_id)
    return len(_words(text)), sorted(hit_positions), sorted(matched_ids - {None})


def _create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize(
    "overlap, max_bits",
    [(OverlapConfig(), 1 << 28), (OverlapConfig(8, 2, 70, verbatim=False), 64)],
)
def test_find_contamination_matches_brute_force(
    spark, many_tasks, monkeypatch, overlap, max_bits
):
    monkeypatch.setattr(benchmark_screen, "MAX_BITS", max_bits)
    rng = random.Random(0)

    def make_random_text(n_words):
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", "_", ",\n"]) for _ in range(n_words)
        )

    passage = generate_text(1, 90)
    items = [
        (10, passage),
        (9, make_random_text(25)),
        (9, make_random_text(7)),
        (2, "0 " * 12),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (None, "Two, WORDS"),
        (5, "漢字　かな"),
        (6, passage[:120]),
        (7, "x y p x y q x y r s"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(40) for _ in range(20)), "É " * 12]
    texts += [f"{generate_text(2, 9)} {passage.upper()}"] * 2
    texts += [
        "0 " * 9,
        "0 " * 300,
        "x y q x y p x y r s",
        passage.replace(" the ", " a "),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    actual = by_id(
        find_contamination(docs, _create_benchmark_df(spark, items), overlap)
    )
    for row, text in zip(actual, texts, strict=True):
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == reference_matches(
            text, items, overlap
        )
        assert row.n_hit == len(hit_positions)
    assert 5 < sum(row.n_hit > 0 for row in actual) < len(texts) - 4


def test_drops_contaminated_docs_regardless_of_match_position_or_id(spark):
    item = generate_text(1, 12)
    filler = generate_text(2, 2000) * 100
    texts = [f"{filler} {item}", filler, item, item, "clean", None]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, 1, None, None, None, 2])
    )
    clean_df = drop_contaminated(docs, _create_benchmark_df(spark, [(1, item)] * 2))
    assert clean_df.columns == docs.columns
    assert [row.text for row in by_id(clean_df)] == ["clean", filler, None]


def test_empty_benchmark_or_corpus_has_no_contamination(spark):
    result_df = find_contamination(
        documents(spark, ["some words"]), _create_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(0, 2, 0, [], [])]
    assert (
        find_contamination(
            documents(spark, []), _create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_chain):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_chain}/{table}.parquet'"
            )
        expected = connection.sql(BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert 0 < sum(expected["contaminated"].to_pylist()) < len(expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_chain), expected)

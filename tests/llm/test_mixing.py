"""Tests for temperature mixing: exponent constraints and per-source token budgets."""

import math
import struct
from collections import Counter, defaultdict
from itertools import count

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.mixing import (
    MixTarget,
    mix,
    build_mix_schedule,
    compute_source_budgets,
)
from shelfcast.runtime import create_small_df
from tests.llm.corpus import (
    physical_plan,
    uses_python_worker,
    with_conflicting_columns,
    words,
)

SOURCE_SIZES = {
    "web": 900_000,
    "code": 80_000,
    None: 15_000,
    "books": 5_000,
    "blank": 0,
}
SCHEMA = "doc_id long, source string, text string"


def collect_budgets_by_source(spark, target, sizes=SOURCE_SIZES):
    sizes_df = create_small_df(spark, list(sizes.items()), "source string, tokens long")
    return {
        row.source: row for row in compute_source_budgets(sizes_df, target).collect()
    }


def test_exponent_achieves_target_entropy(spark):
    rows = collect_budgets_by_source(spark, MixTarget(entropy=0.7, max_epochs=100))
    assert set(rows) == set(SOURCE_SIZES) - {"blank"}
    exponent = rows["web"].exponent
    norm = sum(size**exponent for size in SOURCE_SIZES.values())
    for source, row in rows.items():
        assert row.weight == pytest.approx(SOURCE_SIZES[source] ** exponent / norm)
        assert row.budget == round(row.weight * 1_000_000)
    entropy = -sum(row.weight * math.log(row.weight) for row in rows.values())
    assert entropy == pytest.approx(0.7 * math.log(4))


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = collect_budgets_by_source(
        spark, MixTarget(entropy=1, max_epochs=3, budget=0.5)
    )
    assert rows["books"].budget == 3 * SOURCE_SIZES["books"]
    assert sum(row.budget for row in rows.values()) == pytest.approx(500_000, abs=2)


@pytest.mark.parametrize("sizes", [SOURCE_SIZES, {"a": 70, "b": 70}, {"only": 9}])
def test_mix_is_unchanged_when_target_entropy_is_already_met(spark, sizes):
    rows = collect_budgets_by_source(spark, MixTarget(entropy=0.1), sizes)
    assert all(
        row.exponent == 1 and row.budget == sizes[source]
        for source, row in rows.items()
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixTarget(max_epochs=2, budget=3)


def test_samples_fill_each_budget_to_within_one_document(spark, many_tasks):
    sources = ["hot"] * 12 + ["mid"] * 5 + [None] * 2 + ["rare"]
    rows = [(i, sources[i % 20], "w " * (1 + i * 7 % 23)) for i in range(1000)]
    rows += [
        (1000, "rare", None),
        (1001, "blank", ""),
        (None, "rare", "no id"),
        rows[19],
    ]
    docs = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    target = MixTarget(entropy=0.98, max_epochs=3.5)
    schedule_df = build_mix_schedule(docs.repartition(5), target, block_docs=16)
    assert not uses_python_worker(schedule_df)
    samples = schedule_df.collect()

    sizes = Counter()
    sampled_tokens = Counter()
    epochs = defaultdict(list)
    for _, source, text in rows:
        sizes[source] += len(words(text))
    for sample in samples:
        assert sample.n_tokens == len(words(sample.text)) and 0 <= sample.position < 1
        assert sample.row == sample.block == sample["a.b`c"] == "theirs"
        sampled_tokens[sample.source] += sample.n_tokens
        epochs[sample.doc_id].append(sample.epoch)
    budgets = collect_budgets_by_source(spark, target, sizes)
    assert set(sampled_tokens) == set(budgets)
    assert all(
        0 <= budgets[source].budget - sampled_tokens[source] < 23 for source in budgets
    )
    assert (
        sampled_tokens["hot"] < sizes["hot"]
        and 3 * sizes["rare"] < sampled_tokens["rare"] <= 3.5 * sizes["rare"]
    )
    for doc_id, source, _ in set(rows) - {rows[19], rows[1001]}:
        full_epochs = budgets[source].budget // sizes[source]
        assert sorted(epochs[doc_id]) in (
            list(range(full_epochs)),
            list(range(full_epochs + 1)),
        )
    assert len(epochs[19]) >= 6

    repartitioned_samples = build_mix_schedule(
        docs.repartition(2), target, block_docs=16
    ).collect()
    assert Counter(repartitioned_samples) == Counter(samples)


def spark_xxhash64(*fields: bytes) -> int:
    """Reproduce Spark's ``xxhash64`` for byte-encoded column values."""
    state = 42
    for field in fields:
        state = xxhash.xxh64_intdigest(field, state)
    return state - (state >> 63 << 64)


def reference_samples(source, sizes, budget):
    """Yield ``(doc_id, source, epoch)`` in permuted block order while documents fit the budget."""
    seed = struct.pack("<i", 0)
    n_blocks = math.ceil(len(sizes) / 64)

    def sort_key(doc_id):
        doc_hash = spark_xxhash64(struct.pack("<q", doc_id), seed)
        source_fields = [source.encode()] if source else []
        return (
            spark_xxhash64(
                *source_fields, struct.pack("<q", doc_hash % n_blocks), seed
            ),
            doc_hash,
        )

    for epoch in count():
        for doc_id in sorted(sizes, key=sort_key):
            if (budget := budget - sizes[doc_id]) < 0:
                return
            yield doc_id, source, epoch


def test_temperature_mixing_matches_reference_samples(spark, tmp_path):
    sources = ["hot"] * 7 + ["small", "small", None]
    rows = [(i, sources[i % 10], "word " * (1 + i % 23)) for i in range(700)]
    create_small_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.temperature_mixing(spark, str(tmp_path)).collect()

    sizes = {
        name: {i: len(words(t)) for i, source, t in rows if source == name}
        for name in sources
    }
    totals = {name: sum(doc_sizes.values()) for name, doc_sizes in sizes.items()}
    raw_weights = {name: total ** actual[0].exponent for name, total in totals.items()}
    weights = {
        name: value / sum(raw_weights.values()) for name, value in raw_weights.items()
    }
    assert -sum(w * math.log(w, 3) for w in weights.values()) == pytest.approx(0.999)
    expected = Counter()
    for name, weight in weights.items():
        expected.update(
            reference_samples(name, sizes[name], round(weight * sum(totals.values())))
        )
    assert Counter((row.doc_id, row.source, row.epoch) for row in actual) == expected


def test_seed_changes_sample_and_preserves_input_columns(spark):
    rows = [
        (i, "ab"[i % 10 == 0], "x" * (100_000 if i == 0 else 5)) for i in range(300)
    ]
    docs = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    target = MixTarget(entropy=1, max_epochs=1, budget=0.5)
    first, second = (mix(docs, target, F.lit(1), seed) for seed in (0, 1))
    assert first.columns == docs.columns
    first, second = first.collect(), second.collect()
    assert Counter(row.source for row in first) == {"a": 120, "b": 30}
    assert {row.doc_id for row in first} != {row.doc_id for row in second}
    assert {row[:3] for row in first} <= set(rows)


@pytest.mark.parametrize("doc_id", [7, None])
def test_samples_duplicate_rows_up_to_budget(spark, many_tasks, doc_id):
    docs = create_small_df(
        spark, [(doc_id, None, "one two three")] * 1000, SCHEMA
    ).repartition(5)
    sampled_df = mix(
        docs.withColumn("tags", F.create_map("text", "text")), MixTarget(budget=1.4005)
    )
    assert sampled_df.count() == 1400


def test_mix_does_not_shuffle_text(spark, many_tasks):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "id % 7 = 0 AS source", "'a b' AS text"
    )
    assert "partitioning" not in physical_plan(mix(docs))


def test_empty_input_returns_empty_schedule(spark):
    assert build_mix_schedule(create_small_df(spark, [], SCHEMA)).isEmpty()

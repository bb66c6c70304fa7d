"""Tests for token ids and length histograms, using whole-text tokenization as the reference."""

import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from shelfcast.llm import token_counts, tokenization
from shelfcast.llm.batches import slice_text_batches
from shelfcast.llm.tokenization import BatchEncoder, read_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t'sa7.,<é漢😀 \u0085 　\x1c", "  ", " the", "'ll", "<|endoftext|>"]
TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module")
def encoder():
    return BatchEncoder(read_tokenizer_file())


def assert_encodes_like_whole_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_whole_text_encoding(encoder, texts):
    assert encoder.by_word
    assert_encodes_like_whole_texts(encoder, texts)


def test_word_cache_resets_when_full(encoder, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 20_000)
    for seed in range(6):
        assert_encodes_like_whole_texts(
            encoder, [generate_text(seed, 2000), "x" * 5000]
        )
    assert encoder.words.nbytes < 50_000


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    fallback_encoder = BatchEncoder(
        read_tokenizer_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    )
    assert not fallback_encoder.by_word
    assert_encodes_like_whole_texts(fallback_encoder, EDGE_CASE_TEXTS[1:])


def test_batch_slices_are_bounded_and_preserve_all_texts():
    texts = ["a" * size for size in (3, 0, 4, 50, 2, 2, 0)]
    slices = [
        batch["text"].tolist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})], 7)
    ]
    assert slices == [texts[:3], texts[3:4], texts[4:]]


def test_length_profile_reports_truncation_stats_and_quantiles(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 20, 5 + seed % 20) for seed in range(32)),
        generate_text(1, 60_000),
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    lengths = sorted(
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    )
    docs = with_conflicting_columns(documents(spark, texts, [None, 1] * 20))
    profile_df = token_counts.length_profile(token_counts.length_histogram(docs))

    rows = profile_df.collect()
    assert {row.length: row.n_docs for row in rows} == Counter(lengths)
    for row in rows:
        lengths_over_limit = [length for length in lengths if length > row.length]
        assert (row.docs_over, row.tokens_over) == (
            len(lengths_over_limit),
            sum(lengths_over_limit),
        )
        assert row.truncated_tokens == sum(
            min(length, row.length) for length in lengths
        )
        assert row.quantile == (40 - len(lengths_over_limit)) / 40
        assert (row.total_docs, row.total_tokens) == (40, sum(lengths))

    limits = [0, 1, 17, 30, 1024, 10**7]
    assert sorted(
        map(tuple, token_counts.truncation_at_limits(profile_df, limits).collect())
    ) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    quantiles = dict(
        token_counts.length_quantiles(profile_df, [0.0, 0.5, 0.9, 1.0]).collect()
    )
    assert quantiles == {0.0: 0, 0.5: lengths[19], 0.9: lengths[35], 1.0: lengths[39]}


def test_empty_input_returns_no_rows(spark):
    profile_df = token_counts.length_profile(
        token_counts.length_histogram(documents(spark, []))
    )
    assert profile_df.isEmpty()
    assert token_counts.truncation_at_limits(profile_df, [8]).isEmpty()

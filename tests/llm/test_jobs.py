"""End-to-end tests for the corpus jobs and pipeline on a directory of tables."""

import base64
import hashlib
import zlib
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast import StoredTable
from shelfcast.llm import queries
from shelfcast.llm.__main__ import main
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.mixing import MixTarget
from shelfcast.llm.tables import read_table
from shelfcast.llm.tokenization import read_tokenizer_file
from shelfcast.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.llm.test_near_duplicates import reference_duplicate_groups
from tests.llm.test_packing import assert_contiguous_packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def column_by_key(data_dir, table, key_col, value_col):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row[key_col]: row[value_col] for row in rows}


def test_packing_is_within_one_percent_of_minimum_sequence_count(spark, sample_chain):
    rows = queries.pattern_packing(spark, sample_chain).collect()
    assert_contiguous_packing(rows, 1024)
    assert (
        len({row.sequence_id for row in rows})
        <= 1.01 * sum(row.length for row in rows) / 1024
    )


def test_histogram_counts_documents_by_token_length(spark, sample_chain):
    texts = column_by_key(sample_chain, "documents", "doc_id", "text").values()
    encode = Tokenizer.from_str(read_tokenizer_file()).encode
    expected = Counter(len(encode(text, add_special_tokens=False)) for text in texts)
    actual = queries.token_length_histogram(spark, sample_chain).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected.items())


def test_minhash_groups_match_all_pairs_reference(spark, sample_chain):
    texts = column_by_key(sample_chain, "documents", "doc_id", "text")
    actual = by_id(queries.minhash_groups(spark, sample_chain))
    assert list(map(tuple, actual)) == reference_duplicate_groups(texts, MinHash(3, 85))


def test_warc_archive_lists_every_page_with_full_payload(spark, tmp_path):
    pages = [(3, "u", "é"), (1, "u", "é"), (2, None, None), (4, "u", "")]
    pages_df = create_small_df(spark, pages, "page_id long, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    digests = (hashlib.sha1(html.encode()).digest() for html in ("é", ""))
    accent_digest, empty_digest = (
        base64.b32encode(digest).decode() for digest in digests
    )
    assert sorted(map(tuple, queries.warc_archive(spark, str(tmp_path)).collect())) == [
        (1, 2, accent_digest, "response", None),
        (2, 0, empty_digest, "response", None),
        (3, 2, accent_digest, "revisit", 1),
        (4, 0, empty_digest, "revisit", 2),
    ]


def test_language_id_predicts_held_out_docs_without_label_leakage(
    spark, sample_chain, tmp_path
):
    langs = column_by_key(sample_chain, "documents", "doc_id", "lang")
    held_out_ids = [
        doc_id for doc_id in langs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "hidden").otherwise(
        F.col("lang")
    )
    docs = read_table(spark, sample_chain, "documents").withColumn("lang", masked_lang)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = [
        row for row in by_id(queries.language_id(spark, str(tmp_path))) if row.held_out
    ]
    assert [row.doc_id for row in rows] == sorted(held_out_ids)
    assert sum(row.lang_pred == langs[row.doc_id] for row in rows) >= 0.95 * len(rows)


@pytest.mark.parametrize(
    "job",
    [
        "quality_rules",
        "secret_report",
        "merkle_fingerprints",
        "dataset_manifest",
        "periodic_runs",
    ],
)
def test_cli_writes_one_row_per_document(spark, sample_chain, tmp_path, job):
    main([job, sample_chain, str(tmp_path)])
    written_ids = pq.read_table(tmp_path / "rows")["doc_id"].to_pylist()
    assert sorted(written_ids) == sorted(
        column_by_key(sample_chain, "documents", "doc_id", "lang")
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = [generate_text(seed, 200) for seed in range(100)]
    # Dummy token, not a real credential.
    texts[9] += ' token = "0123456789abcdef0123456789abcdef"'
    texts[8] = generate_text(8, 30_000)
    texts += [texts[0], texts[1] + " and more", texts[2].upper(), *EDGE_CASE_TEXTS]
    sources = ["hot"] * 9 + [None]
    rows = [(i, text, None, sources[i % 10], None) for i, text in enumerate(texts)]
    docs = with_conflicting_columns(create_small_df(spark, rows + rows[:5], SCHEMA))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    stage_dfs = [
        StoredTable(spark, f"{tmp_path}/out/{n}").read()
        for n, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, redacted, mixed = map(by_id, stage_dfs[:-1])
    assert {row.doc_id for row in filtered} == set(range(102))
    assert (
        [row.doc_id for row in deduplicated]
        == [row.doc_id for row in redacted]
        == list(range(100))
    )
    assert [row.doc_id for row in redacted if row.text != texts[row.doc_id]] == [9]
    assert "0123" not in redacted[9].text and redacted[9].n_chars == len(
        redacted[9].text
    )
    source_counts = Counter(row.source for row in mixed)
    assert 30 < source_counts[None] <= 40 and 0 < source_counts["hot"] < 90
    assert len({(row.doc_id, row.epoch, row.piece) for row in chunks}) == len(chunks)
    assert sorted(row.doc_id for row in chunks if row.piece == 0) == [
        row.doc_id for row in mixed
    ]
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in chunks)
    assert_contiguous_packing(chunks, 1024)


@pytest.mark.parametrize("sources", ["a", "abcd", "aaab"])
def test_mixing_preserves_size_and_leaves_balanced_corpus_unchanged(spark, sources):
    rows = [
        (i, generate_text(i, 9), None, sources[i % len(sources)], None)
        for i in range(200)
    ]
    mixed = by_id(
        corpus_pipeline.mix_sources(spark, create_small_df(spark, rows, SCHEMA), "")
    )
    assert 9 * 198 < sum(len(words(row.text)) for row in mixed) <= 9 * 200
    assert (mixed == rows) == (sources != "aaab")


def test_interrupted_pipeline_resumes_with_remaining_stages(
    spark, tmp_path, monkeypatch
):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    executed = []
    pending_failures = ["secret_scan"]

    def stub_stage(name, spark, docs, sf_dir, **settings):
        if name in pending_failures:
            raise InterruptedError(pending_failures.pop())
        executed.append(name)
        return docs

    def run(**settings):
        executed.clear()
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out", **settings)
        return executed

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, partial(stub_stage, n)) for n in stage_names]
    )
    writer = create_small_df(spark, [(1, "a", None, None, None)], SCHEMA).write.mode(
        "append"
    )
    writer.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(InterruptedError):
        run()
    assert run() == stage_names[2:] and run() == []
    assert run(mix=MixTarget(entropy=0.5)) == stage_names[3:]
    writer.parquet(f"{tmp_path}/documents.parquet")
    assert run() == stage_names


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_small_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

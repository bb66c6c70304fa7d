"""Word-level language identification, with support for code-switched text.

A conditional random field (CRF) is fitted on a bounded sample of labelled documents. The
forward-backward algorithm then computes per-word language probabilities over each full text, in a
single pass and without a shuffle.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm.batches import (
    lengths_to_offsets,
    split_words,
    to_bytes_and_offsets,
    slice_text_batches,
)
from shelfcast.llm.crf import WordCrf, forward_backward
from shelfcast.llm.expressions import text_or_empty, with_struct_fields
from shelfcast.operators.ordering import top_per_key
from shelfcast.runtime import create_small_df

UNDETERMINED = "und"
RUNS_PER_LANGUAGE = 3000
MAX_LANGUAGES = 256
LEXICON_WORDS = 500
EPOCHS = 4
RUNS_PER_CHAIN = 3
RUNS_PER_STEP = 192
LEARNING_RATE = 0.15
L2_PENALTY = 0.01
# Matches up to 16 words. Words over 40 characters count as several, which bounds a run's size.
WORD_RUN_PATTERN = r"(?:[^ ]{1,40} ?){1,16}"
# Limit on (text bytes * number of languages) that a task labels at once.
MAX_SLICE_CELLS = 16 << 20

SEGMENT_TYPE = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "segments": pa.list_(SEGMENT_TYPE),
    }
)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and keep only letters and marks. Words with no letters become empty."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words), r"^\PL+|[^\pL\pM]+", ""
    )
    return normalized.cast(pa.string())


def _sample_runs(
    docs: DataFrame, runs_per_language: int, seed: int
) -> list[tuple[str, str]]:
    """Sample (language, word run) pairs from about ``runs_per_language`` documents per language."""
    is_usable = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    labelled = docs.where(is_usable).select(
        "doc_id", F.col("lang").cast("string"), "text"
    )
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model tells at most {MAX_LANGUAGES} languages apart")
    if not doc_counts:
        return []
    n_docs = F.create_map(*(F.lit(x) for pair in doc_counts.items() for x in pair))[
        F.col("lang")
    ]
    sampled_docs = labelled.where(
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_docs) < runs_per_language
    )
    run_array = F.regexp_extract_all(
        F.regexp_replace("text", r"\s+", " "), F.lit(WORD_RUN_PATTERN), 0
    )
    runs = sampled_docs.select("lang", F.explode(run_array).alias("run")).where(
        F.col("run").rlike(r"\p{L}")
    )
    order = [F.xxhash64("run", F.lit(seed)), F.col("run")]
    sampled_runs = top_per_key(
        runs.distinct(), ["lang"], order, runs_per_language, "rank"
    )
    return sorted(map(tuple, sampled_runs.select("lang", "run").collect()))


def _train(runs: Sequence[tuple[str, str]], seed: int) -> WordCrf:
    """Train the CRF with AdaGrad, chaining a few random runs at a time to simulate code-switching."""
    labels = sorted({lang for lang, _ in runs})
    run_labels = np.array([labels.index(lang) for lang, _ in runs], np.int64)
    tokenized = split_words(pa.array([run for _, run in runs], pa.string()))
    normalized = _normalize_words(tokenized.spellings).tolist()
    run_words = [
        [
            normalized[index]
            for index in tokenized.indices[start:end]
            if normalized[index]
        ]
        for start, end in pairwise(tokenized.text_bounds)
    ]
    frequencies = [Counter() for _ in labels]
    for label, words in zip(run_labels, run_words):
        frequencies[label].update(words)
    lexicon = {
        word
        for counter in frequencies
        for word, _ in counter.most_common(LEXICON_WORDS)
    }

    model = WordCrf.untrained(labels, sorted(lexicon))
    parameters = (model.weights, model.transitions)
    squared_grad_sums = [np.full(param.shape, 1e-2, np.float32) for param in parameters]
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        order = rng.permutation(len(runs))
        for start in range(0, len(runs), RUNS_PER_STEP):
            batch_indices = order[start : start + RUNS_PER_STEP]
            run_lengths = np.array([len(run_words[run]) for run in batch_indices])
            gradients = model.gradients(
                pa.array(
                    [word for run in batch_indices for word in run_words[run]],
                    pa.string(),
                ),
                np.repeat(run_labels[batch_indices], run_lengths),
                np.add.reduceat(
                    run_lengths, np.arange(0, len(run_lengths), RUNS_PER_CHAIN)
                ),
            )
            for param, gradient, squared_grad_sum in zip(
                parameters, gradients, squared_grad_sums
            ):
                gradient += L2_PENALTY * param
                squared_grad_sum += gradient**2
                param -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def fit_language_model(
    docs: DataFrame, runs_per_language: int = RUNS_PER_LANGUAGE, seed: int = 0
) -> WordCrf:
    """Fit a model on the ``text`` and ``lang`` columns. ``doc_id`` is used only for sampling.

    The sample is capped at ``runs_per_language`` distinct runs of up to 16 words per language, so
    duplicate rows add no training data. Rows with a null language or no letters are ignored. If no
    rows remain, the model has no labels and predicts ``und`` for every text.
    """
    return _train(_sample_runs(docs, runs_per_language, seed), seed)


def save_language_model(spark: SparkSession, model: WordCrf, path: str) -> None:
    """Save a model to a new folder so that later batches can be labelled without refitting."""
    weights = model.weights.astype("<f4")
    transitions = model.transitions.astype("<f8")
    row = (model.labels, model.lexicon, weights.tobytes(), transitions.tobytes())
    schema = "labels array<string>, lexicon array<string>, weights binary, transitions binary"
    create_small_df(spark, [row], schema).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> WordCrf:
    """Load a model written by ``save_language_model``."""
    row = spark.read.parquet(path).first()
    model = WordCrf.untrained(row.labels, row.lexicon)
    model.weights.flat = np.frombuffer(row.weights, "<f4")
    model.transitions.flat = np.frombuffer(row.transitions, "<f8")
    return model


def _predict(model: WordCrf, texts: pa.Array) -> pa.StructArray:
    if not model.labels:
        return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), PREDICTION_TYPE)
    words = split_words(texts)
    normalized = _normalize_words(words.spellings).dictionary_encode()
    word_ids = normalized.indices.to_numpy()[words.indices]
    nonempty_indices = np.flatnonzero(
        pc.binary_length(normalized.dictionary).to_numpy()[word_ids]
    )
    lengths = np.diff(np.searchsorted(nonempty_indices, words.text_bounds))
    scores = model.scores(normalized.dictionary)[word_ids[nonempty_indices]]
    marginals = forward_backward(scores, model.transitions, lengths).marginals

    text_ids = np.repeat(np.arange(len(texts)), lengths)
    expected_counts = np.stack(
        [np.bincount(text_ids, probs, len(texts)) for probs in marginals.T], axis=1
    )
    label_names = pa.array([*model.labels, UNDETERMINED])
    top_labels = np.where(
        lengths > 0, expected_counts.argmax(axis=1), len(model.labels)
    )
    top_shares = np.clip(expected_counts.max(axis=1) / np.maximum(lengths, 1), 0, 1)

    word_labels = marginals.argmax(axis=1)
    segment_bounds = np.flatnonzero(
        np.diff(text_ids * len(label_names) + word_labels, prepend=-1, append=-1)
    )
    first_words = segment_bounds[:-1]
    last_words = segment_bounds[1:] - 1
    text_bytes, text_offsets = to_bytes_and_offsets(texts)
    continuation_offsets = np.flatnonzero(text_bytes & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(text_offsets[text_ids[first_words]])
    starts = (
        to_code_point_offsets(words.byte_starts[nonempty_indices[first_words]])
        - text_starts
    )
    ends = (
        to_code_point_offsets(words.byte_ends[nonempty_indices[last_words]])
        - text_starts
    )
    segments = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_ids[first_words], minlength=len(texts))),
        pa.StructArray.from_arrays(
            [label_names.take(word_labels[first_words]), starts, ends],
            fields=SEGMENT_TYPE,
        ),
    )
    return pa.StructArray.from_arrays(
        [label_names.take(top_labels), top_shares, segments], fields=PREDICTION_TYPE
    )


def identify_languages(docs: DataFrame, model: WordCrf) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments``, predicted from the full ``text`` alone.

    ``lang_pred`` is the language with the highest expected share of words, with ties broken
    alphabetically, and ``score`` is that share. ``segments`` are spans of consecutive words with
    the same most likely ``lang``, with ``start`` and ``end`` offsets in code points. Words with no
    letters are skipped.

    Null texts and texts with no letters get ``und``, a score of 0 and no segments. Duplicate rows
    get identical predictions, and empty input returns no rows. Existing columns with the same names
    as the added ones are replaced. The model is serialized with the tasks and takes 0.5 to 1 MB per
    language.
    """
    slice_bytes = MAX_SLICE_CELLS // max(len(model.labels), 4)

    @F.arrow_udf(from_arrow_type(PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})], slice_bytes)
        return pa.concat_arrays([_predict(model, batch["text"]) for batch in batches])

    return with_struct_fields(docs, predict(text_or_empty()))

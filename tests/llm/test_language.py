"""Tests for language identification: exact inference, gradients and accuracy on unseen texts."""

import random
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.crf import WordCrf, forward_backward
from shelfcast.llm.language import (
    fit_language_model,
    identify_languages,
    load_language_model,
    save_language_model,
)
from shelfcast.runtime import create_small_df
from tests.llm.corpus import by_id, documents, with_conflicting_columns

SCHEMA = "doc_id long, lang string, text string"
# Synthetic languages. They share a few short words that can only be disambiguated by context.
SYLLABLES = {
    "aa": "ka lo mi tu ne ra",
    "bb": "sch ung ei ter ne ße",
    "cc": "ñó ción ra ез ло 語",
}
SHARED_WORDS = ["in", "la", "de"]


def generate_text(lang, n_words, seed):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        rng.choice(SHARED_WORDS) if i % 4 == 2 else "".join(rng.choices(syllables, k=3))
        for i in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, lang, generate_text(lang, 60, i))
        for i, lang in enumerate(["aa", "aa", "bb", "cc"] * 60)
    ]
    rows += [
        (-1, None, "zzz"),
        (-2, "dd", None),
        (-3, "dd", "12 34"),
        (None, "aa", "ka"),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(create_small_df(spark, rows, SCHEMA)),
        runs_per_language=200,
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(0, 3, (12, 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    log_partition = 0
    for indices in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(indices))), int)
        potentials = np.exp(
            [scores[indices, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths]
        )
        log_partition += np.log(potentials.sum())
        for path, probability in zip(paths, potentials / potentials.sum()):
            marginals[indices, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    result = forward_backward(scores, transitions, lengths)
    for actual, expected in zip(result, (marginals, transition_counts, log_partition)):
        np.testing.assert_allclose(actual, expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    crf = WordCrf.untrained(["x", "y"], ["la"])
    crf.weights = rng.normal(0, 0.3, crf.weights.shape)
    words = pa.array(["la", "kalomi", "ñó", "a", "la"])
    labels = np.array([0, 0, 1, 1, 0])
    lengths = np.array([3, 2])

    def compute_loss():
        scores = crf.scores(words)
        gold_score = (
            scores[range(5), labels].sum() + crf.transitions[[0, 0, 1], [0, 1, 0]].sum()
        )
        return (
            forward_backward(scores, crf.transitions, lengths).log_partition
            - gold_score
        )

    gradients = crf.gradients(words, labels, lengths)
    for params, gradient in zip((crf.weights, crf.transitions), gradients):
        base_loss = compute_loss()
        perturbation = rng.normal(0, 1e-7, params.shape)
        params += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.labels == ["aa", "bb", "cc"]
    assert (model.transitions.argmax(axis=1) == [0, 1, 2]).all()
    langs = list(SYLLABLES) * 30
    texts = [
        generate_text(lang, 5, 1000 + i).title() + "!" for i, lang in enumerate(langs)
    ]
    rows = by_id(identify_languages(documents(spark, texts), model))
    assert [row.lang_pred for row in rows] == langs
    assert all(0.5 < row.score <= 1 for row in rows)


def test_segments_code_switched_texts_by_language(spark, model):
    parts = [
        ("cc", generate_text("cc", 12, 1)),
        ("aa", generate_text("aa", 28, 2)),
        ("bb", generate_text("bb", 8, 3)),
    ]
    text = "😀 " + " 42 ".join(part for _, part in parts)
    long_text = generate_text("aa", 20_000, 4) + "\n" + generate_text("bb", 30_000, 5)
    docs = documents(spark, ["ñó", text, long_text], partitions=1)
    _, mixed_row, long_row = by_id(identify_languages(docs, model))
    assert [
        (segment.lang, text[segment.start : segment.end])
        for segment in mixed_row.segments
    ] == parts
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "aa",
        pytest.approx(28 / 48, abs=0.05),
    )
    assert (long_row.lang_pred, long_row.score) == ("bb", pytest.approx(0.6, abs=0.05))


def test_edge_case_rows_are_undetermined_or_classified_normally(spark, model):
    texts = [None, "", " \n", "12 + 3 😀 ́", "kalo" * 200_000, "schung", "schung"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, 1, 2, 3, 4, 5, 5], partitions=7)
    )
    rows = by_id(identify_languages(docs, model))
    assert [(r.lang_pred, r.score, r.segments) for r in rows[:4]] == [
        ("und", 0, [])
    ] * 4
    assert [row.lang_pred for row in rows[4:]] == ["aa", "bb", "bb"]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_model_without_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(create_small_df(spark, [], SCHEMA))
    assert (
        identify_languages(documents(spark, ["kalo"]), empty_model).first().lang_pred
        == "und"
    )


def test_save_load_round_trip_preserves_predictions(spark, model, tmp_path):
    docs = documents(
        spark,
        [None, f"{generate_text('aa', 9, 1)} {generate_text('cc', 7, 2)}", "la de"],
    )
    for name, saved in {"fitted": model, "blank": WordCrf.untrained([], [])}.items():
        save_language_model(spark, saved, f"{tmp_path}/{name}")
        loaded = load_language_model(spark, f"{tmp_path}/{name}")
        assert by_id(identify_languages(docs, loaded)) == by_id(
            identify_languages(docs, saved)
        )


def test_breaks_ties_alphabetically(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    row = identify_languages(
        documents(spark, [generate_text("cc", 20, 0)]), uniform_model
    ).first()
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / len(model.labels)))

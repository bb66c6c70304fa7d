"""Tests for secret scanning. All passwords, keys and tokens here are fake test data."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from shelfcast.llm import guess_cost
from shelfcast.llm.guess_cost import (
    SEGMENT_BITS,
    GuessCostEstimator,
    character_bits,
    find_periodic_runs,
)
from shelfcast.llm.secret_scan import BASE_KINDS, find_secrets, redact_secrets
from shelfcast.llm.spans import span_report_columns
from shelfcast.llm.word_ranks import frequent_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PASSWORD_FRAGMENTS = [
    "pass",
    "W0rd",
    "1987",
    "0412",
    "qwe",
    "rty",
    "abab",
    "x",
    "é",
    "!",
    "9",
    "Summer",
]


def reference_secret_spans(text):
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(f"(?ai){ASSIGNMENT_PATTERN}", text)
        if len(m[2]) >= 6
    ]
    for rank, pattern, min_length in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
        matches = re.finditer(pattern, text)
        spans += [
            (m.start(), rank, m.end()) for m in matches if len(m[0]) >= min_length
        ]
    return [f"{BASE_KINDS[rank]}:{start}:{end}" for start, rank, end in sorted(spans)]


def keyboard_walk_bits(segment):
    """Yield the guess cost in bits for each layout on which all of ``segment`` is a keyboard walk."""
    keys = segment.lower().translate(guess_cost.UNSHIFT_TABLE)
    n_shifts = sum(
        a != b for a, b in pairwise([False, *(a != b for a, b in zip(segment, keys))])
    )
    for layout in guess_cost.ADJACENCY_MAPS:
        if len(keys) > 2 and all(
            moves := [layout.get(a + b) for a, b in pairwise(keys)]
        ):
            n_turns = sum(a != b for a, b in pairwise(moves))
            yield guess_cost.KEYBOARD_WALK_BITS + 0.4 * (
                len(keys) - 2
            ) + 2 * n_turns + n_shifts


@settings(max_examples=300, deadline=None)
@given(
    strategies.text("ab", max_size=24),
    strategies.integers(1, 3),
    strategies.text("abc"),
)
def test_finds_runs_of_every_period(unit, n_copies, prefix):
    value, expected = prefix + unit * n_copies, {}
    for period in range(1, len(value)):
        match_mask = "".join("01"[a == b] for a, b in zip(value, value[period:]))
        for match in re.finditer(f"1{{{period},}}", match_mask):
            expected.setdefault((match.start(), match.end() + period), period)
    assert sorted(find_periodic_runs(value)) == sorted(
        (*span, p) for span, p in expected.items()
    )


@settings(max_examples=150, deadline=None)
@given(
    strategies.lists(strategies.sampled_from(PASSWORD_FRAGMENTS), max_size=6).map(
        "".join
    )
)
def test_finds_minimum_cost_segmentation(value):
    estimator = GuessCostEstimator()
    patterns = list(estimator.patterns(value))

    @cache
    def min_suffix_cost(start):
        options = [
            (pattern.end, pattern.bits)
            for pattern in patterns
            if pattern.start == start
        ]
        for end in range(start + 1, len(value) + 1):
            options.append((end, sum(map(character_bits, value[start:end]))))
            options += [(end, bits) for bits in keyboard_walk_bits(value[start:end])]
        return min(
            (SEGMENT_BITS + bits + min_suffix_cost(end) for end, bits in options),
            default=0,
        )

    segments = estimator.cheapest(value)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert sum(segment.bits for segment in segments) == pytest.approx(
        min_suffix_cost(0)
    )


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("P@ssw0rd", ["word"]),
        ("Summer24.12.1987", ["word", "date"]),
        ("zxcvbnm", ["walk"]),
        ("1qazxsw2", ["walk"]),
        ("k7Rk7Rk7Rk7R", ["brute", "repeat"]),
        ("dragon123456J%8v", ["word", "walk", "brute"]),
        ("abcdefghijklmnopqrstuvwxyz", ["walk"]),
        ("k7R%m2Xq9Lz4Vb8Tn1Hw" * 3, ["brute", "repeat"]),
        ("", []),
    ],
)
def test_segments_values_into_expected_pattern_kinds(value, kinds):
    assert [segment.kind for segment in GuessCostEstimator().cheapest(value)] == kinds


def test_known_secret_formats_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "ABCDEFGH", "0123abcd", "deadbeef0123", "x.y", "abc"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
    ]
    texts += [
        "é" * 1_000_000 + " AKIA" + "A" * 16,
        "token=" * 20_000,
        "token=abcdef " * 5000,
    ]
    secrets_df = find_secrets(with_conflicting_columns(documents(spark, texts)))
    report = by_id(
        secrets_df.select("doc_id", *span_report_columns(F.col("secrets"), BASE_KINDS))
    )
    for row, text in zip(report, texts, strict=True):
        expected = reference_secret_spans(text or "")
        assert [
            span for span in row.spans.split(",") if span.startswith(BASE_KINDS)
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(s.startswith(kind) for s in expected) for kind in BASE_KINDS
        )
    assert min(sum(row[column] for row in report[:-3]) for column in (1, 2, 3)) > 0


def test_distinguishes_credentials_from_placeholders(spark):
    credentials = {
        'db_pwd = "k#9Tz!q2Lx@7"': ("strong_credential", "k#9Tz!q2Lx@7"),
        "see postgres://app:Vq8$rT2m!zW4@db.example.org/x": (
            "strong_credential",
            "Vq8$rT2m!zW4",
        ),
        "😀 Mein Passwort ist Tiger1987!x.": ("weak_credential", "Tiger1987!x"),
        "run --passphrase 'j7 Kp2 vX9 m'": ("strong_credential", "j7 Kp2 vX9 m"),
        "Authorization: Bearer Zk3.p9Qw-7Lm2Xc": (
            "strong_credential",
            "Zk3.p9Qw-7Lm2Xc",
        ),
        "mysql://root:dragon123@db/x": ("weak_credential", "dragon123"),
        "db_pass = Summer2019": ("weak_credential", "Summer2019"),
        "SECRET_KEY_BASE: u8Jq2-Zr5Xw7_Kd1": ("strong_credential", "u8Jq2-Zr5Xw7_Kd1"),
    }
    non_secrets = [
        *(
            f"pwd = {value}"
            for value in ("changeme", "xxxxxxxxxxxxxxxx", "123456", "qwertyuiop")
        ),
        *(
            "pwd: ${DB_PWD}",
            "pwd: <your own>",
            "pwd = os.environ['DB']",
            "pwd: ********",
        ),
        *(
            "The password is complicated.",
            "the bearer of letters",
            generate_text(0, 5000),
        ),
        *(
            "Cooking secrets: patience",
            "Total tokens: approximately",
            "token_type: identifier",
        ),
        *("pwd = your_password_here", "ftp://user:password@host", "tokens: 1,250,000"),
    ]
    rows = by_id(find_secrets(documents(spark, [*credentials, *non_secrets])))
    actual = [
        [(s.kind, row.text[s.start : s.end]) for s in row.secrets] for row in rows
    ]
    assert actual == [[secret] for secret in credentials.values()] + [[]] * len(
        non_secrets
    )
    assert rows[2].secrets[0].makeup == "word+date+brute"


def test_corpus_dictionary_suppresses_frequent_words_but_not_leaked_secrets(spark):
    texts = ["It was Forgotten, long forgotten and long gone", "so long", "a b c", None]
    docs = documents(spark, [*texts, "Pwd: forgotten", *["Pwd: xkqzvwjm"] * 3])
    assert frequent_words(docs) == ["long", "forgotten"] and frequent_words(
        docs, 1
    ) == ["long"]
    assert [len(row.secrets) for row in by_id(find_secrets(docs))[4:]] == [0, 1, 1, 1]
    assert len(by_id(find_secrets(docs, dictionary=[]))[4].secrets) == 1


def test_redaction_replaces_only_secrets(spark):
    secret_text = f'é😀 token = "{"0123abcd" * 5}" and AKIA{"Z7" * 8}\npwd=k#9Tz!q2Lx@7'
    texts = [secret_text, secret_text, *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, None, *range(len(EDGE_CASE_TEXTS))])
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    redacted_text = 'é😀 [ASSIGN]" and [ACCESS]\npwd=[STRONG_CREDENTIAL]'
    assert [(row.text, row.spans) for row in by_id(redacted_df)] == [
        (text, "theirs") for text in (redacted_text, redacted_text, *EDGE_CASE_TEXTS)
    ]
    assert find_secrets(redacted_df).where("size(secrets) > 0").isEmpty()
    assert redact_secrets(documents(spark, [])).isEmpty()

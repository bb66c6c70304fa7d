"""Detect secrets in text: known formats, and hard-to-guess values in credential contexts.

A value after ``password =`` or in a URL's userinfo may be a secret, a placeholder or an ordinary
word. They are distinguished by guess cost, estimated with a dictionary built from the corpus: the
more reliable the context, the lower the threshold. Only word counts are shuffled.
"""

import re
from collections.abc import Sequence
from math import inf
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm.expressions import text_or_empty, with_struct_fields
from shelfcast.llm.guess_cost import PLACEHOLDER_WORDS, GuessCostEstimator
from shelfcast.llm.spans import redact_spans
from shelfcast.llm.word_ranks import frequent_words

STRONG_BITS = 48

# Known formats as (pattern, capture group to measure, minimum length of that group).
FORMATS = {
    "assign": (
        re.compile(
            r"(password|passwd|secret|token|api_?key)"
            r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
BASE_KINDS = tuple(FORMATS)
KINDS = (*BASE_KINDS, "strong_credential", "weak_credential")


class CredentialContext(NamedTuple):
    """A context whose ``pattern`` captures a candidate credential in its last matched group.

    The value is reported if its guess cost reaches ``min_bits``, or ``word_bits`` if word-like.
    """

    pattern: str
    min_bits: float
    word_bits: float


_PASSWORD_WORDS = (
    "password|passwd|passphrase|passcode|passwort|kennwort|contraseña|mot de passe"
)
_PASSWORD = f"{_PASSWORD_WORDS}|pwd|_pass"
_KEY = "(?:api|access|private|auth|signing|secret)[ _-]?key|secret|token|credential"
_CREDENTIAL_NAME = f"{_PASSWORD}|{_KEY}"
_VALUE = r"""(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"']*[^\s"'.,;)]))"""
_STRICT_ASSIGNMENT = rf"""["']?[ \t]*+(?::=|=>|=|:(?=[ \t]*+["']))[ \t]*+{_VALUE}"""
_LOOSE_ASSIGNMENT = rf"""["']?[ \t]*+(?::=|=>|[:=])[ \t]*+{_VALUE}"""
CREDENTIAL_CONTEXTS = (
    CredentialContext(r"://[^\s:/@]*+:([^\s/@]++)@", 8, 8),
    CredentialContext(rf"(?:{_PASSWORD}){_STRICT_ASSIGNMENT}", 14, 14),
    CredentialContext(rf"--(?:{_CREDENTIAL_NAME}) ++(?!-){_VALUE}", 14, 24),
    CredentialContext(rf"(?:{_PASSWORD}){_LOOSE_ASSIGNMENT}", 14, 24),
    CredentialContext(rf"(?:{_PASSWORD_WORDS}) (?:is|ist|est|es) {_VALUE}", 14, inf),
    CredentialContext(rf"(?:{_KEY}){_LOOSE_ASSIGNMENT}", 24, 32),
    CredentialContext(
        r"\b(?:bearer|authorization: basic) ([\w.~+/-]*[\w~+/-]=*)", 32, inf
    ),
    # Plural or compound names, such as ``tokens`` or ``token_type``, rarely hold actual secrets.
    CredentialContext(
        rf"(?:{_CREDENTIAL_NAME})(?:s|[_-]\w{{1,24}}){_LOOSE_ASSIGNMENT}", 48, inf
    ),
)
# Templates, variables, function calls, URLs and placeholders refer to a secret without exposing it.
REFERENCE_PATTERN = re.compile(
    r"\$[{(]|\{\{|\$[A-Z_]+$|%\w+%$|<[\w -]+>?$|\[\w+\]$|[A-Za-z_.]+[(\[]$|https?://"
    rf"|(?i:(?:{'|'.join(PLACEHOLDER_WORDS)})(?:[ _.-]|$))++$"
)
# Matches every text containing a known format or context. Arrow evaluates it in one linear pass.
PREFILTER_PATTERN = (
    f"(?i:{_CREDENTIAL_NAME}|bearer|authorization)|://[^/@ ]*@|AKIA|[0-9a-f]{{24}}"
)

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "bits": pa.float64(),
            "makeup": pa.string(),
        }
    )
)


def _is_word_like(value: str) -> bool:
    word = value.rstrip("!?")
    return word.isalpha() and (word.islower() or word.istitle())


def _scan_text(
    text: str, estimator: GuessCostEstimator, contexts: Sequence[CredentialContext]
) -> list[tuple]:
    spans = [
        (kind, *match.span(), None, None)
        for kind, (pattern, group, min_length) in FORMATS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    thresholds = {}
    for pattern, min_bits, word_bits in contexts:
        for match in re.finditer(pattern, text, re.IGNORECASE):
            offsets = match.span(match.lastindex)
            value = match[match.lastindex]
            required_bits = word_bits if _is_word_like(value) else min_bits
            thresholds[offsets] = min(required_bits, thresholds.get(offsets, inf))
    for (start, end), min_bits in thresholds.items():
        if not REFERENCE_PATTERN.match(value := text[start:end]):
            segments = estimator.cheapest(value)
            if (bits := sum(segment.bits for segment in segments)) >= min_bits:
                kind = "strong_credential" if bits >= STRONG_BITS else "weak_credential"
                spans.append(
                    (
                        kind,
                        start,
                        end,
                        bits,
                        "+".join(segment.kind for segment in segments),
                    )
                )
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def secret_spans(
    text: Column,
    dictionary: Sequence[str],
    contexts: Sequence[CredentialContext] = CREDENTIAL_CONTEXTS,
) -> Column:
    """Return the secret spans in a non-null text, sorted by start and then in ``KINDS`` order.

    Matches of ``FORMATS`` are always included. A value in one of the ``contexts`` is included if
    its guess cost meets that context's threshold, along with the cost in ``bits`` and its
    ``makeup``, such as ``word+date``. Spans of different kinds may overlap.
    """
    estimator = GuessCostEstimator(dictionary)

    @F.arrow_udf(from_arrow_type(SPANS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).tolist():
            spans[i] = _scan_text(texts[i].as_py(), estimator, contexts)
        return pa.array(spans, SPANS_TYPE)

    return scan(text)


def _document_secret_spans(
    docs: DataFrame,
    dictionary: Sequence[str] | None,
    contexts: Sequence[CredentialContext],
) -> Column:
    dictionary = frequent_words(docs) if dictionary is None else dictionary
    return secret_spans(text_or_empty(), dictionary, contexts)


def find_secrets(
    docs: DataFrame,
    dictionary: Sequence[str] | None = None,
    contexts: Sequence[CredentialContext] = CREDENTIAL_CONTEXTS,
) -> DataFrame:
    """Add a ``secrets`` column with the ``secret_spans`` of each text.

    If ``dictionary`` is omitted, it is first built from word counts in ``docs``. A null or empty
    text has no spans. Texts and values are never truncated, cost thresholds are inclusive,
    duplicate rows are preserved, and empty input produces no rows. An existing ``secrets`` column
    is overwritten.
    """
    return with_struct_fields(
        docs,
        F.struct(_document_secret_spans(docs, dictionary, contexts).alias("secrets")),
    )


def redact_secrets(
    docs: DataFrame,
    dictionary: Sequence[str] | None = None,
    contexts: Sequence[CredentialContext] = CREDENTIAL_CONTEXTS,
) -> DataFrame:
    """Replace each secret with a placeholder, keeping all rows and columns. Null text stays null."""
    spans = _document_secret_spans(docs, dictionary, contexts)
    scanned_docs = docs.select(
        F.struct("*").alias("row"), F.explode(F.array(spans)).alias("spans")
    )
    redacted_text = redact_spans(F.col("row.text"), F.col("spans"))
    return scanned_docs.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")

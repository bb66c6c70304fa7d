"""Extract candidate personal data (PII) spans and the features used to classify them.

All patterns run in linear time in the text length. Repeated groups use possessive quantifiers so
that a long run of digits cannot overflow the stack in the JVM regex engine.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.expressions import array_scan, array_sum, let
from shelfcast.llm.personal_words import (
    CUES,
    GIVEN_NAMES,
    NON_PERSONAL_WORDS,
    MONTHS,
    STREET_SUFFIXES,
    STREET_PREFIXES,
    NON_PERSONAL_CUES,
    TITLES,
    UNITS,
)

# Size of the feature context window on each side of a candidate, or of the list containing it.
CONTEXT_CHARS = 80
# Sentinel distance, in words, used when no cue is found.
NO_CUE_DISTANCE = 99
CANDIDATES_SCHEMA = (
    "array<struct<kind:string,start:int,end:int,value:string,is_listed:boolean>>"
)
_LIST_SEPARATOR = r"^[ ,;/&]++(?:(?:or|and|ou|et|oder|und|o|y) )?\z"
# A full stop after a short word is treated as part of an abbreviation, not a sentence boundary.
_SENTENCE_END = r"(?i)(?<=[\p{L}0-9]{4})(?<!prof)[.!?]\s|\n\n"


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.ascii(F.when(position % 2 == 1, doubled).otherwise(digit)) - ord("0")

    return array_sum(F.transform(F.split(F.reverse(digits), ""), luhn_term)) % 10


def iban_remainder(value: Column) -> Column:
    """Return the ISO 7064 mod-97 remainder of an account number, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).try_cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(extract_digits(value)).between(min_digits, max_digits)


def _is_card_number(value: Column) -> Column:
    return _has_digit_count(value, 14, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` whose matches are candidates of the given ``kind``.

    ``clue`` names an entry in ``PREFILTER_PATTERNS`` that occurs in every match.
    """

    kind: str
    clue: str
    pattern: str


# Cheap patterns, evaluated once per text, that let most texts skip most generators.
PREFILTER_PATTERNS = {
    "digit": "[0-9]",
    "at_sign": "@",
    "colon": ":",
    "spelled": r"(?i)[ \[(](?:dot[ \])]|at[\])]|at [\w-]++\.[a-z]|@)",
    "capital": r"\p{Lu}(?:\p{Ll}++|\p{Ll}{0,3}+\.) \p{Lu}",
}

# Formats whose matches are always treated as personal data if they pass validation.
BASE_FORMATS: dict[CandidateGenerator, Callable[[Column], Column]] = {
    CandidateGenerator(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ): lambda value: F.lit(True),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
    ): _is_ipv4_address,
    CandidateGenerator("card", "digit", r"[0-9](?:[\x20-]?[0-9])++"): _is_card_number,
    CandidateGenerator(
        "phone", "digit", r"\+[0-9][\x20().0-9-]+[0-9]"
    ): lambda v: _has_digit_count(v, 10, 15),
}

_AT = r"(?: ?[\[(](?i:at)[\])] ?| (?i:at|@) |@)"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| (?i:dot) |\.)"
_NAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,24}+(?:-\p{Lu}\p{Ll}{1,24}+)?"
_DAY = "[0-9]{1,2}(?:st|nd|rd|th)?"

# High-recall patterns whose matches overlap other patterns' and are mostly false positives.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        "spelled",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[A-Za-z][\w-]*+){{1,4}}",
    ),
    CandidateGenerator(
        "ipv6",
        "colon",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    CandidateGenerator(
        "card_number", "digit", r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])"
    ),
    CandidateGenerator(
        "card_number", "digit", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "local_phone",
        "digit",
        r"(?<![0-9])(?:\((?=[0-9]{1,5}\)))?[0-9](?:(?:\) ?|[ ./-])?[0-9]){6,}+",
    ),
    CandidateGenerator(
        "national_id", "digit", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "national_id",
        "digit",
        r"\b(?:[A-Z]{1,2}(?: ?[0-9]){6,13}(?: ?[A-Z])?|[0-9]{7,8}[A-Z])\b",
    ),
    CandidateGenerator(
        "iban", "digit", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator("bank_account", "digit", r"(?<![\w.-])[0-9]{7,12}(?![\w-])"),
    CandidateGenerator(
        "birth_date",
        "digit",
        r"(?<![0-9])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}(?![0-9])"
        rf"|\b(?:{_DAY}\.?(?: of| de)? (?:{MONTHS})(?: de)?|(?=[A-Z])(?:{MONTHS})\.? {_DAY})"
        r",? [0-9]{4}\b",
    ),
    CandidateGenerator(
        "street_address",
        "digit",
        rf"\b[0-9]{{1,5}}[A-Za-z]?,? (?:(?:{_NAME} ){{1,3}}(?:{STREET_SUFFIXES})\b"
        rf"|(?:{STREET_PREFIXES})(?: de| du| des| la){{0,2}}(?: {_NAME}){{1,3}}|{_NAME} {_NAME})"
        rf"|(?:\p{{Lu}}\p{{Ll}}{{1,24}}(?:straße|weg|platz)|(?:Calle|Avenida) {_NAME})"
        r" [0-9]{1,4}\b",
    ),
    CandidateGenerator(
        "name",
        "capital",
        rf"(?=\p{{Lu}})(?!(?:{TITLES}|Dear)\b){_NAME}(?: {_NAME}){{1,2}}",
    ),
    CandidateGenerator(
        "name",
        "capital",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?=\p{{L}}++ \p{{Lu}})(?:{GIVEN_NAMES})(?: \p{{Lu}}\.)?"
        rf"(?: {_NAME}){{1,2}}|(?=\p{{Lu}})(?<=\b(?:{TITLES})\.? ){_NAME}",
    ),
)
# Value formats used as boolean features by the classifier.
_SHAPE_PATTERNS = (
    r"(?i)\bdot\b",
    r"(?i)\b(?:com|org|net|edu|gov|io|fr|uk)$",
    r"^\(?0[1-9][0-9]{0,3}[) ./-]",
    r"^(?:1-)?\(?[2-9][0-9]{2}[) .-]++[0-9]{3}[ .-][0-9]{4}$",
    r"^[0-9]{1,3}(?:[ .][0-9]{3})++$",
    r"^[0-9]{1,4}([./-])[0-9]{1,2}\1(?:[0-9]{1,2}|(?:19|20)[0-9]{2})$",
    rf"\b(?:{STREET_SUFFIXES}|{STREET_PREFIXES})\b|straße|weg |platz ",
    rf"^(?:{GIVEN_NAMES}) ",
    rf"\b(?:{NON_PERSONAL_WORDS})\b",
)
BASE_KINDS = tuple(generator.kind for generator in BASE_FORMATS)
LEARNED_KINDS = tuple(
    dict.fromkeys(generator.kind for generator in CANDIDATE_GENERATORS)
)


def extract_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Return leftmost non-overlapping matches with offsets, flagging those that continue a list."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )

        def build_candidate(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                ((i > 0) & gaps[i].rlike(_LIST_SEPARATOR)).alias("is_listed"),
            )

        return F.transform(array_scan(strides, lambda a, b: a + b), build_candidate)

    def to_candidates(values: Column) -> Column:
        candidates = let(
            F.split(text, generator.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, candidates).otherwise(
            F.array().cast(CANDIDATES_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), to_candidates)


def _with_context(text: Column, candidates: Column, context_chars: int) -> Column:
    """Add the same-sentence context ``before`` and ``after`` each candidate.

    All items in a list share the first item's ``before`` context. The text is split into blocks
    once, because each substring lookup scans from the start of its input string.
    """

    def add_contexts(blocks: Column, list_heads: Column) -> Column:
        def split_sentences(start: Column, end: Column) -> Column:
            excerpt = F.concat_ws(
                "", F.slice(blocks, F.floor(start / context_chars).cast("int") + 1, 2)
            )
            return F.split(
                F.substr(excerpt, start % context_chars + 1, end - start), _SENTENCE_END
            )

        def add_context_fields(candidate: Column, i: Column) -> Column:
            list_start = candidates[list_heads[i]].start
            before = F.element_at(
                split_sentences(
                    F.greatest(list_start - context_chars, F.lit(0)), list_start
                ),
                -1,
            )
            after = split_sentences(candidate.end, candidate.end + context_chars)[0]
            return candidate.withField("before", F.lower(before)).withField(
                "after", after
            )

        return F.transform(candidates, add_context_fields)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{context_chars}}}"), 0)
    head_indices = F.transform(
        candidates, lambda candidate, i: F.when(candidate.is_listed, 0).otherwise(i)
    )
    return let(
        F.when(F.size(candidates) > 0, blocks),
        lambda text_blocks: let(
            array_scan(head_indices, F.greatest),
            lambda heads: add_contexts(text_blocks, heads),
        ),
    )


def extract_all_candidates(text: Column, context_chars: int = CONTEXT_CHARS) -> Column:
    """Return valid ``BASE_FORMATS`` matches and all ``CANDIDATE_GENERATORS`` matches."""

    def run_generator(generator: CandidateGenerator) -> Column:
        candidates = extract_candidates(text, generator)
        is_valid = BASE_FORMATS.get(generator)
        return (
            F.filter(candidates, lambda c: is_valid(c.value))
            if is_valid
            else candidates
        )

    def extract_prefiltered(prefilter: str) -> Column:
        candidates = F.concat(
            *(
                run_generator(g)
                for g in (*BASE_FORMATS, *CANDIDATE_GENERATORS)
                if g.clue == prefilter
            )
        )
        return F.when(text.rlike(PREFILTER_PATTERNS[prefilter]), candidates).otherwise(
            F.array().cast(CANDIDATES_SCHEMA)
        )

    return let(
        F.concat(*map(extract_prefiltered, PREFILTER_PATTERNS)),
        lambda candidates: _with_context(text, candidates, context_chars),
    )


def features(candidate: Column) -> Column:
    """Build a numeric feature array from a candidate's kind, format and context."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def count_words_since_cue(cues: str) -> Column:
        pattern = rf"(?s)^.*(?<!\p{{L}})(?:{cues})(?!\p{{L}})(.+)"
        after_cue = F.regexp_extract(F.concat(before, F.lit(" ")), pattern, 1)
        return let(
            after_cue, lambda s: F.when(s != "", F.regexp_count(s, F.lit(r"\p{L}+")))
        )

    def has_cue_after(cues: str) -> Column:
        return F.lower(after).rlike(
            rf"^(?:[ (,]++\p{{L}}++){{0,4}}[ (,]++(?:{cues})(?!\p{{L}})"
        )

    def apply_to_kind_cues(feature_fn: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(F.when(kind == name, feature_fn(cues)) for name, cues in CUES.items())
        )

    group_lengths = F.transform(
        F.regexp_extract_all(value, F.lit("[0-9]+"), 0), lambda g: F.length(g)
    )
    has_valid_checksum = F.when(kind == "iban", iban_remainder(value) == 1).when(
        kind == "card_number", luhn_remainder(extract_digits(value)) == 0
    )
    format_features = [
        *(kind == name for name in LEARNED_KINDS),
        F.length(value),
        *map(
            count_matches,
            ("[0-9]", "[0-9]+", r"\p{L}", " ", "-", r"\.", "/", ":", "::", r"[(\[]"),
        ),
        F.get(group_lengths, 0),
        F.try_element_at(group_lengths, F.lit(-1)),
        F.array_max(group_lengths),
        has_valid_checksum,
        *map(value.rlike, _SHAPE_PATTERNS),
    ]
    context_features = [
        apply_to_kind_cues(has_cue_after),
        before.rlike(rf"(?<!\p{{L}})(?:{TITLES.lower()})\.? \z"),
        before.rlike(r"(?<!\p{L})(?:the|an?|in|of) \z"),
        before.rlike(r"[\w#/=€$-]\z"),
        after.rlike(rf"(?i)^ ?(?:{UNITS})(?!\p{{L}})"),
        after.rlike(r"^ \p{Lu}"),
    ]
    distances = (
        apply_to_kind_cues(count_words_since_cue),
        count_words_since_cue(NON_PERSONAL_CUES),
    )
    distances = F.array(
        *(F.coalesce(distance, F.lit(NO_CUE_DISTANCE)) for distance in distances)
    )
    return F.concat(
        F.array(
            *(
                F.coalesce(feature.cast("double"), F.lit(0.0))
                for feature in format_features + context_features
            )
        ),
        let(distances, lambda pair: F.array_append(pair, pair[0] - pair[1])).cast(
            "array<double>"
        ),
    )

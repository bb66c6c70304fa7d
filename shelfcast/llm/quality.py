"""Threshold-based quality rules, compiled into a single projection of built-in functions.

No shuffles or UDFs are needed. The metrics follow those of Rae et al., "Scaling
Language Models" (2021), appendix A.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    let,
    text_or_empty,
    with_struct_fields,
    extract_words,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
# Enough bits to hold any array index.
START_BITS = 31

# The most common function words in English, French, German and Spanish.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from have not or an",
    "fr": "de la le et les des en un du une que pour est par qui dans avec sur pas au il ne se ce",
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als auch "
    "es",
    "es": "de la que el en y los se del las un por con no su una para es al lo como más",
}
# Maps each language code to its lowercase, space-separated stop words.
type StopWords = Mapping[str, str]


class QualityRule(NamedTuple):
    """A text of ``min_words`` or more fails if ``measure`` is below ``low`` or above ``high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


RULES = (
    QualityRule("odd_word_length", "mean_word_length", low=2.5, high=12),
    QualityRule("many_symbols", "symbol_ratio", high=0.1),
    QualityRule("few_stop_words", "stop_word_ratio", low=0.02, min_words=50),
    QualityRule("few_letters", "letterless_word_ratio", high=0.3),
    QualityRule("shouting", "upper_case_ratio", high=0.4),
    QualityRule("repeated_lines", "dup_line_char_ratio", high=0.3),
    QualityRule("bullet_list", "bullet_line_ratio", high=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", high=0.3),
)

# Maps each ratio to the names of its numerator and denominator counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "upper_case_ratio": ("n_upper_case", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "dup_line_char_ratio": ("dup_line_chars", "line_chars"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def _ngram_hashes(words: Column, length: int) -> Column:
    """Hash each n-gram of ``length`` words (a power of two) by combining its halves' hashes."""
    half = length // 2

    def combine_halves(halves: Column) -> Column:
        right_halves = F.slice(halves, half + 1, F.size(halves))
        return F.transform(
            right_halves, lambda right, i: F.xxhash64(F.get(halves, i), right)
        )

    return let(_ngram_hashes(words, half), combine_halves) if half else words


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicated ``key``. Sorting must make equal keys adjacent."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            matches_prev, matches_next = (
                key(item) == key(F.get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return matches_prev | matches_next

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once in the text.

    Most texts short-circuit to 0 because all their window hashes are distinct. Otherwise, only
    windows that share a hash are compared by content, so hash collisions cannot change the count.
    """

    def find_candidate_starts(hashes: Column) -> Column:
        # Packing a window's hash and start into one long sorts much faster than using a struct.
        packed_keys = F.transform(
            hashes,
            lambda window_hash, start: F.shiftleft(window_hash, START_BITS) + start,
        )
        duplicates = _find_duplicates(
            packed_keys, lambda packed: F.shiftright(packed, START_BITS)
        )
        return F.transform(
            duplicates, lambda packed: packed.bitwiseAND(2**START_BITS - 1).cast("int")
        )

    def build_window(start: Column) -> Column:
        content = F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS))
        return F.struct(content.alias("content"), start.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS))

        return array_sum(F.transform(starts, count_new_words))

    def count_from_hashes(hashes: Column) -> Column:
        repeated = _find_duplicates(
            F.transform(find_candidate_starts(hashes), build_window),
            lambda window: window.content,
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(repeated["at"]), count_covered_words)
        )

    return let(_ngram_hashes(words, WINDOW_WORDS), count_from_hashes)


def _compute_counts(
    text: Column, words: Column, lines: Column, n_stop_words: Column
) -> Column:
    def count_chars(parts: Column) -> Column:
        return F.length(F.concat_ws("", parts))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": count_chars(words),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": n_stop_words,
        "n_letterless_words": count_matches(r"(?:^|\s)[^\s\p{L}]++(?!\S)"),
        "n_upper_case": count_matches(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "line_chars": count_chars(lines),
        "dup_line_chars": count_chars(lines) - count_chars(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(?s)^(?>.*\S)(?<=\.\.\.|…)"),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    ratios = {
        name: F.try_divide(counts[a], counts[b]) for name, (a, b) in RATIOS.items()
    }

    def name_if_failed(rule: QualityRule) -> Column:
        value = ratios.get(rule.measure, counts[rule.measure])
        out_of_range = (value < F.lit(rule.low)) | (value > F.lit(rule.high))
        return F.when(
            (counts.n_words >= rule.min_words) & out_of_range, F.lit(rule.name)
        )

    failed_rules = F.array_compact(
        F.array(*map(name_if_failed, rules)).cast("array<string>")
    )
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    base_failed = (counts.n_words < MIN_WORDS) | is_repetitive
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.size(failed_rules) == 0),
    }
    result = counts
    for name, value in (ratios | flags | {"failed_rules": failed_rules}).items():
        result = result.withField(name, value)
    return result


def _has_stop_words(docs: DataFrame, stop_words: StopWords) -> Column:
    """Return false if ``lang`` names a language with no stop words, such as ``fi`` or ``ru-RU``."""
    if "lang" not in docs.columns:
        return F.lit(True)
    lang_code = F.regexp_extract(F.lower(text_or_empty("lang")), "^[a-z]*", 0)
    return lang_code.isin("", *stop_words)


def build_quality_struct(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: StopWords = STOP_WORDS,
) -> Column:
    """Compile the rules into a struct of counts, ratios and results for each row of ``docs``."""
    text = text_or_empty()
    all_stop_words = set(" ".join(stop_words.values()).split())
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_counts(words: Column) -> Column:
        n_stop_words = F.size(
            F.filter(words, lambda word: F.lower(word).isin(sorted(all_stop_words)))
        )
        n_stop_words = F.when(_has_stop_words(docs, stop_words), n_stop_words)
        return let(
            nonblank_lines,
            lambda lines: _compute_counts(text, words, lines, n_stop_words),
        )

    counts = let(extract_words(text), build_counts)
    return let(counts, lambda row_counts: _evaluate_rules(row_counts, rules))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: StopWords = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts and ``RATIOS``, plus ``base_failed``, ``kept`` and ``failed_rules``.

    ``base_failed`` flags texts with fewer than 20 words, or with over 30% of their words in
    repeated 8-word windows. A text is kept if it passes this check and every rule; bounds are
    inclusive. Only lines that contain a word are counted. If a text's ``lang`` is not in
    ``stop_words``, its stop word count is null and that rule is skipped. Texts with no language
    are checked against all the lists combined.

    A null or empty text has counts of 0 and null ratios, and is not kept. Each row is evaluated
    independently, without truncation or deduplication. Existing columns with the same names as the
    added ones are overwritten, and empty input produces no rows.
    """
    return with_struct_fields(docs, build_quality_struct(docs, rules, stop_words))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: StopWords = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with their columns unchanged."""
    return docs.where(build_quality_struct(docs, rules, stop_words)["kept"])

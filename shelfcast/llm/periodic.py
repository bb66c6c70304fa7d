"""Detect and collapse periodic runs of words, such as looping generator output or repeated menus.

Each row is processed independently, in roughly linear time in its word count, with no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import TokenizedTexts, split_words, slice_text_batches
from shelfcast.llm.expressions import text_or_empty, with_struct_fields
from shelfcast.llm.synchronising import MIN_REPEATS, periodic_runs

MIN_WORDS = 6
_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def _runs_to_list_array(words: TokenizedTexts, runs: np.ndarray) -> pa.ListArray:
    start, end, period = runs.T
    offsets = np.searchsorted(start, words.text_bounds)
    relative_start = start - np.repeat(words.text_bounds[:-1], np.diff(offsets))
    fields = pa.record_batch(
        {"start": relative_start, "length": end - start, "period": period}
    )
    return pa.ListArray.from_arrays(offsets, fields.to_struct_array())


def _collapse_texts(words: TokenizedTexts, runs: np.ndarray) -> pa.Array:
    start, end, period = runs.T
    n_positions = len(words.indices) + 1
    n_starts, n_ends = (
        np.bincount(pos, minlength=n_positions) for pos in (start + period, end)
    )
    retained_positions = np.flatnonzero(np.cumsum(n_starts - n_ends)[:-1] == 0)
    retained_words = words.spellings.take(words.indices[retained_positions])
    offsets = np.searchsorted(retained_positions, words.text_bounds)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, retained_words), " ")


def _detect_runs(text: Column, min_repeats: float, min_words: int) -> Column:
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"A run must repeat its period at least {MIN_REPEATS} times")

    @F.arrow_udf(_RESULT_SCHEMA)
    def detect_runs_udf(texts: pa.Array) -> pa.Array:
        results = []
        for batch in slice_text_batches([pa.record_batch({"text": texts})]):
            words = split_words(batch["text"])
            runs = periodic_runs(words.indices, words.text_bounds)
            start, end, period = runs.T
            runs = runs[end - start >= np.maximum(min_words, min_repeats * period)]
            fields = [_runs_to_list_array(words, runs), _collapse_texts(words, runs)]
            results.append(pa.StructArray.from_arrays(fields, ["runs", "collapsed"]))
        return pa.concat_arrays(results)

    return detect_runs_udf(text)


def find_runs(
    docs: DataFrame, min_repeats: float = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add each text's ``runs``, sorted by ``start`` then ``period``, and its ``collapsed`` text.

    A run is a maximal periodic span of words whose ``length`` is at least ``min_words`` and at
    least ``min_repeats`` times its smallest period. Words are split on ASCII whitespace, compared
    exactly and indexed from 0. All runs are returned, including overlapping and nested ones.
    ``collapsed`` drops each run's words after its first period and joins the rest by single spaces.

    A null or blank text has no runs and collapses to an empty string. Texts and periods may have
    any length, duplicate rows are preserved, and empty input returns no rows. Existing columns
    with the two output names are replaced.
    """
    return with_struct_fields(
        docs, _detect_runs(text_or_empty(), min_repeats, min_words)
    )


def collapse_runs(
    docs: DataFrame, min_repeats: float = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Collapse ``text`` in rows that contain a run, leaving other rows and columns unchanged."""
    result = F.explode(
        F.array(_detect_runs(text_or_empty(), min_repeats, min_words))
    ).alias("found")
    text = F.expr("if(size(found.runs) > 0, found.collapsed, row.text)")
    with_runs = docs.select(F.struct("*").alias("row"), result)
    return with_runs.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly, and ties resolve to the first run.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)

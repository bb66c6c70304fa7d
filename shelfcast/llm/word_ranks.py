"""Build a dictionary of the words in a corpus's prose, ranked by descending frequency."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import split_words, slice_text_batches
from shelfcast.llm.expressions import text_or_empty
from shelfcast.runtime import checkpoint

N_WORDS = 50_000
WORD_LETTERS = (3, 40)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        stripped = pc.utf8_rtrim(words.spellings, ".,;!?")
        is_word = pc.utf8_is_alpha(stripped).to_numpy(zero_copy_only=False)[
            words.indices
        ]
        prev_is_word = np.append(False, is_word)
        prev_is_word[words.text_bounds] = False
        counts = np.bincount(
            words.indices[is_word & prev_is_word[:-1]], minlength=len(stripped)
        )
        yield pa.record_batch({"word": pc.utf8_lower(stripped), "n": counts}).filter(
            counts > 0
        )


def frequent_words(docs_df: DataFrame, n_words: int = N_WORDS) -> list[str]:
    """Return the ``n_words`` most frequent words in lowercase, breaking ties alphabetically.

    Only alphabetic words that follow another word are counted, so a value after ``password =``
    never enters the dictionary, however often it has leaked. A word must occur at least twice.
    Null text is treated as empty.
    """
    partial_counts_df = docs_df.select(text_or_empty().alias("text")).mapInArrow(
        _count_words, "word string, n long"
    )
    counts_df = (
        partial_counts_df.where(F.length("word").between(*WORD_LETTERS))
        .groupBy("word")
        .sum("n")
    )
    counts_df = checkpoint(counts_df.toDF("word", "n").where("n > 1"))
    # Derive a frequency cutoff from the small histogram of counts, so only candidates are collected.
    min_count, n_candidates = 0, 0
    for min_count, n_tied in sorted(
        counts_df.groupBy("n").count().collect(), reverse=True
    ):
        if (n_candidates := n_candidates + n_tied) >= n_words:
            break
    top_words_df = (
        counts_df.where(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(n_words)
    )
    return top_words_df.toArrow()["word"].to_pylist()

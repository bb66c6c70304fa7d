"""Compute exact corpus token counts from a histogram of document lengths.

Texts are tokenized once and only counts are shuffled. A corpus of T tokens has at most
sqrt(2 T) + 1 distinct lengths, and all other statistics derive from suffix sums over them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import slice_text_batches
from shelfcast.llm.expressions import text_or_empty
from shelfcast.llm.tokenization import BatchEncoder, read_tokenizer_file
from shelfcast.operators.ordering import in_blocks, with_running_totals
from shelfcast.runtime import checkpoint


def length_histogram(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Count documents (``n_docs``) by ``length`` in tokens, excluding special tokens.

    All rows are counted, including duplicates. Null or empty text has length 0, and there is no
    maximum length. Only ``text`` is read. Empty input returns no rows.
    """
    tokenizer_json = read_tokenizer_file(tokenizer_path)

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer_json)
        for batch in slice_text_batches(batches):
            _, offsets = encoder.encode(batch["text"])
            lengths, n_docs = np.unique(np.diff(offsets), return_counts=True)
            yield pa.record_batch({"length": lengths, "n_docs": n_docs})

    texts_df = docs_df.select(text_or_empty().alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_lengths, "length long, n_docs long")
    return partial_counts_df.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))


def length_profile(histogram_df: DataFrame) -> DataFrame:
    """Add truncation statistics to a histogram, treating each length as a context limit.

    - ``docs_over``, ``tokens_over``: count and total tokens of longer documents (the suffix sums).
    - ``truncated_tokens``: tokens remaining after truncating every document to the limit.
    - ``quantile``: fraction of documents that fit without truncation.
    - ``total_docs``, ``total_tokens``: corpus totals.
    """
    length, n_docs = F.col("length"), F.col("n_docs")
    blocks_df = in_blocks(
        checkpoint(histogram_df.select(length, n_docs)), [length.desc()]
    )
    totals = blocks_df.agg(F.sum(n_docs), F.sum(n_docs * length)).first()
    total_docs, total_tokens = (F.lit(total).cast("long") for total in totals)
    sum_exprs = {"docs_from": n_docs, "tokens_from": n_docs * length}
    docs_over, tokens_over = (
        F.col(name) - row_value for name, row_value in sum_exprs.items()
    )
    return with_running_totals(blocks_df, [length.desc()], sum_exprs).select(
        length,
        n_docs,
        docs_over.alias("docs_over"),
        tokens_over.alias("tokens_over"),
        (total_tokens - tokens_over + docs_over * length).alias("truncated_tokens"),
        ((total_docs - docs_over) / total_docs).alias("quantile"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def truncation_at_limits(profile_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``docs_over`` and ``truncated_tokens`` for each ``context_limit``.

    An empty corpus returns no rows.
    """
    limit = F.col("context_limit")
    within_limit = F.col("length") <= limit
    docs_over = F.min(
        F.when(within_limit, F.col("docs_over")).otherwise(F.col("total_docs"))
    )
    intact_tokens = F.max(
        F.when(within_limit, F.col("total_tokens") - F.col("tokens_over")).otherwise(0)
    )
    return (
        profile_df.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            docs_over.alias("docs_over"),
            (intact_tokens + docs_over * limit).alias("truncated_tokens"),
        )
    )


def length_quantiles(
    profile_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each ``share``, return the smallest ``length`` that covers that fraction of documents."""
    return (
        profile_df.withColumn(
            "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
        )
        .where(F.col("quantile") >= F.col("share"))
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )

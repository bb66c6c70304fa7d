"""Pack documents into training sequences, splitting only those that exceed the sequence length.

``chunk_documents`` tokenizes and chunks the documents, ``pack_chunks`` assigns each chunk to a
sequence, and ``assemble_sequences`` concatenates the token ids. A single packing plan covers the
whole corpus, but only the length histogram is collected to the driver.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    lengths_to_offsets,
    from_bytes_and_offsets,
    concat_ranges,
    slice_text_batches,
)
from shelfcast.llm.expressions import columns_except, text_or_empty
from shelfcast.llm.packing_plan import PackingLayout, plan_layouts
from shelfcast.llm.tables import materialize_table, get_shuffle_partitions
from shelfcast.llm.tokenization import BatchEncoder, read_tokenizer_file
from shelfcast.runtime import create_small_df

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
# Use several buckets per partition for each chunk length to reduce hash partitioning skew.
BUCKETS_PER_PARTITION = 16
_SLOT_SCHEMA = "size long, first long, count long, sequence long, each long, place long"


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into chunks of ``capacity`` tokens.

    The first chunk holds the remainder. Returns ``doc_id``, ``piece`` (zero-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32 values).

    A null or empty text yields only ``eos_token_id``, and text length is unlimited. Every row is
    treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    vocabulary = read_tokenizer_file(tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(vocabulary)
        for batch in slice_text_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4", copy=False)
            n_full, remainder = np.divmod(np.diff(offsets), capacity)
            doc_index = np.repeat(np.arange(batch.num_rows), n_full + 1)
            chunk_index = concat_ranges(np.zeros_like(n_full), n_full + 1)
            end = remainder[doc_index] + 1 + chunk_index.astype(np.int64) * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index,
                    "start": start,
                    "length": end - start,
                    "ids": from_bytes_and_offsets(
                        ids, ids.itemsize * lengths_to_offsets(end - start), pa.binary()
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _layouts_to_slots(layouts: Iterable[PackingLayout]) -> list[tuple[int, ...]]:
    """Convert packing layouts to slots that map ranges of chunk ranks to sequences.

    Each slot assigns ``count`` chunks of length ``size``, starting at rank ``first``, to
    consecutive sequences starting at ``sequence``. Every such sequence receives ``each`` chunks,
    starting at token offset ``place``.
    """
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for size, per_sequence in Counter(layout.lengths).items():
            slots.append(
                (
                    size,
                    assigned_counts[size],
                    per_sequence * layout.repeats,
                    sequence_id,
                    per_sequence,
                    offset,
                )
            )
            assigned_counts[size] += per_sequence * layout.repeats
            offset += per_sequence * size
        sequence_id += layout.repeats
    return slots


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, length_step: int = 1
) -> DataFrame:
    """Add a dense zero-based ``sequence_id``, contiguous ``offset`` and ``epoch`` to every chunk.

    ``chunks`` must have a ``length`` between 1 and ``capacity``. Any other length raises an error,
    as do more than 4,096 distinct lengths after rounding to ``length_step``. Duplicate rows are
    packed separately, and ``epoch`` numbers them from 0. Chunks of equal length are assigned by row
    hash. Empty input returns no rows. Existing columns with the three output names are replaced.

    Chunks of each length are numbered within hash buckets, and cumulative bucket counts convert
    those numbers to global ranks. This spreads the many full-length chunks across all tasks and
    shuffles the rows once. The broadcast plan has a few layouts per length at any corpus size.
    """
    spark = chunks.sparkSession
    n_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    row = F.struct(*columns_except(chunks, ["sequence_id", "offset", "epoch"]))
    row_hash = F.xxhash64(row)
    length = F.col("length").cast("long")
    bucketed = materialize_table(
        chunks.select(
            F.when(length.between(1, capacity), length).otherwise(0).alias("size"),
            F.pmod(row_hash, F.lit(n_buckets)).alias("bucket"),
            row_hash.alias("turn"),
            row.alias("row"),
        ),
        "pieces",
    )
    histogram = dict(bucketed.groupBy("size").count().collect())
    slots = create_small_df(
        spark,
        _layouts_to_slots(plan_layouts(histogram, capacity, length_step)),
        _SLOT_SCHEMA,
    )

    cumulative_count = F.sum("count").over(Window.partitionBy("size").orderBy("bucket"))
    buckets = bucketed.groupBy("size", "bucket").count()
    buckets = buckets.select(
        "size", "bucket", (cumulative_count - F.col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("size", "bucket").orderBy("turn", "row")
    row_number, bucket_rank = (
        rank_fn().over(bucket_window) for rank_fn in (F.row_number, F.rank)
    )
    ranked = bucketed.join(buckets, ["size", "bucket"]).withColumns(
        {"rank": F.col("before") + row_number - 1, "epoch": row_number - bucket_rank}
    )
    return (
        ranked.join(F.broadcast(slots), "size")
        .where("rank >= first AND rank < first + count")
        .selectExpr(
            "row.*",
            "sequence + (rank - first) DIV each AS sequence_id",
            "place + (rank - first) % each * size AS offset",
            "epoch",
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )

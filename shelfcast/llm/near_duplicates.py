"""Near-duplicate detection using b-bit MinHash, with exact verification on full shingle sets.

1. Sketch each text once. Deduplicate texts with identical shingle sets, keeping the smallest id.
2. Compare the packed signatures of texts that share an LSH band. Pairs whose estimated similarity
   could be a match form candidate components; this filters out texts that only share a passage.
3. Reread only the candidate texts and compare their full shingle sets within each component.

Pages generated from the same template can skew an LSH bucket or candidate component without being
duplicates. To avoid comparing all pairs, these oversized groups are first split by their rare
shingles, which loses no matches.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import slice_text_batches
from shelfcast.llm.components import BLOCK_MEMBERS, components_within_groups
from shelfcast.llm.expressions import columns_except, text_or_empty
from shelfcast.llm.minhash import MinHash, shingle_sets
from shelfcast.llm.rare_shingles import group_by_rare_shingles
from shelfcast.llm.tables import broadcast_if_small, materialize_table
from shelfcast.operators.joins import join_lookup, sized_for_join
from shelfcast.runtime import checkpoint

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_digest binary, signature binary, bands array<long>"


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], minhash.shingle_words)
            minima = minhash.minima(sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "signature": [
                        packed.tobytes() for packed in minhash.signatures(minima)
                    ],
                    "bands": list(minhash.band_keys(minima)),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _get_node_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    return texts.toDF("node", "text").join(broadcast_if_small(nodes), "node").distinct()


def _split_oversized_groups(
    texts: DataFrame, minhash: MinHash, max_members: int, crowd: DataFrame
) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], minhash.shingle_words)
            shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    sets = _get_node_texts(texts, crowd).mapInArrow(
        compute_shingles, "node long, shingles array<long>"
    )
    return group_by_rare_shingles(
        materialize_table(sets, "crowd"), minhash.percent, max_members
    )


def _find_candidate_components(
    texts: DataFrame, unique_sketches: DataFrame, minhash: MinHash, block_members: int
) -> DataFrame:
    min_estimate = minhash.least_estimate

    def match_signatures(
        left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        return minhash.estimates(np.array(left), np.array(right)) >= min_estimate

    bucket_entries = unique_sketches.select("node", F.explode("bands").alias("group"))
    shared_buckets = (
        bucket_entries.groupBy("group").count().where("count > 1").select("group")
    )
    signatures = unique_sketches.select("node", F.col("signature").alias("payload"))
    members = join_lookup(bucket_entries, shared_buckets, ["group"], "inner").join(
        signatures, "node"
    )
    regroup = partial(_split_oversized_groups, texts, minhash, block_members)
    return components_within_groups(members, match_signatures, block_members, regroup)


def _verify_components(
    texts: DataFrame,
    candidate_components: DataFrame,
    minhash: MinHash,
    block_members: int,
) -> DataFrame:
    def build_shingle_payloads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            payloads = [
                s.tobytes() for s in shingle_sets(batch["text"], minhash.shingle_words)
            ]
            yield batch.drop_columns("text").append_column(
                "payload", pa.array(payloads, pa.binary())
            )

    def match_shingle_sets(
        left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        left_sets = [payload.view(np.uint64) for payload in left]
        right_sets = (
            left_sets
            if left is right
            else [payload.view(np.uint64) for payload in right]
        )
        return minhash.links(left_sets, right_sets)

    nodes = F.explode(F.array("node", "component")).alias("node")
    candidate_nodes = checkpoint(
        candidate_components.select(nodes, F.col("component").alias("group")).distinct()
    )
    candidate_texts = _get_node_texts(texts, candidate_nodes)
    members = candidate_texts.mapInArrow(
        build_shingle_payloads, "node long, group long, payload binary"
    )
    regroup = partial(_split_oversized_groups, texts, minhash, block_members)
    return components_within_groups(members, match_shingle_sets, block_members, regroup)


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component of near-duplicates, and
    that document is marked ``kept``. ``minhash`` sets the similarity threshold, which is inclusive.
    Texts are never truncated. ``block_members`` limits task memory and does not affect the result.

    A null text or a text with no words has no shingles and matches nothing. A row with a null id
    also matches nothing; it is kept and has a null component. Rows with the same id are treated as
    one document and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches = materialize_table(_compute_sketches(texts, minhash), "sketches")
    unique_sketches = materialize_table(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_digest")
        .agg(
            F.min("doc_id").alias("node"),
            *(F.first(c).alias(c) for c in ("signature", "bands"))
        ),
        "originals",
    )
    candidate_components = _find_candidate_components(
        texts, unique_sketches, minhash, block_members
    )
    components = _verify_components(texts, candidate_components, minhash, block_members)

    components_by_digest = unique_sketches.select("set_digest", "node").join(
        components, "node", "left"
    )
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")
    )
    return join_lookup(sketches, components_by_digest, ["set_digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving the input columns."""
    keep_flags = (
        find_near_duplicate_groups(docs, minhash)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    keep_flags = keep_flags.agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicates = checkpoint(keep_flags.where("NOT kept OR n_rows > 1"))
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = sized_for_join(duplicates.where("kept").select("doc_id"))
    if repeated_ids is not None:
        one_row_per_id = docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(
            ["doc_id"]
        )
        deduplicated = deduplicated.union(one_row_per_id)
    return deduplicated.select(columns_except(docs, []))

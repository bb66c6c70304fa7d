"""Single-pass corpus prefilter that finds candidate spans for benchmark decontamination.

A corpus window can contain a benchmark window only if enough of its shingles occur somewhere in
the benchmark. This lower bound is checked against a bitset of the benchmark's shingles. The bitset
size is capped, so it is safe to broadcast. A benchmark that saturates it causes more false
positives, but no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    from_bytes_and_offsets,
    concat_ranges,
    splitmix64,
    split_words,
    to_bytes_and_offsets,
    slice_text_batches,
)

BITS_PER_WINDOW = 256
MAX_BITS = 1 << 28
# Maximum windows per span. Longer spans are split so row size does not grow with match length.
STRETCH_WINDOWS = 64

_STRETCHES = "array<struct<length: int, start: int, text: string>>"
# Byte normalization table: lowercases A-Z and maps non-alphanumeric ASCII to a space.
_FOLDED = np.array(
    [
        b if b > 0x7F else ord(chr(b).lower() if chr(b).isalnum() else " ")
        for b in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class OverlapConfig:
    """Matching criteria for benchmark contamination.

    Each benchmark item is split into sliding windows of ``window_words`` words; a shorter item is
    a single window. A window matches if a document window of the same length contains at least
    ``percent`` percent of its shingles, counting duplicates. With ``verbatim``, both windows must
    also have the same words in the same order.
    """

    window_words: int = 10
    shingle_words: int = 3
    percent: int = 100
    verbatim: bool = True

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Windows and shingles need a word, and containment 1 to 100 percent"
            )
        if self.verbatim and self.percent < 100:
            raise ValueError("A verbatim leak is contained to 100 percent")

    def n_shingles(self, length: int) -> int:
        """Return the number of shingles in a window of ``length`` words.

        A window shorter than ``shingle_words`` counts as one shingle.
        """
        return max(length - self.shingle_words, 0) + 1

    def needed(self, length: int) -> int:
        """Return the minimum number of shared shingles to match a window of ``length`` words."""
        return -(-self.percent * self.n_shingles(length) // 100)


def _hash_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    data, offsets = to_bytes_and_offsets(texts)
    words = split_words(from_bytes_and_offsets(_FOLDED[data], offsets, pa.string()))
    vocabulary = words.spellings.cast(pa.binary()).to_pylist()
    return (
        words,
        np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices
        ],
    )


@dataclass(frozen=True)
class ShinglePrefilter:
    """A single-hash Bloom filter of ``n_bits`` for shingles of windows of the given ``lengths``."""

    overlap: OverlapConfig
    lengths: Sequence[int]
    n_bits: int

    @classmethod
    def sized_for(cls, windows: DataFrame, overlap: OverlapConfig) -> Self:
        """Create a prefilter sized for a benchmark's distinct windows (``length``, ``text``)."""
        counts = dict(windows.groupBy("length").count().collect())
        target_bits = BITS_PER_WINDOW * (sum(counts.values()) + 1)
        return cls(
            overlap, sorted(counts), min(1 << target_bits.bit_length(), MAX_BITS)
        )

    def scan(self, texts: DataFrame, windows: DataFrame) -> DataFrame:
        """Replace the non-null ``text`` column with ``n_words`` and ``stretches``.

        ``stretches`` holds the candidate spans. Each has the ``text`` of consecutive windows of
        the same ``length``, beginning at word offset ``start``.
        """
        bits = texts.sparkSession.sparkContext.broadcast(self._bits_of(windows))

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                words, hashes = _hash_words(batch["text"])
                with_counts = batch.append_column(
                    "n_words", pa.array(np.diff(words.text_bounds))
                )
                spans = self._stretches(words, hashes, bits.value)
                yield with_counts.drop_columns("text").append_column("stretches", spans)

        passthrough_ddl = texts.drop("text").schema.toNullable().toDDL()
        return texts.mapInArrow(
            scan_batches, f"{passthrough_ddl}, n_words long, stretches {_STRETCHES}"
        )

    def _places(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Return the bit position of the shingle at each word, salting the hash with ``length``."""
        shingle_hashes = hashes + np.uint64(length)
        for shift in range(1, min(self.overlap.shingle_words, length)):
            shingle_hashes = splitmix64(shingle_hashes[:-1]) + hashes[shift:]
        return (splitmix64(shingle_hashes) & np.uint64(self.n_bits - 1)).view(np.int64)

    def _bits_of(self, windows: DataFrame) -> np.ndarray:
        def compute_bit_positions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                for length in pc.unique(batch["length"]).tolist():
                    texts = batch["text"].filter(pc.equal(batch["length"], length))
                    positions = self._places(_hash_words(texts)[1], length)
                    in_window = np.arange(
                        len(positions)
                    ) % length < self.overlap.n_shingles(length)
                    yield pa.record_batch({"place": np.unique(positions[in_window])})

        blocks = (
            windows.mapInArrow(compute_bit_positions, "place long")
            .groupBy(F.expr("place DIV 64 AS cell"))
            .agg(F.expr("bit_or(shiftleft(1L, int(place % 64))) AS bits"))
            .toArrow()
        )
        bits = np.zeros(self.n_bits // 64, np.int64)
        bits[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
        return bits

    def _suspects(
        self, words: TokenizedTexts, hits: np.ndarray, length: int
    ) -> np.ndarray:
        """Merge consecutive windows with enough shingle hits into candidate spans.

        Return one row per span: window ``length``, start word offset and word count.
        """
        cumulative_hits = lengths_to_offsets(hits)
        n_shingles = self.overlap.n_shingles(length)
        n_hits = cumulative_hits[n_shingles:] - cumulative_hits[:-n_shingles]
        starts = np.flatnonzero(n_hits >= self.overlap.needed(length))
        text_ends = words.text_bounds[
            np.searchsorted(words.text_bounds, starts, "right")
        ]
        starts, text_ends = (
            values[starts + length <= text_ends] for values in (starts, text_ends)
        )
        continues_run = (np.diff(starts, prepend=-2) == 1) & (
            np.diff(text_ends, prepend=-1) == 0
        )
        offset_in_run = starts - np.maximum.accumulate(
            np.where(continues_run, 0, starts)
        )
        first_indices = np.flatnonzero(offset_in_run % STRETCH_WINDOWS == 0)
        sizes = np.diff(first_indices, append=len(starts)) + length - 1
        return np.stack(
            [np.full(len(first_indices), length), starts[first_indices], sizes], axis=1
        )

    def _stretches(
        self, words: TokenizedTexts, hashes: np.ndarray, bits: np.ndarray
    ) -> pa.ListArray:
        spans = [np.zeros((0, 3), np.int64)]
        for length in self.lengths:
            positions = self._places(hashes, length)
            spans.append(
                self._suspects(
                    words, bits[positions >> 6] >> (positions & 63) & 1, length
                )
            )
        spans = np.concatenate(spans)
        lengths, starts, sizes = spans[spans[:, 1].argsort()].T
        span_words = words.spellings.take(words.indices[concat_ranges(starts, sizes)])
        texts = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(sizes), span_words), " "
        )
        offsets = np.searchsorted(starts, words.text_bounds)
        starts = starts - np.repeat(words.text_bounds[:-1], np.diff(offsets))
        fields = [lengths.astype(np.int32), starts.astype(np.int32), texts]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["length", "start", "text"])
        )

"""NumPy views of the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_SLICE_BYTES = 2 << 20


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the ``len(texts) + 1`` bounds in them."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if wide else np.int32, texts.offset + len(texts) + 1
    )
    bounds = bounds[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes_and_offsets(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The stretches of ``data`` between consecutive byte ``bounds``, as strings or binaries."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, ..., start + length - 1`` of every pair, end to end."""
    bounds = lengths_to_offsets(lengths)
    numbers = np.repeat((starts - bounds[:-1]).astype(np.int32), lengths)
    numbers += np.arange(bounds[-1], dtype=np.int32)
    return numbers


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut to ``max_bytes`` of ``text``, to bound memory. A longer text comes alone."""
    for batch in batches:
        _, bounds = to_bytes_and_offsets(batch["text"])
        first = 0
        while first < batch.num_rows:
            last = np.searchsorted(bounds, bounds[first] + max_bytes, side="right") - 1
            count = max(int(last) - first, 1)
            yield batch.slice(first, count)
            pa.default_memory_pool().release_unused()
            first += count


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of 64-bit numbers that spreads every bit over all."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


class TokenizedTexts(NamedTuple):
    """The words of some texts, in order, as indices into their distinct spellings."""

    spellings: pa.Array
    indices: np.ndarray
    text_bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts without nulls at ASCII white space."""
    data, bounds = to_bytes_and_offsets(texts)
    solid = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = solid[:-1] & solid[1:]
    joined[bounds] = False
    starts = np.flatnonzero(solid & ~joined[:-1])
    ends = np.flatnonzero(solid & ~joined[1:]) + 1
    words = from_bytes_and_offsets(
        data[solid], lengths_to_offsets(ends - starts), pa.string()
    ).dictionary_encode()
    text_bounds = np.searchsorted(starts, bounds)
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), text_bounds, starts, ends
    )

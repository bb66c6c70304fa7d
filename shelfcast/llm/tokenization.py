"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from shelfcast.llm.batches import (
    lengths_to_offsets,
    from_bytes_and_offsets,
    concat_ranges,
    to_bytes_and_offsets,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
REMEMBERED_BYTES = 16 << 20
WORDS_PER_CALL = 512
# UTF-8 lead bytes of the non-ASCII whitespace characters.
WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer_file(path: str | None = None) -> str:
    """Read a tokenizer file, by default from the directory in ``TOKENIZER_DIR``.

    The content is serialized with the tasks, so executors do not need a copy of the file.
    """
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


class BatchEncoder:
    """Batch encoder that produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges preceding text with a space or newline followed by a visible
    character, or a letter with a following comma or full stop. Texts are split at these boundaries
    and each distinct word is encoded once, which saves most of the work. Other tokenizer types
    encode each text without splitting.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocab = tokenizer.get_vocab()
        self.by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(byte in vocab for byte in pre_tokenizer.alphabet())
            and not any(
                t.lstrip or t.rstrip or {*" \n,."} & {*t.content}
                for t in added_tokens.values()
            )
        )
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self.token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        self.opens_word = np.arange(256) > 0x20
        self.opens_word[WIDE_SPACE_LEADS] = False
        for token_id, token in added_tokens.items():
            self.token_bytes[token_id] = len(token.content.encode())
            self.opens_word[token.content.encode()[0]] = False
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), np.zeros(0, np.uint32)
        self.starts = self.lengths = np.zeros(0, np.int32)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, encoding and caching any new ones."""
        if self.words.nbytes > REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        ids, starts, lengths = self._encode_words(new_words)
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.words = pa.concat_arrays([self.words, new_words])
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as a flat array of token ids and ``len(texts) + 1`` offsets."""
        if not self.by_word:
            return self._encode_whole(texts)
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(_is_space_or_newline(data[:-1]))
        is_boundary[space_positions] = self.opens_word[data[space_positions + 1]]
        before_punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
        is_boundary[before_punct + 1] = (data[before_punct] >= ord("a")) & (
            data[before_punct] <= ord("z")
        )
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_bytes_and_offsets(
            data, word_offsets, pa.string()
        ).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        indices = words.indices.to_numpy()
        starts = self.starts[cache_indices][indices]
        lengths = self.lengths[cache_indices][indices]
        return (
            self.ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, offsets)],
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        encodings = chain.from_iterable(
            encode([text], add_special_tokens=False) for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), lengths_to_offsets(
            [len(x) for x in ids]
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and each word's start and length within it.

        Words that start at a safe boundary are concatenated for encoding, then split by byte offset.
        """
        data, offsets = to_bytes_and_offsets(words)
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        can_concat = (
            _is_space_or_newline(data[offsets[:-1]]) & self.opens_word[second_bytes]
        )
        data, offsets = to_bytes_and_offsets(words.filter(can_concat))
        chunk_offsets = np.append(offsets[:-1:WORDS_PER_CALL], offsets[-1])
        concat_ids, _ = self._encode_whole(
            from_bytes_and_offsets(data, chunk_offsets, pa.string())
        )
        concat_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[concat_ids]), offsets
        )
        single_ids, single_offsets = self._encode_whole(words.filter(~can_concat))

        starts, lengths = np.zeros((2, len(words)), np.int32)
        starts[can_concat], lengths[can_concat] = concat_offsets[:-1], np.diff(
            concat_offsets
        )
        starts[~can_concat], lengths[~can_concat] = single_offsets[:-1] + len(
            concat_ids
        ), np.diff(single_offsets)
        return np.concatenate([concat_ids, single_ids]), starts, lengths

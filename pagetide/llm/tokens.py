"""Batch tokenization that produces exactly the token ids defined by a ``tokenizers`` file."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pagetide.llm.workers import ship_package

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each worker caches token ids by word and clears the cache once it exceeds this size.
MEMORY_BYTES = 64 * 2**20

_WORDS_PER_CALL = 512
_IDS = pa.large_list(pa.uint32())


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that tasks call to get their worker's :class:`Encoder`.

    The tokenizer file is read on the driver and defaults to :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``.
    """
    ship_package(spark)
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))
    return lambda: _get_encoder(definition.value)


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


class Encoder:
    """Encoder that caches token ids per distinct word, which is several times faster than encoding full texts.

    A byte-level tokenizer never merges a visible character with a following space, or a letter with a
    following comma or period, so splitting there does not change the token ids. For any other tokenizer
    type, each text is treated as a single word.
    """

    def __init__(self, definition: str, memory_bytes: int = MEMORY_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_byte_level = _is_plain_byte_level(json.loads(definition))
        self._memory_bytes = memory_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for ``texts`` and each text's offsets in it. Adds no special tokens."""
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = data[text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]

        is_boundary = np.zeros(data.size + 1, bool)
        if self._is_byte_level:
            is_boundary[2:-1] = _find_word_ends(np.frombuffer(data, np.uint8))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data
        ).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget()
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        encoded = [
            self._tokenize(uncached_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(uncached_words), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        strings = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(
            offsets, pa.array(encoding.ids, pa.uint32())
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], _IDS)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            set(" ,.") & set(token["content"]) or token["rstrip"]
            for token in definition["added_tokens"]
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Flag each byte of ``data[2:]`` that follows a guaranteed word boundary. The tokenizer handles other boundaries."""
    second_prev_byte = data[:-2]
    prev_byte = data[1:-1]
    byte = data[2:]
    after_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (
        second_prev_byte >= 0xC3
    ) & (second_prev_byte <= 0xDF)
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    return after_visible & (byte == ord(" ")) | after_letter & (
        (byte == ord(",")) | (byte == ord("."))
    )

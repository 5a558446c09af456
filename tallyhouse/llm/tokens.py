"""Encode text as token ids using a ``tokenizers`` vocabulary file.

Most words in a corpus are repeats, so texts are split at boundaries that no token can span and each worker caches the
token ids of every distinct word. The output is identical to tokenizing the full text with the library.
"""

import os
import string
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    get_bytes_and_offsets,
)
from tallyhouse.llm.words import replace_invalid_utf8

BATCH_BYTES = 4 << 20
CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 4_096

# Lookup table for 1- and 2-byte UTF-8 characters: true for letters in every Unicode version, even when lowercased.
_IS_LETTER = np.array(
    [
        unicodedata.ucd_3_2_0.category(char)[0] == "L" and char.lower().isalpha()
        for char in map(chr, range(0x800))
    ]
)
_SEPARATORS = bytes(byte < 0x80 and not chr(byte).isalnum() for byte in range(256))
_PROBE_TEXT = "".join(
    f"It{sep}s 12{sep} the{sep}\n\ncafé{sep}{sep}  of"
    for sep in string.punctuation + " \t\r\n"
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets where an ASCII separator follows a letter, or a space or newline follows visible ASCII."""
    positions = (
        np.flatnonzero(np.frombuffer(data[2:].tobytes().translate(_SEPARATORS), bool))
        + 2
    )
    lead = data[positions - 2].astype(np.int16)
    last = data[positions - 1]
    separator = data[positions]
    prev_code_point = np.where(
        last < 0x80,
        last,
        np.where(lead >> 5 == 0b110, (lead & 0x1F) << 6 | last & 0x3F, 0),
    )
    is_before_space = (
        (last > 0x20) & (last < 0x7F) & ((separator == 0x20) | (separator == 0x0A))
    )
    return positions[_IS_LETTER[prev_code_point] | is_before_space]


class Encoder:
    """Encodes non-null texts. Special token strings are treated as plain text, so documents cannot inject them.

    Falls back to encoding whole texts if a probe shows that the vocabulary's tokens span word boundaries.
    """

    def __init__(self, vocabulary_json: str):
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget_words()
        self._by_word = True
        ids_by_word, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._by_word = (
            ids_by_word.tolist()
            == self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = get_bytes_and_offsets(replace_invalid_utf8(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = flatten_list_array(
            self._ids_of(to_binary_array(data, boundaries))
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but append ``end_id`` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > CACHE_BYTES:
            self._forget_words()
        cached_count = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        batch_starts = range(cached_count, len(self._words), WORDS_PER_CALL)
        new_ids = [
            self._ask_library(self._words[start : start + WORDS_PER_CALL])
            for start in batch_starts
        ]
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return self._word_ids.take(dict_encoded.indices[cached_count:])

    def _ask_library(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(list(map(len, ids))),
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(job: str, vocabulary_json: str) -> Encoder:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(vocabulary_json)


def make_encoder_factory(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get their worker's cached encoder for this job.

    The vocabulary is broadcast, so executors do not need access to the file.
    """
    vocabulary_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    job_id = uuid4().hex
    return lambda: _get_worker_encoder(job_id, vocabulary_broadcast.value)

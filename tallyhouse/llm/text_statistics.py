"""Text statistics used by the quality rules. Words are split on ASCII whitespace and lines on line feeds."""

import operator
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_SPACES = string.whitespace.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BYTE_KINDS = np.array(
    [
        [byte not in _SPACES + _CONTINUATION_BYTES for byte in range(256)],
        [byte in SYMBOLS for byte in range(256)],
        [chr(byte) in string.punctuation for byte in range(256)],
        [chr(byte) in string.ascii_uppercase for byte in range(256)],
        [chr(byte) in string.digits for byte in range(256)],
    ],
    np.int64,
)


class TextStatistics(NamedTuple):
    """Counts for a single text, or arrays of counts for a batch.

    ``word_chars`` counts code points in words, ``n_dup_lines`` non-blank lines that duplicate an earlier line,
    ``n_repeat_words`` words covered by a repeated n-gram of ``REPEAT_WINDOW`` words, and ``n_stutters`` words
    identical to the previous word.
    """

    n_words: np.ndarray
    n_lines: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    n_stutters: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_punctuation: np.ndarray
    n_capitals: np.ndarray
    n_digits: np.ndarray


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW, bool)))


def _compute_text_statistics(text: bytes) -> TextStatistics:
    words = text.split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    char_counts = _BYTE_KINDS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    repeat_counts = (
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        sum(map(operator.eq, words, words[1:])),
    )
    return TextStatistics(len(words), len(lines), *repeat_counts, *char_counts)


def measure(texts: pa.Array) -> TextStatistics:
    """Compute statistics for a non-empty array of non-null texts."""
    return TextStatistics(
        *np.array(
            list(map(_compute_text_statistics, texts.cast(pa.binary()).to_pylist())),
            np.int64,
        ).T
    )

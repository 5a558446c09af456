"""Vectorized word tokenization that ignores case, punctuation and whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import get_bytes_and_offsets
from tallyhouse.llm.hashing import PrefixHashes, mix_hashes

_WORD_BYTES = bytes(chr(byte).isalnum() or byte >= 0x80 for byte in range(256))

# UTF-8 byte prefixes of Latin-1 symbols (U+0080 to U+00BF), general punctuation and spaces (U+2000 to U+207F) and CJK
# punctuation (U+3000 to U+303F).
_LATIN_SIGNS = 0xC2
_PUNCTUATION = (0xE280, 0xE281, 0xE380)


def _compute_word_byte_mask(data: np.ndarray) -> np.ndarray:
    is_word_byte = np.frombuffer(bytearray(data).translate(_WORD_BYTES), bool)
    is_word_byte[np.flatnonzero(data == _LATIN_SIGNS)[:, None] + np.arange(2)] = False
    lead_indices = np.flatnonzero(data >= 0xE0)
    punct_starts = lead_indices[
        np.isin(
            data[lead_indices].astype(np.int32) << 8 | data[lead_indices + 1],
            _PUNCTUATION,
        )
    ]
    is_word_byte[punct_starts[:, None] + np.arange(3)] = False
    return is_word_byte


def replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark allows in its strings, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
    return texts


class Words:
    """Lowercase alphanumeric tokens of non-null ``texts``. ``bounds`` holds each text's offsets into the words."""

    def __init__(self, texts: pa.Array):
        lowercased = pc.utf8_lower(replace_invalid_utf8(texts)).cast(pa.string())
        data, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(lowercased, "", " ")
        )
        word_boundaries = np.flatnonzero(
            np.diff(_compute_word_byte_mask(data), prepend=False)
        )
        self._starts = word_boundaries[::2]
        self._ends = word_boundaries[1::2]
        self._prefixes = PrefixHashes(data)
        self.bounds = np.searchsorted(self._starts, text_offsets)

    def hashes(self) -> np.ndarray:
        return mix_hashes(self._prefixes.of(self._starts, self._ends))

    def stems(self, stem_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``stem_length`` bytes and hashes of their prefixes of that length."""
        word_indices = np.flatnonzero(self._ends - self._starts > stem_length)
        starts = self._starts[word_indices]
        return word_indices, self._prefixes.of(starts, starts + stem_length)

"""Vectorized tokenization of text batches, without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careloom.llm.arrays import lengths_to_offsets


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.match(pattern, bytes([byte]))) for byte in range(256)])


# Masks of the bytes allowed in a word. Both include every byte of a non-ASCII character.
NOT_SPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_mask(rb"[0-9a-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order."""

    vocabulary: pa.Array
    """The distinct words, as bytes."""
    codes: np.ndarray
    """Each word's index in the vocabulary."""
    offsets: np.ndarray
    """The words of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``."""

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


class TokenizedTexts:
    """ASCII-lowercased texts, split into runs of bytes in ``byte_mask``. Null texts have no words."""

    def __init__(self, texts: pa.Array, byte_mask: np.ndarray) -> None:
        lowercased = pc.ascii_lower(texts.cast(pa.large_string()).fill_null(""))
        _, offsets_buffer, data_buffer = lowercased.buffers()
        self._bounds = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
        self._bytes = np.frombuffer(data_buffer, np.uint8, self._bounds[-1])
        self._inside = byte_mask[self._bytes]
        is_boundary = np.diff(self._inside, prepend=False, append=False)
        is_boundary[self._bounds] = True
        self._starts = np.flatnonzero(is_boundary[:-1] & self._inside)
        self._ends = np.flatnonzero(is_boundary[1:] & self._inside) + 1

    def words(self) -> Words:
        """Return the dictionary-encoded words."""
        offsets_and_data = (
            lengths_to_offsets(self._ends - self._starts),
            self._bytes[self._inside],
        )
        buffers = [None, *map(pa.py_buffer, offsets_and_data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self._starts), buffers)
        encoded = words.dictionary_encode()
        offsets = np.searchsorted(self._starts, self._bounds)
        return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def spans(
        self, rows: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> pa.StructArray:
        """Convert inclusive word ranges to ``start`` and ``end`` code point offsets in their texts."""
        continuation_offsets = np.flatnonzero(self._bytes & 0xC0 == 0x80)

        def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = to_code_points(self._bounds[rows])
        bounds = (
            to_code_points(pos) - text_starts
            for pos in (self._starts[first_idx], self._ends[last_idx])
        )
        return pa.StructArray.from_arrays(
            [b.astype(np.int32) for b in bounds], ["start", "end"]
        )

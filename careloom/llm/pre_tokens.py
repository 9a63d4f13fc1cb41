"""Regex pre-tokenization for byte-pair encoding (BPE).

The ``regex`` package may support a newer Unicode version than ``tiktoken``, in which case it treats
some characters as letters or digits that ``tiktoken`` considers unassigned. These characters are
masked during splitting so that the token IDs match those from ``tiktoken``.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# A Unicode noncharacter, guaranteed never to be assigned.
UNASSIGNED = chr(0xFFFF)


class PreTokenizer:
    """Splits texts into pre-tokens using a regex pattern."""

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        self._any_recent = f"[{UNASSIGNED}{recent_characters()}]"
        self._masks = dict.fromkeys(map(ord, recent_characters()), UNASSIGNED)

    def split(self, texts: pa.BinaryArray) -> list[pa.BinaryArray]:
        """Return the pre-tokens of each text. Invalid UTF-8 bytes are decoded as U+FFFD."""
        masking_flags = pc.match_substring_regex(
            texts.cast(pa.string(), safe=False), self._any_recent
        )
        decoded_texts = (text.as_py().decode(errors="replace") for text in texts)
        return [
            pa.array(
                self._masked(text) if needs_masking else self._pattern.findall(text),
                pa.binary(),
            )
            for text, needs_masking in zip(decoded_texts, masking_flags.to_pylist())
        ]

    def _masked(self, text: str) -> list[str]:
        matches = self._pattern.finditer(text.translate(self._masks))
        return [text[match.start() : match.end()] for match in matches]


@cache
def recent_characters() -> str:
    """Return the letters, marks and digits known to ``regex`` but unassigned in ``tiktoken``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    known_chars = regex.findall(
        r"[\p{L}\p{M}\p{N}]+", code_points.tobytes().decode("utf-32le", "ignore")
    )
    # tiktoken drops text that its pattern doesn't match, so only unassigned characters round-trip.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_filter = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return unassigned_filter.decode(
        unassigned_filter.encode_ordinary("".join(known_chars))
    )

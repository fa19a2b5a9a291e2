"""Tokenize texts into lower-cased, hashed words."""

from __future__ import annotations

import numpy as np

from skytally.llm.arrays import lengths_to_offsets, span_hashes

_SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lower-cases A to Z and maps every separator to a space."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Split on ASCII whitespace only.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\x0b\x0c\r")
# Split on every non-alphanumeric ASCII character.
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class TokenizedTexts:
    """The flattened tokens of a batch of texts. Text ``i`` spans token indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: list[bytes], translation_table: bytes):
        self._data = b" ".join([b"", *texts, b""]).translate(translation_table)
        in_token = np.frombuffer(self._data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.hashes = span_hashes(self._data, self._starts, self._ends - self._starts)

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.searchsorted(self.bounds, token_indices, side="right") - 1

    def spelled(self, start: int, end: int) -> list[bytes]:
        """Return the tokens from ``start`` to ``end`` (exclusive) as bytes."""
        return (
            self._data[self._starts[start] : self._ends[end - 1]].split()
            if start < end
            else []
        )

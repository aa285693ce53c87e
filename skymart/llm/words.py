"""Vectorised word tokenisation and hashing for text batches, without a Python object per word.

A word is a run of letters, digits and combining marks, in lower case. Characters beyond the Basic
Multilingual Plane count as letters.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skymart.llm.arrays import GOLDEN_GAMMA, mix64, owners, ranges, utf8_bytes

_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code))[0] in "LNM" for code in range(0x10000)]
)
_IS_WORD_BYTE = _IS_WORD_CHAR[:0x80].tobytes() + b"\x01" * 0x80
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as flat arrays in text order."""

    data: np.ndarray  # The lower-cased texts in UTF-8, each followed by a newline.
    text_starts: np.ndarray  # Byte offset of each text in `data`.
    starts: np.ndarray  # Byte offset of each word in `data`.
    ends: np.ndarray
    offsets: np.ndarray  # The words of text i are at offsets[i]:offsets[i + 1].
    heads: np.ndarray  # Each word's first eight bytes, as a little-endian integer.
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def run_hashes(
        self, run_starts: np.ndarray, lengths: np.ndarray, base: int = int(GOLDEN_GAMMA)
    ):
        """Compute a polynomial hash of each run of words. Each odd `base` gives a different hash."""
        size = len(self.hashes) + 1
        powers = np.cumprod(np.full(size, base, np.uint64))
        inverses = np.cumprod(np.full(size, pow(base, -1, 1 << 64), np.uint64))
        prefix_sums = np.zeros(size, np.uint64)
        np.cumsum(self.hashes * powers[:-1], out=prefix_sums[1:])
        return mix64(
            (prefix_sums[run_starts + lengths] - prefix_sums[run_starts])
            * inverses[run_starts]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each `width`-word shingle's text index and hash. A shorter text is one shingle."""
        widths = np.minimum(self.counts, width)
        counts = self.counts - widths + (widths > 0)
        text_indices = owners(counts)
        return text_indices, self.run_hashes(
            ranges(self.offsets[:-1], counts), widths[text_indices]
        )

    def code_points(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within the given texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_starts - np.searchsorted(
            continuations, self.text_starts
        )
        return (
            byte_offsets
            - np.searchsorted(continuations, byte_offsets)
            - text_starts[text_indices]
        )


def find_words(texts: pa.Array) -> Words:
    """Tokenise `texts` into words. Null texts are treated as empty."""
    lowered = pc.utf8_lower(texts.fill_null("").cast(pa.string()))
    content, text_starts = utf8_bytes(pc.binary_join_element_wise(lowered, "", "\n"))
    data = np.concatenate([content, np.zeros(8, np.uint8)])
    boundaries = np.flatnonzero(np.diff(word_mask(data), prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    prefixes, hashes = _hash_words(data, starts, ends)
    offsets = np.searchsorted(starts, text_starts)
    return Words(data, text_starts, starts, ends, offsets, prefixes, hashes)


def word_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that are part of a word."""
    mask = np.frombuffer(bytearray(data).translate(_IS_WORD_BYTE), bool)
    leads = np.flatnonzero(data >= 0xC2)
    leads = leads[data[leads] < 0xF0]
    first, second, third = (
        data.take(leads + n, mode="clip").astype(np.int32) for n in range(3)
    )
    is_three_byte = first >= 0xE0
    code_points = (first & 0x1F) << 6 | second & 0x3F
    code_points = np.where(is_three_byte, code_points << 6 | third & 0x3F, code_points)
    is_separator = ~_IS_WORD_CHAR[code_points]
    for offsets in (
        leads[is_separator],
        leads[is_separator] + 1,
        leads[is_separator & is_three_byte] + 2,
    ):
        mask.put(offsets, False, mode="clip")
    return mask


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Return each word's eight-byte prefix and its hash, computed in eight-byte blocks."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    prefixes = uint64_view[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes)
    long_words = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, num_extra_blocks)
    block_idx = ranges(1, num_extra_blocks)
    bytes_left = lengths[word_idx] - 8 * block_idx
    blocks = (
        uint64_view[starts[word_idx] + 8 * block_idx]
        & PREFIX_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    np.add.at(
        hashes, word_idx, mix64(blocks + block_idx.view(np.uint64) * GOLDEN_GAMMA)
    )
    return prefixes, hashes

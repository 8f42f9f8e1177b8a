"""Tokenization of text batches into 64-bit word hashes, and rolling n-gram hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from netcensus.llm.batches import sizes_to_offsets

# The odd number nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"


@dataclass(frozen=True)
class WordHashes:
    """Word hashes for a batch of texts, where text `i` spans `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> WordHashes:
        """Split on ASCII whitespace and hash each word without normalization."""
        vocabulary, word_ids, offsets = _tokenize(texts)
        vocabulary_bytes = vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )
        return cls(hashes[word_ids], offsets)

    @classmethod
    def folded(cls, texts: pa.Array) -> WordHashes:
        """Hash lowercased alphanumeric tokens, splitting scripts without spaces into characters."""
        vocabulary, word_ids, offsets = _tokenize(texts)
        split_pattern = f"{_WORD_SEPARATOR_PATTERN}|{_UNSPACED_SCRIPT_PATTERN}"
        tokens = cls.split(
            pc.replace_substring_regex(
                pc.utf8_lower(vocabulary), split_pattern, r" \1 "
            )
        )
        sizes = tokens.sizes[word_ids]
        return cls(
            tokens.hashes[ranges(tokens.bounds[word_ids], sizes)],
            sizes_to_offsets(sizes)[offsets],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in `hashes` to the index of the text that contains it."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start positions in `hashes` of all word windows that fit within one text."""
        return ranges(self.bounds[:-1], np.maximum(self.sizes - window_size + 1, 0))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` values, in O(log window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = hashes[:-step] * HASH_MULTIPLIER + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        current_size += step
    return hashes


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the vocabulary index of each word, and the offsets of the texts."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    # Leading or trailing whitespace produces an empty string.
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    encoded = words.dictionary_encode()
    word_ids = np.delete(encoded.indices.to_numpy(), empty_indices)
    return (
        encoded.dictionary,
        word_ids,
        offsets - np.searchsorted(empty_indices, offsets),
    )

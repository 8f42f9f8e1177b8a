"""Word shingling, MinHash signatures and LSH banding for finding similar texts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from netcensus.llm.words import WordHashes, rolling_hashes

# Each MinHash value is XOR-folded to 16 bits. Collisions can only add candidates, never drop them.
MINHASH_DTYPE = np.dtype("<u2")

_SHINGLES_PER_BATCH = 512
_HALF_WORD_BITS = np.uint64(32)


def compute_num_bands(similarity: float, band_rows: int, miss_rate: float) -> int:
    """Return the fewest bands with a false negative rate of at most `miss_rate` at `similarity`."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**band_rows)))


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of `shingle_words` words, with A-Z lowercased.
    A shorter text has a single shingle of all its words, and a text without words has none.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity of near duplicates, as a percentage.
        band_rows: Number of MinHash values per band.
        miss_rate: False negative rate for a pair exactly at the threshold, applied separately to
            banding and to signature comparison. Both rates drop sharply for more similar pairs.
        seed: Random seed for the hash functions.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be positive")
        if not (0 < self.percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError("percent must lie in (0, 100] and miss_rate in (0, 1)")

    @property
    def bands(self) -> int:
        return compute_num_bands(self.percent / 100, self.band_rows, self.miss_rate)

    @property
    def size(self) -> int:
        """Number of MinHash values in a signature."""
        return self.bands * self.band_rows

    def least_agreement(self) -> int:
        """Return the minimum number of matching MinHash values required of a candidate pair.

        True near duplicates fall below this threshold with probability at most `miss_rate`.
        """
        binomial_pmf = np.ones(1)
        for _ in range(self.size):
            binomial_pmf = np.convolve(
                binomial_pmf, [1 - self.percent / 100, self.percent / 100]
            )
        return int(
            np.searchsorted(np.cumsum(binomial_pmf), self.miss_rate, side="right")
        )

    def sketch(self, texts: pa.Array) -> tuple[list[int], list[bytes]]:
        """Return each text's distinct shingle count and signature, using multiply-add hashing.

        An odd multiplier makes each hash a permutation of the 32-bit shingle keys. At that width
        the CPU can hash several keys at once with SIMD instructions.
        """
        rng = np.random.default_rng(self.seed)
        multipliers, addends = rng.integers(0, 2**32, (2, self.size), np.uint32)
        multipliers |= np.uint32(1)
        words = WordHashes.split(pc.ascii_lower(texts))
        shingle_counts, signatures = [], []
        for text_index, num_words in enumerate(words.sizes.tolist()):
            shingles = np.sort(
                rolling_hashes(words.of(text_index), min(num_words, self.shingle_words))
            )
            shingle_counts.append(
                len(shingles) - np.count_nonzero(shingles[1:] == shingles[:-1])
            )
            keys = (shingles >> _HALF_WORD_BITS).astype(np.uint32)
            minhashes = np.full(self.size, 2**32 - 1, np.uint32)
            for start in range(0, len(keys), _SHINGLES_PER_BATCH):
                hashes = keys[start : start + _SHINGLES_PER_BATCH, None] * multipliers
                hashes += addends
                np.minimum(minhashes, hashes.min(axis=0), out=minhashes)
            signatures.append(
                (minhashes ^ minhashes >> 16).astype(MINHASH_DTYPE).tobytes()
            )
        return shingle_counts, signatures

    def shingles(self, text: str) -> set[bytes]:
        """Return the exact, unhashed shingle set of a text."""
        words = text.encode().lower().split()
        shifted = [
            words[offset:] for offset in range(min(len(words), self.shingle_words))
        ]
        return set(map(b" ".join, zip(*shifted)))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        num_shared = len(left & right)
        return num_shared > 0 and 100 * num_shared >= self.percent * (
            len(left) + len(right) - num_shared
        )

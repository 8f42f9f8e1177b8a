"""An index for finding passages within a small edit distance of any window of a text.

The CGK embedding (Chakraborty, Goldenberg and Koucký) is a random walk that emits the current
word at each step, then advances or stays based on a random bit derived from the step and the word.
Walks over similar sequences resynchronize after each edit, which maps edit distance to Hamming
distance. Sampling a few steps of a walk gives a locality-sensitive hash (LSH) key, and enough walks
are used that similar sequences are likely to share at least one key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from netcensus.llm.words import WordHashes, ranges, rolling_hashes

# Passages are bucketed by length in powers of this ratio. Each bucket uses one window size.
_LENGTH_RATIO = 1.25

_TRIAL_PASSAGES = 400
_WALKS_PER_TRIAL = 16
_MAX_WALKS = 4096
_WALKERS_PER_BATCH = 2**15
_SLOTS_PER_GRAM = 32


@dataclass(frozen=True)
class EditSearchConfig:
    """Match threshold and target recall for detecting leaked items.

    Attributes:
        edit_percent: Maximum number of insertions, deletions and substitutions per 100 words.
        recall: Fraction of passages with that many random edits that the walks must retrieve.
            Closer matches have higher recall, and exact copies are always retrieved.
        sampled_steps: Number of walk steps sampled to form a hash key.
        min_words: Minimum item length. Shorter items match by chance and do not indicate a leak.
        max_words: Maximum passage length. Longer items are split into equal-sized passages, each
            of which is searched for separately.
        seed: Random seed used to generate the walks.
    """

    edit_percent: int = 15
    recall: float = 0.99
    sampled_steps: int = 3
    min_words: int = 5
    max_words: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.edit_percent < 50 and 0 < self.recall < 1):
            raise ValueError("edit_percent must lie in [0, 50) and recall in (0, 1)")
        if not (self.sampled_steps > 0 and 0 < 2 * self.min_words <= self.max_words):
            raise ValueError(
                "sampled_steps must be positive, and max_words >= 2 * min_words > 0"
            )

    def edits(self, num_words: int) -> int:
        return num_words * self.edit_percent // 100


class EditDistanceIndex:
    """An LSH index of item passages, grouped by length and keyed by their CGK walks."""

    def __init__(self, items: WordHashes, config: EditSearchConfig) -> None:
        self._search = config
        self._passages = [
            (item_idx, passage)
            for item_idx, length in enumerate(items.sizes.tolist())
            if length >= config.min_words
            for passage in np.array_split(
                items.of(item_idx), math.ceil(length / config.max_words)
            )
        ]
        buckets: dict[int, dict[int, np.ndarray]] = {}
        for passage_idx, (_, passage) in enumerate(self._passages):
            buckets.setdefault(int(math.log(len(passage), _LENGTH_RATIO)), {})[
                passage_idx
            ] = passage
        self._groups = [_LengthGroup(passages, config) for passages in buckets.values()]

    def matches(self, texts: WordHashes) -> list[tuple[int, int, int, int]]:
        """Return the best match per text and item as (text index, item index, distance, start)."""
        ngrams = {
            n: rolling_hashes(texts.hashes, n)
            for n in {group.gram for group in self._groups}
        }
        all_matches = sorted(
            (text_idx, self._passages[passage_idx][0], *match)
            for group in self._groups
            for text_idx, passage_idx, first, last in group.candidates(
                texts, ngrams[group.gram]
            )
            if (match := self._verified(texts.of(text_idx), passage_idx, first, last))
        )
        return [
            next(pair_matches)
            for _, pair_matches in groupby(all_matches, key=lambda match: match[:2])
        ]

    def _verified(
        self, text: np.ndarray, passage_idx: int, first: int, last: int
    ) -> tuple | None:
        pattern = self._passages[passage_idx][1]
        start = max(first - len(pattern), 0)
        region = text[start : last + 2 * len(pattern)]
        distance, offset = find_closest_substring(pattern.tolist(), region.tolist())
        return (
            (distance, start + offset)
            if distance <= self._search.edits(len(pattern))
            else None
        )


def find_closest_substring(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and start of the substring of `text` closest to `pattern`.

    Ties go to the earliest start. Uses Myers's bit-vector algorithm, run in reverse so that it
    finds start positions rather than end positions.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(reversed(pattern)):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    mask = (1 << len(pattern)) - 1
    top_bit = len(pattern) - 1
    # vp/vn and hp/hn mark vertical and horizontal deltas of +1/-1; d0 marks zero diagonal deltas.
    vp, vn, distance = mask, 0, len(pattern)
    best = distance, len(text)
    for start in reversed(range(len(text))):
        eq = match_masks.get(text[start], 0) | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> top_bit & 1) - (hn >> top_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & mask
        vn = hp << 1 & d0 & mask
        if distance <= best[0]:
            best = distance, start
    return best


@dataclass(frozen=True)
class RandomWalks:
    """CGK random walks over `width` words. Both arrays have shape (steps, walks).

    Attributes:
        coins: Random multipliers. The walk advances if the top bit of the product of the word
            hash and the multiplier is set.
        samples: Weight of each step's word in the walk's hash key, or 0 if the step is not sampled.
    """

    width: int
    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(
        cls, width: int, num_walks: int, sampled_steps: int, rng: np.random.Generator
    ) -> RandomWalks:
        # A walk advances every other step on average, so further steps would only emit padding.
        coins, weights = rng.integers(
            0, 2**64, (2, 2 * width, num_walks), np.uint64
        ) | np.uint64(1)
        return cls(
            width,
            coins,
            weights * (rng.random(coins.shape).argsort(axis=0) < sampled_steps),
        )

    @classmethod
    def for_recall(
        cls, width: int, num_edits: int, config: EditSearchConfig
    ) -> RandomWalks:
        """Generate enough walks to reach the target recall on randomly edited trial passages."""
        rng = np.random.default_rng([config.seed, width])
        originals = rng.integers(
            1, 2**63, (_TRIAL_PASSAGES, width + num_edits)
        ).tolist()
        edited = [
            _apply_random_edits(words, width, num_edits, rng) for words in originals
        ]
        windows = np.array([words[:width] for words in originals + edited], np.uint64)
        walk_batches = []
        retrieved = np.zeros(_TRIAL_PASSAGES, bool)
        # Aim one standard error above the target, since recall is estimated from a sample.
        margin = math.sqrt(config.recall * (1 - config.recall) / _TRIAL_PASSAGES)
        while retrieved.mean() < min(config.recall + margin, 1):
            if len(walk_batches) * _WALKS_PER_TRIAL >= _MAX_WALKS:
                raise ValueError(
                    "recall is out of reach; lower sampled_steps or edit_percent"
                )
            walk_batches.append(
                cls.draw(width, _WALKS_PER_TRIAL, config.sampled_steps, rng)
            )
            retrieved |= np.equal(*np.split(walk_batches[-1].keys(windows), 2)).any(
                axis=1
            )
        coins, samples = zip(*[(walks.coins, walks.samples) for walks in walk_batches])
        return cls(width, np.hstack(coins), np.hstack(samples))

    @property
    def count(self) -> int:
        return self.coins.shape[1]

    @property
    def windows_at_once(self) -> int:
        return max(1, _WALKERS_PER_BATCH // self.count)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute the hash key of each walk for each row of `windows`."""
        num_steps = len(self.coins)
        padded = np.pad(
            windows, ((0, 0), (0, num_steps - self.width)), mode="edge"
        ).ravel()
        positions = np.repeat(
            np.arange(len(windows))[:, None] * num_steps, self.count, axis=1
        )
        keys = np.zeros(positions.shape, np.uint64)
        for multipliers, weights in zip(self.coins, self.samples):
            words = padded.take(positions)
            sampled = np.flatnonzero(weights)
            keys[:, sampled] += words[:, sampled] * weights[sampled]
            words *= multipliers
            words >>= np.uint64(63)
            positions += words.view(np.int64)
        return keys


def _apply_random_edits(
    words: list[int], width: int, num_edits: int, rng: np.random.Generator
) -> list[int]:
    words = list(words)
    for position, edit_type, new_word in rng.integers(
        0, [width, 3, 2**63 - 1], (num_edits, 3)
    ).tolist():
        words[position : position + 1] = ([], [new_word], [new_word, words[position]])[
            edit_type
        ]
    return words


class _LengthGroup:
    """Passages of similar length, with an n-gram prefilter that skips the walks for most windows.

    One edit changes at most `gram` of a passage's n-grams (n = `gram`), which gives a lower bound
    on the n-grams that a match must share with it. Windows below that bound cannot match, so the
    prefilter has no false negatives.
    """

    def __init__(
        self, passages: dict[int, np.ndarray], config: EditSearchConfig
    ) -> None:
        lengths = {len(passage) for passage in passages.values()}
        width = min(lengths)
        max_edits = config.edits(max(lengths))
        self._reach = max(lengths) + max_edits
        min_shared = {
            n: min(m - n + 1 - n * config.edits(m) for m in lengths) for n in (1, 2, 3)
        }
        self.gram = max(n for n in min_shared if min_shared[n] > 0)
        self._needed = min_shared[self.gram]
        ngrams = np.concatenate(
            [rolling_hashes(passage, self.gram) for passage in passages.values()]
        )
        self._known = np.zeros(1 << (len(ngrams) * _SLOTS_PER_GRAM).bit_length(), bool)
        self._known[self._slots(ngrams)] = True

        self._walks = walks = RandomWalks.for_recall(width, max_edits, config)
        windows = np.array([passage[:width] for passage in passages.values()])
        batches = np.array_split(
            windows, math.ceil(len(windows) / walks.windows_at_once)
        )
        keys = np.concatenate([walks.keys(batch).ravel() for batch in batches])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = np.array(list(passages), np.int32)[order // walks.count]

    def candidates(
        self, texts: WordHashes, ngrams: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidates as (text index, passage index, first window start, last window start).

        Each candidate is a run of nearby windows that share a hash key with the passage.
        """
        starts = self._promising(ngrams)
        batch_size = self._walks.windows_at_once
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            last_word_indices = texts.bounds[texts.text_at(batch_starts) + 1, None] - 1
            word_indices = batch_starts[:, None] + np.arange(self._walks.width)
            windows = texts.hashes[np.minimum(word_indices, last_word_indices)]
            passage_indices, rows = self._colliding(self._walks.keys(windows))
            positions = batch_starts[rows]
            text_indices = texts.text_at(positions)
            run_breaks = (
                np.diff(passage_indices)
                | np.diff(text_indices)
                | (np.diff(positions) > self._reach)
            )
            for run in np.split(np.arange(len(rows)), np.flatnonzero(run_breaks) + 1):
                if len(run):
                    first, last = (
                        positions[run[[0, -1]]] - texts.bounds[text_indices[run[0]]]
                    ).tolist()
                    yield int(text_indices[run[0]]), int(
                        passage_indices[run[0]]
                    ), first, last

    def _slots(self, ngrams: np.ndarray) -> np.ndarray:
        return ngrams.view(np.int64) & (len(self._known) - 1)

    def _promising(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the window starts with enough indexed n-grams within the maximum match length."""
        hits = np.flatnonzero(self._known.take(self._slots(ngrams)))
        last_hits = hits[self._needed - 1 :]
        range_ends = hits[: len(last_hits)] + 1
        range_starts = np.maximum(
            last_hits + self.gram - self._reach, np.append(0, range_ends)[:-1]
        )
        return ranges(range_starts, np.maximum(range_ends - range_starts, 0))

    def _colliding(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (passage, row of `keys`) pairs that share a key, in sorted order."""
        lower_bounds = np.searchsorted(self._keys, keys.ravel())
        hits = np.flatnonzero(
            self._keys.take(lower_bounds, mode="clip") == keys.ravel()
        )
        counts = (
            np.searchsorted(self._keys, keys.ravel()[hits], side="right")
            - lower_bounds[hits]
        )
        passage_indices = self._owners[ranges(lower_bounds[hits], counts)].astype(
            np.int64
        )
        rows = np.repeat(hits // keys.shape[1], counts)
        return np.divmod(np.unique(passage_indices * len(keys) + rows), len(keys))

"""Word-level suffix automaton for computing the matching statistics of a text against a reference."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

# Sentinel between passages. Words are never empty, so no match can cross a passage boundary.
_PASSAGE_SEPARATOR = b""


class SuffixAutomaton:
    """Recognises every contiguous word sequence in the given passages, using linear space.

    See Blumer et al., "The smallest automaton recognizing the subwords of a text".
    """

    def __init__(self, passages: Iterable[Sequence[bytes]]) -> None:
        self._moves: list[dict[bytes, int]] = [{}]
        self._suffix = [-1]
        self._longest = [0]
        state, interned_words = 0, {}
        for passage in passages:
            for word in (*passage, _PASSAGE_SEPARATOR):
                state = self._extend(state, interned_words.setdefault(word, word))

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """Yield, for each word, the length of the longest passage match ending at that word."""
        transitions = self._moves
        suffix_links = self._suffix
        max_lengths = self._longest
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            yield length

    def maximal_matches(
        self, words: Sequence[bytes], min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the start and end of each maximal match of at least `min_length` words."""
        prev_length = 0
        for end, length in enumerate((*self.matching_statistics(words), 0)):
            if length <= prev_length and prev_length >= min_length:
                yield end - prev_length, end
            prev_length = length

    def _extend(self, last_state: int, word: bytes) -> int:
        transitions = self._moves
        suffix_links = self._suffix
        max_lengths = self._longest
        new_state = self._add({}, 0, max_lengths[last_state] + 1)
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state < 0:
            return new_state
        target = transitions[state][word]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[new_state] = target
            return new_state
        clone = self._add(
            transitions[target].copy(), suffix_links[target], max_lengths[state] + 1
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        suffix_links[new_state] = suffix_links[target] = clone
        return new_state

    def _add(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._suffix.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

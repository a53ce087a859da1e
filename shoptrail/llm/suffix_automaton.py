"""A generalised suffix automaton over the words of benchmark items."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

ROOT_STATE = 0


@dataclass
class SuffixAutomaton:
    """Recognises every substring (contiguous run of words) of a set of word sequences.

    Each state represents the substrings that share a set of end positions. ``moves`` holds its
    transitions, ``longest`` the length of its longest substring, and ``links`` its suffix link.
    ``windows`` maps a state and a window (n-gram) width to the indices of the sequences containing
    that window. ``nearest`` is the first state with a window along the suffix links, starting from
    the state itself.
    """

    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])
    windows: dict[int, dict[int, list[int]]] = field(default_factory=dict)
    nearest: list[int] = field(default_factory=list)

    @classmethod
    def of(
        cls, sequences: Sequence[Sequence[int]], widths: Sequence[int]
    ) -> SuffixAutomaton:
        """Build an automaton from ``sequences``, indexing each one's windows at its given width."""
        automaton = cls()
        for sequence in sequences:
            state = ROOT_STATE
            for word in sequence:
                state = automaton._extend(state, word)
        for sequence_id, (sequence, width) in enumerate(zip(sequences, widths)):
            automaton._mark_windows(sequence_id, sequence, width)
        automaton.nearest = [ROOT_STATE] * len(automaton.moves)
        for state in sorted(
            range(1, len(automaton.moves)), key=automaton.longest.__getitem__
        ):
            inherited = automaton.nearest[automaton.links[state]]
            automaton.nearest[state] = (
                state if state in automaton.windows else inherited
            )
        return automaton

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``word``.

        Clones the transition's target if it also represents longer substrings.
        """
        target = self.moves[state][word]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state >= ROOT_STATE and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, ROOT_STATE, self.longest[state] + 1)
        while state >= ROOT_STATE and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= ROOT_STATE:
            self.links[new_state] = self._exact_successor(state, word)
        return new_state

    def _mark_windows(
        self, sequence_id: int, sequence: Sequence[int], width: int
    ) -> None:
        state = ROOT_STATE
        for prefix_length, word in enumerate(sequence, start=1):
            state = self.moves[state][word]
            while self.longest[self.links[state]] >= width:
                state = self.links[state]
            if prefix_length >= width:
                sequence_ids = self.windows.setdefault(state, {}).setdefault(width, [])
                if sequence_ids[-1:] != [sequence_id]:
                    sequence_ids.append(sequence_id)

    def matches(
        self, words: Iterable[int], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each word.

        Matches shorter than ``min_length`` are skipped.
        """
        transitions = self.moves
        suffix_links = self.links
        max_lengths = self.longest
        state = length = ROOT_STATE
        for end, word in enumerate(words, start=1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(word, ROOT_STATE)
            length = length + 1 if state else 0
            if length >= min_length:
                yield end, length, state

    def windows_ending(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield ``(state, width)`` for each indexed window that is a suffix of the given match."""
        while state := self.nearest[state]:
            yield from (
                (state, width) for width in self.windows[state] if width <= length
            )
            state = self.links[state]

"""A generalised suffix automaton (Blumer et al., 1987) indexing substrings of several sequences."""

from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple


class Match(NamedTuple):
    """A contiguous token sequence shared by a text and a template. End offsets are exclusive."""

    template: int
    template_end: int
    text_end: int
    length: int


class SuffixAutomaton:
    """Finds substrings of at least `min_length` tokens that a text shares with any template."""

    def __init__(self, templates: Sequence[Sequence[Hashable]], min_length: int):
        self.templates = [list(template) for template in templates]
        self.min_length = min_length
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        prefixes = [
            list(accumulate(tokens, self._extend, initial=0))
            for tokens in self.templates
        ]
        self._ends: list[set[tuple[int, int]]] = [set() for _ in self._moves]
        for template, states in enumerate(prefixes):
            for end, state in enumerate(states):
                while self._longest[state] >= min_length:
                    self._ends[state].add((template, end))
                    state = self._link[state]

    def matching_statistics(
        self, text: Sequence[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest template match ending at each token."""
        state = length = 0
        for token in text:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def maximal_matches(self, text: list[Hashable]) -> Iterator[Match]:
        """Yield matches of at least `min_length` tokens that cannot be extended left or right.

        Matches are ordered by their end offset in `text`.
        """
        for end, (state, length) in enumerate(self.matching_statistics(text), 1):
            seen_ends: set[tuple[int, int]] = set()
            while length >= self.min_length:
                for template, template_end in self._ends[state] - seen_ends:
                    lookahead = self.templates[template][
                        template_end : template_end + 1
                    ]
                    if not lookahead or lookahead != text[end : end + 1]:
                        yield Match(template, template_end, end, length)
                seen_ends = self._ends[state]
                state = self._link[state]
                length = self._longest[state]

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest string is `state`'s plus `token`, cloning if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            transitions, self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._moves) - 1

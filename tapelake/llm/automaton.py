"""Suffix automaton of many sequences."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Recognises every run of symbols that occurs in any of the given sequences.

    A state stands for runs that occur at the same places.  ``length`` is the
    longest of them and ``link`` the state of the longest shorter run that
    occurs at more places.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ends = []  # state of each whole sequence
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)
            self.ends.append(state)

    def _add(self, moves: dict[int, int], link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _target(self, state: int, symbol: int) -> int:
        """Where ``symbol`` leads from ``state``, split off if longer runs lead there too."""
        old = self.next[state][symbol]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._add(dict(self.next[old]), self.link[old], self.length[state] + 1)
        self.link[old] = new
        while state >= 0 and self.next[state].get(symbol) == old:
            self.next[state][symbol] = new
            state = self.link[state]
        return new

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.next[state]:
            return self._target(state, symbol)
        new = self._add({}, 0, self.length[state] + 1)
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._target(state, symbol)
        return new

    def step(self, state: int, matched: int, symbol: int) -> tuple[int, int]:
        """State and length of the longest known run that ends with ``symbol``."""
        moves = self.next
        while symbol not in moves[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            matched = self.length[state]
        return moves[state][symbol], matched + 1

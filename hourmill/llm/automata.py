"""A DFA built lazily from an NFA, creating only the states that the input reaches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

DEAD, START = 0, 1
_MOST_TRANSITIONS = 8_000_000


class LazyDFA:
    """On-demand subset construction that advances many runs with one vectorised transition table lookup.

    ``step`` maps a set of NFA states and a symbol to the next set. ``outcome`` returns the match result
    for a set of NFA states, or None if it is not accepting.
    """

    def __init__(
        self,
        start: frozenset,
        step: Callable[[frozenset, int], frozenset],
        outcome: Callable[[frozenset], object],
        alphabet_size: int,
    ):
        self._start = start
        self._step = step
        self._outcome = outcome
        self._symbols = alphabet_size
        self._forget()

    def _forget(self) -> None:
        self.outcomes: list = []
        self.accepting = np.zeros(2, bool)
        self._table = np.full((2, self._symbols), -1, np.int32)
        self._places: list[frozenset] = []
        self._numbers: dict[frozenset, int] = {}
        self._number(frozenset())
        self._number(self._start)

    def _number(self, nfa_states: frozenset) -> int:
        if nfa_states not in self._numbers:
            state = self._numbers[nfa_states] = len(self._places)
            if state == len(self._table):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, -1)]
                )
                self.accepting = np.concatenate(
                    [self.accepting, np.zeros_like(self.accepting)]
                )
            self._places.append(nfa_states)
            self.outcomes.append(self._outcome(nfa_states))
            self.accepting[state] = self.outcomes[state] is not None
        return self._numbers[nfa_states]

    def begin(self, runs: int) -> np.ndarray:
        """Return start states for new runs. Invalidates earlier states, as an oversized transition table is reset."""
        if len(self._places) * self._symbols > _MOST_TRANSITIONS:
            self._forget()
        return np.full(runs, START, np.int32)

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the state of each run after consuming its next symbol."""
        flat_indices = states.astype(np.int64) * self._symbols + symbols
        next_states = self._table.take(flat_indices)
        cache_misses = np.flatnonzero(next_states < 0)
        for flat_index in np.unique(flat_indices[cache_misses]).tolist():
            state, symbol = divmod(flat_index, self._symbols)
            next_state = self._number(self._step(self._places[state], symbol))
            self._table[state, symbol] = next_state
        next_states[cache_misses] = self._table.take(flat_indices[cache_misses])
        return next_states

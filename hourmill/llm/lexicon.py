"""Fuzzy matching of words against a lexicon, using Levenshtein automata intersected with a trie."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from hourmill.llm.automata import DEAD, LazyDFA

STEM_MARK = "*"
"""A term ending in this wildcard matches every longer word with that prefix."""

_ROOT = 0
_UNKNOWN_SYMBOL = 0


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. To limit false positives, short terms get 0 and stems at most 1."""
    if len(term.removesuffix(STEM_MARK)) < 5:
        return 0
    return 1 if term.endswith(STEM_MARK) or len(term) < 9 else 2


class FuzzyLexicon:
    """Matches words against all terms at once.

    An NFA state is a trie node plus the number of edits needed to reach it, so terms with a common prefix
    share work. A state is pruned once it exceeds the maximum edit distance of every term in its subtree.
    """

    def __init__(self, terms: Sequence[str]):
        alphabet = sorted({char for term in terms for char in term})
        self._symbols = np.full(
            max(map(ord, alphabet), default=0) + 2, _UNKNOWN_SYMBOL, np.int32
        )
        self._symbols[[ord(char) for char in alphabet]] = np.arange(
            1, len(alphabet) + 1
        )
        self._children: list[dict[int, int]] = [{}]
        self._allowance = [0]
        self._words: dict[int, tuple[int, int]] = {}
        self._stems: dict[int, tuple[int, int]] = {}
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._automaton = LazyDFA(
            self._closure([(_ROOT, 0)]), self._step, self._nearest, len(alphabet) + 1
        )

    def _insert(self, term_id: int, term: str) -> None:
        path = [_ROOT]
        for char in term.removesuffix(STEM_MARK):
            path.append(
                self._children[path[-1]].setdefault(
                    int(self._symbols[ord(char)]), len(self._children)
                )
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._allowance.append(0)
        for node in path:
            self._allowance[node] = max(self._allowance[node], max_edit_distance(term))
        terminal_nodes = self._stems if term.endswith(STEM_MARK) else self._words
        terminal_nodes[path[-1]] = term_id, max_edit_distance(term)

    def _closure(self, pending: list[tuple[int, int]]) -> frozenset:
        """Return the epsilon closure over deletions, keeping the minimum edit count for each node."""
        min_edits: dict[int, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self._allowance[node] + 1):
                min_edits[node] = edits
                if edits < self._allowance[node]:
                    pending.extend(
                        (child, edits + 1) for child in self._children[node].values()
                    )
        return frozenset(min_edits.items())

    def _step(self, nfa_states: frozenset, symbol: int) -> frozenset:
        """Advance by one symbol. A stem match persists as the state ``(None, (edits, term_id))`` to the word's end."""
        stem_matches = {state for state in nfa_states if state[0] is None}
        next_states = []
        for node, edits in nfa_states - stem_matches:
            next_states.append((node, edits + 1))
            next_states.extend(
                (child, edits + (label != symbol))
                for label, child in self._children[node].items()
            )
            if node in self._stems and edits <= self._stems[node][1]:
                stem_matches.add((None, (edits, self._stems[node][0])))
        return self._closure(next_states) | stem_matches

    def _nearest(self, nfa_states: frozenset) -> tuple[int, int] | None:
        stem_matches = [match for node, match in nfa_states if node is None]
        candidates = [
            (edits, *self._words[node])
            for node, edits in nfa_states
            if node in self._words
        ]
        return min(
            stem_matches
            + [
                (edits, term_id)
                for edits, term_id, max_edits in candidates
                if edits <= max_edits
            ],
            default=None,
        )

    def find(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return ``(word_id, edits, term_id)`` per matching ``code_points[start:end]``. Ties go to the first term."""
        symbols = self._symbols.take(code_points, mode="clip")
        word_ids = np.arange(len(starts))
        states = self._automaton.begin(len(starts))
        final_states = np.full(len(starts), DEAD, np.int32)
        while len(word_ids):
            final_states[word_ids] = states = self._automaton.advance(
                states, symbols[starts]
            )
            active = np.flatnonzero((states != DEAD) & (starts + 1 < ends))
            word_ids = word_ids[active]
            states = states[active]
            starts = starts[active] + 1
            ends = ends[active]
        matched = np.flatnonzero(self._automaton.accepting[final_states])
        return [
            (word_id, *self._automaton.outcomes[state])
            for word_id, state in zip(matched.tolist(), final_states[matched].tolist())
        ]

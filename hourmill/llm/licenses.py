"""License detection using templates compiled into a single word-level automaton."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hourmill.llm.automata import DEAD, LazyDFA
from hourmill.llm.chunks import to_struct_array, make_text_udf
from hourmill.llm.corpus import repartition_small_input
from hourmill.llm.license_templates import TEMPLATES, Template
from hourmill.llm.words import WordArray, byte_lookup_table

ANCHOR_WORDS = 8
"""Number of required words that must precede a placeholder for it to match any number of words."""
MAX_PLACEHOLDER_WORDS = 12
"""Word limit for a placeholder with a shorter prefix, since a prefix such as "Copyright" also occurs in prose."""

_WORD_BYTES = byte_lookup_table(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
)
_MARKUP_PATTERN = re.compile(rb"<[^<>]*>|[\[\]()|]|[0-9a-z\x80-\xff]+")
_CLOSING_BRACKETS = {b"(": b")", b"[": b"]"}
_ANY_WORD = 0
_FINDINGS_SCHEMA = "n_words long, matches array<struct<label: string, confidence: double, start: long, end: long>>"


class TemplateMatcher:
    """Match all templates with one automaton that supports optional groups and wildcard placeholders."""

    def __init__(self, templates: Sequence[Template]):
        self._symbols: dict[bytes, int] = {}
        self._moves: list[list[tuple[int, int]]] = []
        self._skips: list[list[int]] = []
        self._finals: dict[int, int] = {}
        self._template_of: list[int] = []
        start = self._place()
        for template_index, template in enumerate(templates):
            tokens = iter(_MARKUP_PATTERN.findall(template.markup.encode().lower()))
            end, _ = self._compile(tokens, start, None, 0)
            self._finals[end] = template_index
        if self._accepted(self._closure([start])):
            raise ValueError("every template needs mandatory wording")
        self._automaton = LazyDFA(
            self._closure([start]), self._step, self._accepted, len(self._symbols) + 1
        )

    def _place(self) -> int:
        self._moves.append([])
        self._skips.append([])
        self._template_of.append(len(self._finals))
        return len(self._moves) - 1

    def _move(self, state: int, symbol: int) -> int:
        next_state = self._place()
        self._moves[state].append((symbol, next_state))
        return next_state

    def _compile(
        self,
        tokens: Iterator[bytes],
        start: int,
        closing: bytes | None,
        prefix_words: int,
    ) -> tuple[int, int]:
        """Compile the alternatives up to the ``closing`` token, given ``prefix_words`` preceding required words.

        Returns their shared NFA end state and the minimum number of required words on a path to it.
        """
        state = start
        end = self._place()
        required_counts = [prefix_words]
        while (token := next(tokens, None)) != closing:
            if token is None or token in _CLOSING_BRACKETS.values():
                raise ValueError("a template's brackets do not pair up")
            if token == b"|":
                self._skips[state].append(end)
                state = start
                required_counts.append(prefix_words)
            elif token in _CLOSING_BRACKETS:
                group_start, (state, min_required) = state, self._compile(
                    tokens, state, _CLOSING_BRACKETS[token], required_counts[-1]
                )
                if token == b"[":
                    self._skips[group_start].append(state)
                else:
                    required_counts[-1] = min_required
            elif token.startswith(b"<") and required_counts[-1] >= ANCHOR_WORDS:
                state = self._move(state, _ANY_WORD)
                self._moves[state].append((_ANY_WORD, state))
            elif token.startswith(b"<"):
                wildcard_state, state = state, self._place()
                for _ in range(MAX_PLACEHOLDER_WORDS):
                    wildcard_state = self._move(wildcard_state, _ANY_WORD)
                    self._skips[wildcard_state].append(state)
            else:
                state = self._move(
                    state,
                    self._symbols.setdefault(token + b" ", len(self._symbols) + 1),
                )
                required_counts[-1] += 1
        self._skips[state].append(end)
        return end, min(required_counts)

    def _closure(self, states: Iterable[int]) -> frozenset:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack.extend(self._skips[state])
        return frozenset(visited)

    def _step(self, states: frozenset, symbol: int) -> frozenset:
        """Advance by one symbol, dropping matched templates so their placeholders don't consume the remaining text."""
        matched = self._accepted(states) or ()
        active_states = (
            state for state in states if self._template_of[state] not in matched
        )
        return self._closure(
            target
            for state in active_states
            for label, target in self._moves[state]
            if label in (symbol, _ANY_WORD)
        )

    def _accepted(self, states: frozenset) -> list[int] | None:
        return [
            self._finals[state] for state in states if state in self._finals
        ] or None

    def find(self, words: WordArray) -> np.ndarray:
        """Return the shortest match of each template at each word as sorted ``(start, template, end)`` rows."""
        vocabulary = pa.array(list(self._symbols), pa.large_binary())
        symbols = pc.index_in(words.spelled(), vocabulary).fill_null(-1).to_numpy() + 1
        starts = np.arange(len(words))
        limits = np.repeat(words.bounds[1:], words.counts)
        states = self._automaton.begin(len(words))
        length = 0
        ends: dict[tuple[int, int], int] = {}
        while len(starts):
            states = self._automaton.advance(states, symbols[starts + length])
            length = length + 1
            accepting = self._automaton.accepting[states]
            for start, state in zip(
                starts[accepting].tolist(), states[accepting].tolist()
            ):
                for template_index in self._automaton.outcomes[state]:
                    ends.setdefault((start, template_index), start + length)
            active = np.flatnonzero((states != DEAD) & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            states = states[active]
        return np.array(
            sorted((*match, end) for match, end in ends.items()), np.int64
        ).reshape(-1, 3)


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``matches`` ``(label, confidence, start, end)`` sorted by start.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Positions are
    zero-based word offsets with exclusive ends. Matches may overlap.

    Texts are scanned in full; null or empty text has no words and no matches. Null IDs and duplicate
    rows are preserved. Empty input returns an empty DataFrame.
    """
    matcher = TemplateMatcher(templates)
    labels = pa.array([template.label for template in templates], pa.string())
    confidences = np.array([template.confidence for template in templates], float)

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = WordArray(pc.ascii_lower(texts), _WORD_BYTES)
        starts, template_indices, ends = matcher.find(words).T
        doc_starts = words.bounds[words.owners(starts)]
        matches = to_struct_array(
            label=labels.take(template_indices),
            confidence=confidences[template_indices],
            start=starts - doc_starts,
            end=ends - doc_starts,
        )
        matches_by_doc = pa.ListArray.from_arrays(
            starts.searchsorted(words.bounds), matches
        )
        return to_struct_array(n_words=words.counts, matches=matches_by_doc)

    scanned = repartition_small_input(docs.select("doc_id", "text")).withColumn(
        "found", make_text_udf(scan_batch, _FINDINGS_SCHEMA)("text")
    )
    return scanned.select("doc_id", "found.*")

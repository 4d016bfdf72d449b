"""Compile templates with optional and variable regions into a single word-level NFA.

Templates use SPDX licence template markup:

- ``<<beginOptional>> ... <<endOptional>>`` may be omitted as a whole, and may be nested.
- ``<<var;name="...";match="one|or another">>`` matches one of the listed alternatives.
- Any other ``<<var ...>>`` is a wildcard matching any number of words. It is bounded only if it
  declares ``max_words="..."`` or the caller sets ``max_variable_words``.

All other words are mandatory. ASCII case, punctuation and whitespace are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomtally.llm.batches import binary_array
from roomtally.llm.words import NOT_SPACE_OR_PUNCTUATION, TokenizedTexts

_MARKUP_PATTERN = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
_ALTERNATIVES_PATTERN = re.compile(r'match="([\w |-]+)"')
_MAX_WORDS_PATTERN = re.compile(r'max_words="(\d+)"')
_START_STATE = 0
_UNKNOWN_WORD_ID = 0
_TRANSITION_CACHE_SIZE = 100_000

StateSet = frozenset[int]


class TokenAutomaton:
    """Finds all matches of a set of templates in tokenized text."""

    def __init__(
        self, templates: Sequence[str], max_variable_words: int | None = None
    ) -> None:
        self._max_variable_words = max_variable_words
        self._tokens: dict[bytes, int] = {b"": _UNKNOWN_WORD_ID}
        self._on_token: dict[int, dict[int, list[int]]] = defaultdict(dict)
        self._on_any: dict[int, int] = {}
        self._skips: dict[int, list[int]] = defaultdict(list)
        self._moves: dict[tuple[StateSet, int], tuple[StateSet, list[int]]] = {}
        state_ids = count(_START_STATE + 1)
        self._accepting = {
            self._compile(text, state_ids): i for i, text in enumerate(templates)
        }
        # States are numbered in template order, and each template ends with its accepting state.
        loop_states = [
            state for state, target in self._on_any.items() if state == target
        ]
        self._loops = frozenset(loop_states)
        self._loops_of = [
            frozenset(
                state for state in loop_states if prev_accepting < state <= accepting
            )
            for prev_accepting, accepting in pairwise([_START_STATE, *self._accepting])
        ]
        initial_states = self._closure([_START_STATE])
        if initial_states & self._accepting.keys():
            raise ValueError("Every template needs a mandatory word")
        # A match must start at a literal word, so leading wildcard transitions are not followed.
        self._opening = initial_states.difference(self._on_any)
        self._first_word_row, self._may_start = self._opening_pairs()

    def _chain(self, state: int, literal: str, state_ids: Iterator[int]) -> int:
        words = TokenizedTexts(pa.array([literal]), NOT_SPACE_OR_PUNCTUATION)
        for word in binary_array(*words.single_spaced()).to_pylist():
            token = self._tokens.setdefault(word, len(self._tokens))
            next_state = next(state_ids)
            self._on_token[state].setdefault(token, []).append(next_state)
            state = next_state
        return state

    def _join(self, end_states: Iterable[int], state_ids: Iterator[int]) -> int:
        next_state = next(state_ids)
        for end_state in end_states:
            self._skips[end_state].append(next_state)
        return next_state

    def _variable(self, state: int, attributes: str, state_ids: Iterator[int]) -> int:
        if alternatives := _ALTERNATIVES_PATTERN.search(attributes):
            end_states = [
                self._chain(state, literal, state_ids)
                for literal in alternatives[1].split("|")
            ]
        else:
            end_states = [self._join([state], state_ids)]
            max_words_match = _MAX_WORDS_PATTERN.search(attributes)
            max_words = (
                int(max_words_match[1]) if max_words_match else self._max_variable_words
            )
            if max_words is None:
                self._on_any[end_states[0]] = end_states[0]
            for _ in range(max_words or 0):
                end_states.append(
                    self._on_any.setdefault(end_states[-1], next(state_ids))
                )
        return self._join(end_states, state_ids)

    def _compile(self, template: str, state_ids: Iterator[int]) -> int:
        """Add a template's states to the automaton and return its accepting state."""
        prefix, *parts = _MARKUP_PATTERN.split(template)
        state = self._chain(_START_STATE, prefix, state_ids)
        optional_stack = []
        for tag, attributes, literal in zip(parts[::3], parts[1::3], parts[2::3]):
            if tag == "var":
                state = self._variable(state, attributes, state_ids)
            elif tag == "beginOptional":
                optional_stack.append(state)
            elif optional_stack:
                state = self._join([optional_stack.pop(), state], state_ids)
            else:
                raise ValueError(
                    f"An optional region ends before it begins in {template!r}"
                )
            state = self._chain(state, literal, state_ids)
        if optional_stack:
            raise ValueError(f"An optional region never ends in {template!r}")
        return state

    def _closure(self, states: Iterable[int]) -> StateSet:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self._skips.get(state, ())
        return frozenset(visited)

    def _move(self, states: StateSet, token: int) -> tuple[StateSet, list[int]]:
        """Return the states after ``token`` and the templates it completes as a literal word."""
        if (states, token) not in self._moves:
            if len(self._moves) >= _TRANSITION_CACHE_SIZE:
                self._moves.clear()
            literal_states = self._closure(
                dst for src in states for dst in self._on_token[src].get(token, ())
            )
            completed = [
                self._accepting[state]
                for state in literal_states
                if state in self._accepting
            ]
            active_states = states.difference(
                *(self._loops_of[template] for template in completed)
            )
            wildcard_states = self._closure(
                self._on_any[src] for src in active_states if src in self._on_any
            )
            self._moves[states, token] = literal_states | wildcard_states, completed
        return self._moves[states, token]

    def _opening_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a bigram prefilter: each first token's row and a table of valid second tokens."""
        first_tokens = sorted(
            {token for state in self._opening for token in self._on_token[state]}
        )
        row_by_token = np.zeros(len(self._tokens), np.intp)
        table = np.zeros((len(first_tokens) + 1, len(self._tokens)), bool)
        for row, first_token in enumerate(first_tokens, 1):
            states, completed = self._move(self._opening, first_token)
            row_by_token[first_token] = row
            table[row] = bool(completed or states & self._on_any.keys())
            table[
                row, [token for state in states for token in self._on_token[state]]
            ] = True
        return row_by_token, table

    def _completions(
        self, tokens: np.ndarray, starts: list[int], limits: list[int]
    ) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each match's (start, template) to (end, start of its first unbounded wildcard).

        Partial matches advance in lockstep and are merged when they reach the same state set. This
        keeps the runtime linear in the text length, however many wildcards never terminate.
        """
        sentinel = len(tokens)
        active = {}
        completions = {}
        for pos, next_start, limit in zip(starts, [*starts[1:], sentinel], limits):
            active.setdefault(self._opening, (pos, sentinel))
            while active and pos < min(next_start, limit):
                token, next_active = tokens.item(pos), {}
                pos += 1
                for states, (start, wildcard_start) in active.items():
                    states, completed = self._move(states, token)
                    for template in completed:
                        completions[start, template] = pos, wildcard_start
                    if wildcard_start == sentinel and not self._loops.isdisjoint(
                        states
                    ):
                        wildcard_start = pos
                    if states in next_active and next_active[states][1] <= start:
                        del next_active[states]
                    if states:
                        next_active.setdefault(states, (start, wildcard_start))
                active = next_active if pos < limit else {}
        return completions

    def matches(self, words: TokenizedTexts) -> list[tuple[int, int, int]]:
        """Return sorted (start word, exclusive end word, template index) tuples for all matches.

        Matching is greedy, and a match nested in another match of the same template is omitted.
        Unbounded wildcards are the exception: they end as soon as their template is complete, and
        a match that starts inside one replaces the enclosing match.
        """
        vocabulary = pa.array(list(self._tokens), pa.large_binary())
        tokens = pc.index_in(binary_array(*words.single_spaced()), vocabulary)
        tokens = tokens.fill_null(_UNKNOWN_WORD_ID).to_numpy()
        starts = np.flatnonzero(
            self._may_start[self._first_word_row[tokens], np.roll(tokens, -1)]
        )
        limits = words.bounds[words.text_of(starts) + 1]
        completions = self._completions(tokens, starts.tolist(), limits.tolist())
        results, last_match = set(), {}
        for (start, template), (end, wildcard_start) in sorted(completions.items()):
            outer_start, outer_end, outer_wildcard_start = last_match.get(
                template, (0, 0, 0)
            )
            if end <= outer_end:
                if start < outer_wildcard_start or not self._loops_of[template]:
                    continue
                results.remove((outer_start, outer_end, template))
            results.add((start, end, template))
            last_match[template] = start, end, wildcard_start
        return sorted(results)

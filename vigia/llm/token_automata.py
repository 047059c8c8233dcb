"""Compile text templates into word-level automata and find their matches in texts.

The template syntax has three constructs, which can be nested:

* ``[optional words]`` may be omitted;
* ``(one phrase | another)`` matches either alternative;
* ``<name:8>`` is a wildcard matching any one to eight words.

All other words are required and must match exactly, ignoring ASCII case and punctuation.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vigia.llm.batches import Words
from vigia.llm.corpus import WORD

_MARKUP = re.compile(rf"<\w+:\d+>|[][()|]|{WORD}")
_CLOSING_BRACKETS = {"[": "]", "(": ")"}

# Symbol for words that appear in no template. A transition on this symbol matches any word.
_WILDCARD = 0


class TokenAutomaton:
    """A single NFA for all templates, with one state per template word and no epsilon transitions.

    Each template must start with two non-wildcard words, which are used for a vectorized candidate search.
    """

    def __init__(self, templates: Sequence[str]):
        self._symbols = {"": _WILDCARD}
        self._edges: list[dict[int, set[int]]] = [defaultdict(set)]
        self._accepting: dict[int, int] = {}
        for index, template in enumerate(templates):
            end_states, delimiter = self._compile(
                iter(_MARKUP.findall(template.encode().lower().decode())), {0}
            )
            if delimiter:
                raise ValueError(
                    f"Unexpected {delimiter!r} in the template {template[:60]!r}."
                )
            self._accepting |= dict.fromkeys(end_states, index)
        initial_edges = [
            (symbol, state)
            for symbol, states in self._edges[0].items()
            for state in states
        ]
        prefix_states = {0, *(state for _, state in initial_edges)}
        if any(
            state in self._accepting or _WILDCARD in self._edges[state]
            for state in prefix_states
        ):
            raise ValueError(
                "A template must begin with two words that are not replaceable."
            )
        self._openings = [
            first * len(self._symbols) + second
            for first, state in initial_edges
            for second in self._edges[state]
        ]

    def _after(self, states: set[int], word: str) -> set[int]:
        symbol = self._symbols.setdefault(word, len(self._symbols))
        self._edges.append(defaultdict(set))
        for state in states:
            self._edges[state][symbol].add(len(self._edges) - 1)
        return {len(self._edges) - 1}

    def _compile(self, tokens: Iterator[str], states: set[int]) -> tuple[set[int], str]:
        """Extend the NFA from ``states`` up to a ``|`` or closing bracket; return the end states and that delimiter."""
        for token in tokens:
            if token in "|])":
                return states, token
            if token in _CLOSING_BRACKETS:
                end_states = set(states) if token == "[" else set()
                delimiter = "|"
                while delimiter == "|":
                    branch_states, delimiter = self._compile(tokens, states)
                    end_states |= branch_states
                if delimiter != _CLOSING_BRACKETS[token]:
                    raise ValueError(f"A {token!r} of a template is not closed.")
                states = end_states
            elif token.startswith("<"):
                end_states = set()
                for _ in range(int(token[:-1].partition(":")[2])):
                    end_states |= (states := self._after(states, ""))
                states = end_states
            else:
                states = self._after(states, token)
        return states, ""

    def _longest_matches(self, symbols: np.ndarray) -> dict[int, int]:
        """Return the longest match length, in words, for each template that matches a prefix of ``symbols``."""
        states, lengths = {0}, {}
        for length, symbol in enumerate(symbols, start=1):
            states = {
                target
                for state in states
                for label in (symbol, _WILDCARD)
                for target in self._edges[state].get(label, ())
            }
            if not states:
                break
            lengths |= {
                self._accepting[state]: length
                for state in states
                if state in self._accepting
            }
        return lengths

    def matches(self, words: Words) -> np.ndarray:
        """Return (start word, exclusive end word, template index) for each template's longest match at each start."""
        symbols = (
            pc.index_in(words.values, pa.array(list(self._symbols)))
            .fill_null(_WILDCARD)
            .to_numpy()
            .astype(np.int64)
        )
        candidates = np.flatnonzero(symbols[:-1] * symbols[1:])
        starts = candidates[
            np.isin(
                symbols[candidates] * len(self._symbols) + symbols[candidates + 1],
                self._openings,
            )
        ]
        spans = [
            (start, start + length, template)
            for start, end in zip(starts, words.bounds[words.text_of(starts) + 1])
            for template, length in sorted(
                self._longest_matches(symbols[start:end]).items()
            )
        ]
        return np.array(spans, np.int64).reshape(-1, 3)

"""Fuzzy matching that intersects the Levenshtein automata of many words with one trie of terms.

An automaton state is the prefix consumed so far and its edit count. Traversing the automaton together with the trie
visits only term prefixes that are still within the edit budget. Words with a common prefix share states, and all
states advance in one vectorized step.
"""

from collections.abc import Sequence

import numpy as np

from vigia.llm.batches import concat_ranges

# Leetspeak digits are normalized to the letters they resemble, at no edit cost.
_LOOKALIKES = str.maketrans("013457", "oieast")
_CODE_POINTS = 0x110000

# Maximum number of term-word pairs per traversal, which bounds the states held in memory.
_PAIRS_PER_WALK = 1 << 25

# Words more than twice this long cannot be within edit distance of any term and are skipped.
MAX_TERM_LENGTH = 60

# A term ending in this wildcard is a stem: it matches every word that starts with the preceding characters.
SUFFIX_WILDCARD = "*"


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for ``term``. Short terms and stems allow no edits, to avoid false positives."""
    return (
        0
        if len(term) < 5 or term.endswith(SUFFIX_WILDCARD)
        else 1 if len(term) < 9 else 2
    )


class _Trie:
    """An array-backed trie with nodes numbered breadth-first from the root. ``ends`` holds each string's terminal node.

    ``edges[node]`` packs the node's parent and last letter into one integer, and increases with the node index.
    """

    def __init__(self, strings: Sequence[str]):
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        letters = np.frombuffer("".join(strings).encode("utf-32-le"), "<i4").copy()
        for digit, letter in _LOOKALIKES.items():
            letters[letters == digit] = letter
        starts = np.cumsum(lengths) - lengths
        levels = [np.array([-1])]
        self.ends = np.zeros(len(strings), np.int64)
        active = np.flatnonzero(lengths <= 2 * MAX_TERM_LENGTH)
        depth = 0
        while (active := active[lengths[active] > depth]).size:
            edge_keys = (
                self.ends[active] * _CODE_POINTS + letters[starts[active] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            self.ends[active] = sum(map(len, levels)) + edge_indices
            levels.append(edges)
            depth += 1
        self.edges = np.concatenate(levels)
        self.parent, self.letter = np.divmod(self.edges, _CODE_POINTS)
        self._fan = np.bincount(self.parent[1:], minlength=len(self.edges))
        self._first_child = 1 + np.cumsum(self._fan) - self._fan

    def child(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding letter, or -1 if there is none."""
        edge_keys = nodes * _CODE_POINTS + letters
        indices = np.searchsorted(self.edges, edge_keys)
        return np.where(
            (self.edges.take(indices, mode="clip") == edge_keys) & (nodes >= 0),
            indices,
            -1,
        )

    def children(
        self, nodes: np.ndarray, *parent_values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return all children of ``nodes``, with ``parent_values`` repeated once per child."""
        child_counts = self._fan[nodes]
        return concat_ranges(self._first_child[nodes], child_counts), *(
            values.repeat(child_counts) for values in parent_values
        )


class FuzzyTrie:
    """A trie for fuzzy lookup of ``terms``. A node's ``_budget`` is the most edits allowed by any term in its subtree."""

    def __init__(self, terms: Sequence[str]):
        self._terms = _Trie(terms)
        self._allowed = np.array([*map(allowed_edits, terms), -1])
        self._term_at, self._stem_at, self._budget = np.full(
            (3, len(self._terms.edges)), -1
        )
        nodes, term_indices = np.unique(self._terms.ends, return_index=True)
        self._term_at[nodes] = term_indices
        is_stem = self._terms.letter[nodes] == ord(SUFFIX_WILDCARD)
        self._stem_at[self._terms.parent[nodes[is_stem]]] = term_indices[is_stem]
        while nodes.any():
            np.maximum.at(self._budget, nodes, self._allowed[term_indices])
            nodes = self._terms.parent[nodes].clip(0)
        self._term_at[0] = self._budget[0] = -1

    def _moves(
        self,
        words: _Trie,
        term_node: np.ndarray,
        word_node: np.ndarray,
        edits: np.ndarray,
    ) -> np.ndarray:
        """Return the states reachable by one match, deletion, substitution, insertion or adjacent transposition."""
        terms = self._terms
        can_edit = edits < self._budget[term_node]
        child, word_prefix, cost = terms.children(term_node, word_node, edits)
        transitions = [(child, words.child(word_prefix, terms.letter[child]), cost)]
        term_node = term_node[can_edit]
        word_node = word_node[can_edit]
        edits = edits[can_edit] + 1
        child, word_prefix, cost = terms.children(term_node, word_node, edits)
        transitions.append((child, word_prefix, cost))
        substitutions = words.children(word_prefix, child, cost)
        insertions = words.children(word_node, term_node, edits)
        transitions += [
            (next_term, next_word, total)
            for next_word, next_term, total in (substitutions, insertions)
        ]
        second, first, word_prefix, cost = terms.children(
            child, child, word_prefix, cost
        )
        transitions.append(
            (
                second,
                words.child(
                    words.child(word_prefix, terms.letter[second]), terms.letter[first]
                ),
                cost,
            )
        )
        states = np.hstack(transitions)
        return states.compress(
            (states[1] >= 0) & (states[2] <= self._budget[states[0]]), axis=1
        )

    def _walk(self, words: _Trie) -> np.ndarray:
        """Return each word's best match as its edit distance and term index packed into one integer; lower is better."""
        best = np.full(len(words.edges), np.iinfo(np.int64).max)
        states = np.zeros((3, 1), np.int64)
        while (states := self._moves(words, *states)).size:
            term_node, word_node, edits = states.compress(
                states[2] <= self._allowed[self._term_at[states[0]]], axis=1
            )
            np.minimum.at(
                best, word_node, edits * len(self._allowed) + self._term_at[term_node]
            )
            term_node, word_node, _ = states.compress(
                (states[2] == 0) & (self._stem_at[states[0]] >= 0), axis=1
            )
            stem = self._stem_at[term_node]
            while word_node.size:
                np.minimum.at(best, word_node, stem)
                word_node, stem = words.children(word_node, stem)
        return best[words.ends]

    def closest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest matching term (-1 if none) and the edit distance to it.

        The first letter must match. Ties go to the earliest term.
        """
        batch_size = _PAIRS_PER_WALK // len(self._allowed)
        best = np.concatenate(
            [
                self._walk(_Trie(words[i : i + batch_size]))
                for i in range(0, len(words) + 1, batch_size)
            ]
        )
        found = best < np.iinfo(np.int64).max
        edits, term_indices = np.divmod(best, len(self._allowed))
        return np.where(found, term_indices, -1), edits * found

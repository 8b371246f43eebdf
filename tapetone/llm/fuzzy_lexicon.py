"""Fuzzy-match words to lexicon terms by edit distance.

The Levenshtein automata of all terms share one trie, so a state of the product automaton is a set
of trie nodes, each with its minimum edit distance. States and transitions are built lazily and
cached in a transition table, which allows vectorised matching of a whole batch of words.

A term that ends in ``*`` is a stem, and also matches its inflections and compounds.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapetone.llm import arrays

MAX_EDITS = 2
SUFFIX_WILDCARD = "*"

_LETTERS_PER_EDIT = 5
_START, _UNKNOWN = 1, -1
_OTHER_LETTER = 0
_MAX_TABLE_CELLS = 16 << 20


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term: one from five letters, two from ten.

    Shorter terms must match exactly because they are too similar to other words. A stem is
    similar to many more words, so it allows one edit fewer.
    """
    edits = min(len(term.removesuffix(SUFFIX_WILDCARD)) // _LETTERS_PER_EDIT, MAX_EDITS)
    return max(edits - term.endswith(SUFFIX_WILDCARD), 0)


class FuzzyLexicon:
    """Matches words to ``terms`` within each term's ``allowed_edits``."""

    def __init__(self, terms: Sequence[str]):
        self._terms = terms
        alphabet = sorted({ord(letter) for term in terms for letter in term})
        self._symbols = np.full(max(alphabet, default=0) + 2, _OTHER_LETTER)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1

        # Per trie node: its children, and the maximum edits allowed by any term in its subtree.
        self._children: list[dict[int, int]] = [{}]
        self._budget = [max(map(allowed_edits, terms), default=0)]
        self._term_at: dict[int, int] = {}
        # A stem's last letter links to a wildcard node, which has a self-loop on every letter.
        self._ending_of: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            self._term_at.setdefault(self._insert(term), term_id)
        self._forget_states()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of the closest term for each word.

        Ties go to the first term. Both values are -1 if no term matches.
        """
        if len(self._states) * self._width > _MAX_TABLE_CELLS:
            self._forget_states()
        text = arrays.from_binary(words)[0].tobytes().decode()
        symbols = self._symbols.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        bounds = arrays.sizes_to_bounds(pc.utf8_length(words).to_numpy())

        states = np.full(len(words), _START)
        active, depth = np.flatnonzero(np.diff(bounds)), 0
        while len(active):
            states[active] = self._advance(
                states[active], symbols[bounds[active] + depth]
            )
            depth += 1
            has_more = bounds[active] + depth < bounds[active + 1]
            active = active[has_more & ~self._settled[states[active]]]
        edits, term_ids = self._accepted[states].T
        return term_ids, edits

    def _insert(self, term: str) -> int:
        node = 0
        for letter in term:
            symbol = int(self._symbols[ord(letter)])
            parent = node
            node = self._children[node].setdefault(symbol, len(self._budget))
            if node == len(self._budget):
                self._children.append({})
                self._budget.append(0)
            self._budget[node] = max(self._budget[node], allowed_edits(term))
        if term.endswith(SUFFIX_WILDCARD):
            self._ending_of[parent] = self._ending_of[node] = node
        return node

    def _is_ending(self, node: int) -> bool:
        return self._ending_of.get(node) == node

    def _forget_states(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple] = []
        self._table = np.full((2, self._width), _UNKNOWN, np.int32)
        self._accepted = np.full((2, 2), -1)
        self._settled = np.zeros(2, bool)
        start: dict[int, int] = {}
        self._reach(start, 0, 0)
        for distances in ({}, start):
            self._number(distances)

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        missing = self._table[states, symbols] == _UNKNOWN
        new_states, new_symbols = arrays.distinct_pairs(
            states[missing], symbols[missing]
        )
        for state, symbol in zip(
            new_states.tolist(), new_symbols.tolist(), strict=True
        ):
            next_state = self._number(self._step(self._states[state], symbol))
            self._table[state, symbol] = next_state
        return self._table[states, symbols]

    def _step(self, state: tuple, symbol: int) -> dict[int, int]:
        """Consume one symbol as a match, an insertion or a substitution."""
        distances: dict[int, int] = {}
        for node, edits in zip(*state, strict=True):
            children = self._children[node]
            if self._is_ending(node):
                self._reach(distances, node, edits)
            if symbol in children:
                self._reach(distances, children[symbol], edits)
            if edits < self._budget[node]:
                for target in (node, *children.values()):
                    self._reach(distances, target, edits + 1)
        return distances

    def _reach(self, distances: dict[int, int], node: int, edits: int) -> None:
        """Add a node and its epsilon closure (wildcard node and deletions) to ``distances``."""
        if edits < distances.get(node, self._budget[node] + 1):
            distances[node] = edits
            if node in self._ending_of:
                self._reach(distances, self._ending_of[node], edits)
            if edits < self._budget[node]:
                for child in self._children[node].values():
                    self._reach(distances, child, edits + 1)

    def _number(self, distances: dict[int, int]) -> int:
        nodes = tuple(sorted(distances))
        state = (nodes, bytes(map(distances.get, nodes)))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._accepted = np.vstack([self._accepted, self._accepted])
                self._settled = np.tile(self._settled, 2)
            # A state that is empty or has only wildcard nodes is absorbing: no input changes it.
            self._settled[state_id] = all(map(self._is_ending, nodes))
            candidates = [
                (distances[n], self._term_at[n]) for n in nodes if n in self._term_at
            ]
            matches = [
                c for c in candidates if c[0] <= allowed_edits(self._terms[c[1]])
            ]
            self._accepted[state_id] = min(matches, default=(-1, -1))
        return state_id

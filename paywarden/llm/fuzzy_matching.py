"""Batch fuzzy matching of words against a lexicon by edit distance."""

import string
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from paywarden.llm.batches import counts_to_offsets
from paywarden.llm.words import build_code_point_string

# Characters used to mask a letter inside a word, as in "st*pid".
MASKING_SIGNS = "!$*@"

_LETTER, _MASK = 1, 2
_UNKNOWN, _DEAD, _START = -1, 0, 1
_MAX_TRANSITIONS = 2**23


class TextWords(NamedTuple):
    """Lowercased, newline-terminated texts, stored as a ``joined`` string and as code ``points``. Text ``i`` spans
    ``edges[i]`` to ``edges[i + 1]`` and contains the words ``bounds[i] .. bounds[i + 1]``.
    """

    joined: str
    points: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class WordSplitter:
    """Splits texts into words: runs of letters, marks and digits, with isolated masking characters allowed inside."""

    def __init__(self):
        self._classes = np.zeros(sys.maxunicode + 1, np.uint8)
        for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", build_code_point_string()):
            self._classes[match.start() : match.end()] = _LETTER
        self._classes[list(map(ord, MASKING_SIGNS))] = _MASK

    def split(self, texts: pa.Array) -> TextWords:
        lowered = pc.utf8_lower(texts).to_pylist()
        joined = "\n".join(lowered) + "\n"
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_classes = self._classes[code_points]
        in_word = char_classes == _LETTER
        in_word[1:-1] |= (char_classes[1:-1] == _MASK) & in_word[:-2] & in_word[2:]
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        text_offsets = counts_to_offsets([len(text) + 1 for text in lowered])
        return TextWords(
            joined,
            code_points,
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )


def _masked_forms(term: str) -> list[str]:
    """Return all variants with one letter replaced by a masking character or digit, provided another letter remains."""
    letter_indices = [i for i, char in enumerate(term) if char.isalpha()]
    masks = MASKING_SIGNS + string.digits
    return (
        [term[:i] + mask + term[i + 1 :] for i in letter_indices for mask in masks]
        if len(letter_indices) > 1
        else []
    )


class LexiconAutomaton:
    """The intersection of Levenshtein automata with a lexicon trie (Schulz and Mihov, 2002).

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit distance. A node is
    pruned once that distance exceeds the limit of every term in its subtree. Transitions are computed lazily and
    cached in a table, so all words in a batch advance with one vectorized lookup per character.

    In the first ``n_maskable`` terms, a masking character or digit may replace one letter even if the term allows
    no edits. Such a match has an edit distance of 1.
    """

    def __init__(self, terms: list[str], max_edits: list[int], n_maskable: int = 0):
        exact_term_ids = [
            term_id for term_id in range(n_maskable) if not max_edits[term_id]
        ]
        masked = [
            (form, term_id)
            for term_id in exact_term_ids
            for form in _masked_forms(terms[term_id])
        ]
        self._meanings = [(0, term_id) for term_id in range(len(terms))] + [
            (1, term_id) for _, term_id in masked
        ]
        terms, max_edits = terms + [form for form, _ in masked], max_edits + [0] * len(
            masked
        )
        self._max_edits = max_edits
        alphabet = sorted({ord(char) for term in terms for char in term})
        self._symbols = np.zeros(sys.maxunicode + 1, np.int32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1
        self._children = [{}]
        self._allowance = [max(max_edits, default=0)]
        self._ending = {}
        for term_id, term in enumerate(terms):
            node = 0
            for symbol in self._symbols[list(map(ord, term))].tolist():
                node = self._children[node].setdefault(symbol, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._allowance.append(0)
                self._allowance[node] = max(self._allowance[node], max_edits[term_id])
            self._ending.setdefault(node, term_id)
        self._forget_states()

    def match(self, words: TextWords) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each word, the index of the closest term within its edit limit (or -1) and the edit distance.

        Ties go to the term listed first.
        """
        if self._table.size > _MAX_TRANSITIONS:
            self._forget_states()
        end_states = np.full(len(words.starts), _DEAD)
        active = np.arange(len(end_states))
        pos = words.starts
        ends = words.ends
        states = np.full(len(end_states), _START)
        while len(active):
            states = self._advance(states, self._symbols[words.points[pos]])
            pos = pos + 1
            done = pos == ends
            end_states[active[done]] = states[done]
            remaining = np.flatnonzero(~done & (states != _DEAD))
            active = active[remaining]
            pos = pos[remaining]
            ends = ends[remaining]
            states = states[remaining]
        edits, term_ids = self._outcomes[end_states].T
        return term_ids, edits

    def _forget_states(self) -> None:
        self._numbers, self._states = {}, []
        self._table = np.full((64, self._width), _UNKNOWN, np.int32)
        self._outcomes = np.zeros((64, 2), np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        flat_indices = states * self._width + symbols
        next_states = self._table.ravel()[flat_indices]
        cache_misses = np.flatnonzero(next_states == _UNKNOWN)
        for flat_index in np.unique(flat_indices[cache_misses]).tolist():
            state, symbol = divmod(flat_index, self._width)
            frontier = []
            for node, edits in self._states[state]:
                frontier.append((node, edits + 1))
                frontier += [
                    (child, edits + (label != symbol))
                    for label, child in self._children[node].items()
                ]
            next_state = self._state_of(frontier)
            self._table[state, symbol] = next_state
        next_states[cache_misses] = self._table.ravel()[flat_indices[cache_misses]]
        return next_states

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state id for these nodes and all nodes reachable from them by deleting term characters."""
        min_edits = {}
        while frontier:
            node, edits = frontier.pop()
            if edits <= self._allowance[node] and edits < min_edits.get(
                node, edits + 1
            ):
                min_edits[node] = edits
                if edits < self._allowance[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = tuple(sorted(min_edits.items()))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._table):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._outcomes = np.concatenate([self._outcomes, self._outcomes])
            terminals = [
                (edits, self._ending[node])
                for node, edits in state
                if node in self._ending
            ]
            matches = [
                (edits, *self._meanings[entry])
                for edits, entry in terminals
                if edits <= self._max_edits[entry]
            ]
            self._outcomes[state_id] = min(
                ((edits + masks, term) for edits, masks, term in matches),
                default=(0, -1),
            )
        return state_id

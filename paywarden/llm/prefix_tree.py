"""Trie used to compare sets within a single task of the Jaccard join."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from paywarden.llm.batches import counts_to_offsets, offsets_to_parent_indices

_MEMBERSHIP_CELLS = 2**25


class _Node(NamedTuple):
    """A trie node ``depth`` tokens below the root, reached from its parent via ``edge``. ``ends`` lists the sets ending
    here. ``shortest``, ``longest`` and ``last`` are the subtree's min set size, max set size and max set index.
    """

    edge: np.ndarray
    depth: int
    shortest: int
    longest: int
    last: int
    ends: list
    children: list


class PrefixTree:
    """A path-compressed trie over one or more non-empty sets, each given as an ascending array of tokens."""

    def __init__(self, sets: list[np.ndarray]):
        self._vocabulary, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        paths = np.split(
            ranks, counts_to_offsets([len(tokens) for tokens in sets])[1:-1]
        )
        order = sorted(
            range(len(paths)), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
        )
        paths = [paths[set_id] for set_id in order]
        sizes = [len(path) for path in paths]
        prefix_lengths = [_common_prefix_length(*pair) for pair in pairwise(paths)]
        self._top: list[_Node] = []
        stack = [(self._top, 0, 0, len(paths))]
        while stack:
            siblings, parent_depth, start, stop = stack.pop()
            branch_starts = [
                i
                for i in range(start + 1, stop)
                if prefix_lengths[i - 1] == parent_depth
            ]
            for low, high in pairwise([start, *branch_starts, stop]):
                depth = min(prefix_lengths[low : high - 1], default=sizes[low])
                set_sizes = sizes[low:high]
                set_ids = order[low:high]
                n_terminal = set_sizes.count(depth)
                node = _Node(
                    paths[low][parent_depth:depth],
                    depth,
                    min(set_sizes),
                    max(set_sizes),
                    max(set_ids),
                    set_ids[:n_terminal],
                    [],
                )
                siblings.append(node)
                if low + n_terminal < high:
                    stack.append((node.children, depth, low + n_terminal, high))

    def join(
        self, probes: list[np.ndarray], threshold: Fraction, earlier_only: bool = False
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(stored set index, probe indices)`` for matches with a Jaccard similarity of at least ``threshold``.

        In a self-join, set ``earlier_only`` to emit each pair only once.
        """
        batch_size = max(_MEMBERSHIP_CELLS // len(self._vocabulary), 1)
        for start in range(0, len(probes), batch_size):
            yield from self._descend(
                probes[start : start + batch_size], start, threshold, earlier_only
            )

    def _descend(
        self,
        probes: list[np.ndarray],
        first: int,
        threshold: Fraction,
        earlier_only: bool,
    ):
        """Traverse the trie with a batch of probes, computing each edge's overlap once for its whole subtree."""
        sizes = np.array([len(tokens) for tokens in probes])
        tokens = np.concatenate(probes)
        vocab_size = len(self._vocabulary)
        ranks = np.minimum(np.searchsorted(self._vocabulary, tokens), vocab_size - 1)
        in_vocab = self._vocabulary[ranks] == tokens
        ranks = ranks[in_vocab]
        probe_indices = offsets_to_parent_indices(counts_to_offsets(sizes))[in_vocab]
        membership = np.zeros((vocab_size, len(probes)), np.uint8)
        membership[ranks, probe_indices] = 1
        token_keys = probe_indices * vocab_size + ranks
        probe_ends = np.cumsum(np.bincount(probe_indices, minlength=len(probes)))
        size_weight = threshold.numerator
        overlap_weight = threshold.numerator + threshold.denominator

        stack = [(node, np.arange(len(probes)), 0) for node in self._top]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + membership[node.edge].sum(axis=0, dtype=np.int32)[
                active
            ].astype(np.int64)
            remaining = probe_ends[active] - token_keys.searchsorted(
                active * vocab_size + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(remaining, node.longest - node.depth)
            can_match = overlap_weight * max_overlap >= size_weight * (
                sizes[active] + node.shortest
            )
            if earlier_only:
                can_match &= active + first < node.last
            active, overlap = active[can_match], overlap[can_match]
            if len(active):
                for set_id in node.ends:
                    matches = (
                        first
                        + active[
                            overlap_weight * overlap
                            >= size_weight * (sizes[active] + node.depth)
                        ]
                    )
                    yield set_id, matches[matches < set_id] if earlier_only else matches
                stack.extend((child, active, overlap) for child in node.children)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    mismatches = left[: len(right)] != right[: len(left)]
    return int(mismatches.argmax()) if mismatches.any() else len(mismatches)

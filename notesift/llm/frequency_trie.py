"""Find word pairs within edit distance 1 inside a single task, using a trie of letter counts.

Letters are partitioned into groups, and each trie level branches on a word's count for one group.
A single edit increments at most one count and decrements at most one. The depth-first search
therefore deviates from a word's own path by at most one +1 and one -1 step, and only words in the
leaves it reaches are compared letter by letter. The traversal is vectorized over all words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from notesift.llm.words import lengths_to_offsets, concat_ranges

LETTER_GROUPS = 12

# The +1 step always comes first. A pair whose first difference is -1 is found from its other word.
_EDIT_BUDGET = (1, -1)
_LETTERS_PER_BATCH = 1 << 20

IndexPairs = tuple[np.ndarray, np.ndarray]


class FrequencyTrie:
    """One letter-count trie per shard. Words must be non-empty and are identified by index."""

    def __init__(self, words: pa.Array, shards: np.ndarray):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        self._letters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )

        counts = self._group_counts()
        self._order = np.lexsort((*counts.T[::-1], shards))
        self._radix = counts.max() + 2
        roots, nodes = np.unique(shards[self._order], return_inverse=True)
        self._roots = np.arange(len(roots))
        self._levels = []
        for count in counts[self._order].T:
            edges = nodes * self._radix + count
            is_first = np.diff(edges, prepend=-1) != 0
            self._levels.append(
                (edges[is_first], lengths_to_offsets(np.bincount(nodes[is_first])))
            )
            nodes = np.cumsum(is_first) - 1
        self._leaves = lengths_to_offsets(np.bincount(nodes))

    def near_pairs(self, is_query: np.ndarray) -> Iterator[IndexPairs]:
        """Yield each same-shard pair within edit distance 1 once.

        The first word of a pair is a query word and is no longer than the second.
        """
        for left, right in self.candidates(is_query):
            is_match = self._within_one_edit(left, right)
            yield left[is_match], right[is_match]

    def candidates(self, is_query: np.ndarray) -> Iterator[IndexPairs]:
        """Yield candidate word pairs from matching leaves, in batches bounded by letter count."""
        for nodes, targets in self._search(0, self._roots, self._roots, _EDIT_BUDGET):
            sizes = self._leaves[nodes + 1] - self._leaves[nodes]
            idx = concat_ranges(self._leaves[nodes], sizes)
            targets = np.repeat(targets, sizes)
            left = self._order[idx]
            starts = np.maximum(self._leaves[targets], idx + 1)
            pair_counts = (self._leaves[targets + 1] - starts) * is_query[left]
            batch_ids = (
                np.cumsum(pair_counts * self.lengths[left]) // _LETTERS_PER_BATCH
            )
            for batch in np.split(
                np.arange(len(left)), np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                right = self._order[concat_ranges(starts[batch], pair_counts[batch])]
                yield np.repeat(left[batch], pair_counts[batch]), right

    def _search(
        self,
        level: int,
        nodes: np.ndarray,
        targets: np.ndarray,
        budget: tuple[int, ...],
    ) -> Iterator[IndexPairs]:
        """Pair leaves under `nodes` with the leaves under `targets` reachable within `budget`."""
        if level == len(self._levels):
            yield nodes, targets
            return
        edges, children = self._levels[level]
        fan_out = children[nodes + 1] - children[nodes]
        nodes = concat_ranges(children[nodes], fan_out)
        exact_edges = (
            np.repeat(targets, fan_out) * self._radix + edges[nodes] % self._radix
        )
        for cost, delta in enumerate((0, *budget[:1])):
            targets = np.searchsorted(edges, exact_edges + delta)
            exists = edges.take(targets, mode="clip") == exact_edges + delta
            if exists.any():
                yield from self._search(
                    level + 1, nodes[exists], targets[exists], budget[cost:]
                )

    def _group_counts(self) -> np.ndarray:
        """Count each word's letters per group.

        Letters are grouped round-robin by frequency, so common letters help distinguish words.
        """
        ranks = np.argsort(np.argsort(-np.bincount(self._letters), kind="stable"))
        word_ids = np.repeat(np.arange(len(self.lengths)), self.lengths)
        bins = word_ids * LETTER_GROUPS + ranks[self._letters] % LETTER_GROUPS
        counts = np.bincount(bins, minlength=len(self.lengths) * LETTER_GROUPS)
        return counts.reshape(-1, LETTER_GROUPS)

    def _within_one_edit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that the common prefix and suffix cover all but at most one letter of `right`."""
        lengths = self.lengths[left]
        length_diff = self.lengths[right] - lengths
        offsets = lengths_to_offsets(lengths)[:-1]
        left_letters = self._letters[concat_ranges(self._starts[left], lengths)]
        idx = concat_ranges(self._starts[right], lengths)
        prefix_mismatch = left_letters != self._letters[idx]
        suffix_mismatch = (
            left_letters != self._letters[idx + np.repeat(length_diff, lengths)]
        )
        first = np.minimum.reduceat(
            np.where(prefix_mismatch, idx, len(self._letters)), offsets
        )
        last = np.maximum.reduceat(np.where(suffix_mismatch, idx, -1), offsets)
        return last + length_diff <= first

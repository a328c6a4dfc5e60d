"""Find similar pairs within one tile of the Jaccard join, a bounded collection of token sets.

Sets are joined on prefix tokens, and candidates are pruned with the length, positional and suffix
filters of Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW
2008. A pair may match on several tokens and in several tiles. It is verified exactly once, where it
matches on its rarest common token.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sum,
)

# Number of parts the suffix filter splits each suffix into.
_SUFFIX_PARTS = 4


class Tile:
    """Token sets indexed in order of size, then ``node``, with the following columns.

    ``n_shingles``, ``shared``
        The set's size, and its tokens in ascending order, excluding those unique to the set.
    ``indexed``, ``probing``
        Positions in ``shared`` that this tile uses as join keys when the set is the smaller and
        the larger of a pair, respectively.
    """

    def __init__(self, sets: pa.Table, percent: int):
        self.sets = sets.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
        self._percent = percent
        self._sizes = self.sets["n_shingles"].to_numpy()
        tokens, offsets = self._runs("shared")
        self._starts = offsets[:-1]
        self._ends = offsets[1:]
        self._owners = offsets_to_parent_indices(offsets)
        unique_tokens, self._ranks = np.unique(tokens, return_inverse=True)
        self._searchable = self._owners << 32 | self._ranks
        self._marked = np.zeros(len(unique_tokens), bool)

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(probe, matches)`` indices for each set that is similar to earlier sets."""
        for probe, probe_pos, candidate_pos in self._candidates():
            candidates = self._owners[candidate_pos]
            sizes = self._sizes[candidates]
            min_overlap = -(
                -self._percent * (sizes + self._sizes[probe]) // (100 + self._percent)
            )
            length_mask = 100 * sizes >= self._percent * self._sizes[probe]
            max_overlap = np.minimum(
                self._ends[probe] - probe_pos, self._ends[candidates] - candidate_pos
            )
            positional_mask = max_overlap >= min_overlap
            pairs = np.stack([probe_pos, candidate_pos, min_overlap])[
                :, length_mask & positional_mask
            ]
            if pairs.size:
                pairs = pairs[:, self._suffix_bound(probe, *pairs[:2]) >= pairs[2]]
                matches = self._verify(probe, *pairs[1:])
                if len(matches):
                    yield probe, matches

    def _runs(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        lists = self.sets[column].combine_chunks()
        return lists.flatten().to_numpy(), lengths_to_offsets(
            lists.value_lengths().to_numpy()
        )

    def _places(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        positions, offsets = self._runs(column)
        return positions + np.repeat(self._starts, np.diff(offsets)), offsets

    def _candidates(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe set and, per earlier set, the first joined token's position in both."""
        indexed_pos = self._places("indexed")[0]
        postings = self._ranks[indexed_pos] << 32 | self._owners[indexed_pos]
        sort_indices = np.argsort(postings)
        indexed_pos = indexed_pos[sort_indices]
        postings = postings[sort_indices]

        probe_pos, offsets = self._places("probing")
        token_keys = self._ranks[probe_pos] << 32
        starts = np.searchsorted(postings, token_keys)
        counts = (
            np.searchsorted(postings, token_keys | self._owners[probe_pos]) - starts
        )
        for probe in np.flatnonzero(segment_sum(counts, offsets)):
            span = slice(offsets[probe], offsets[probe + 1])
            candidate_pos = indexed_pos[concat_ranges(starts[span], counts[span])]
            first_match = np.unique(self._owners[candidate_pos], return_index=True)[1]
            yield probe, np.repeat(probe_pos[span], counts[span])[
                first_match
            ], candidate_pos[first_match]

    def _suffix_bound(
        self, probe: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each pair's overlap from the given positions onward.

        Both suffixes are split at the same tokens, and the shorter side bounds each part's overlap.
        """
        candidates = self._owners[candidate_pos]
        steps = np.arange(_SUFFIX_PARTS + 1)[:, None]
        probe_splits = (
            probe_pos + (self._ends[probe] - probe_pos) * steps // _SUFFIX_PARTS
        )
        inner_splits = np.searchsorted(
            self._searchable, candidates << 32 | self._ranks[probe_splits[1:-1]]
        )
        candidate_splits = np.vstack(
            [candidate_pos, inner_splits, self._ends[candidates]]
        )
        return np.minimum(
            np.diff(probe_splits, axis=0), np.diff(candidate_splits, axis=0)
        ).sum(axis=0)

    def _verify(
        self, probe: int, candidate_pos: np.ndarray, min_overlap: np.ndarray
    ) -> np.ndarray:
        """Return the sets that meet ``min_overlap`` and share no token before ``candidate_pos``."""
        tokens = self._ranks[self._starts[probe] : self._ends[probe]]
        self._marked[tokens] = True
        candidates = self._owners[candidate_pos]
        is_first_match = (
            self._count_marked(self._starts[candidates], candidate_pos) == 0
        )
        candidates = candidates[is_first_match]
        overlap = self._count_marked(
            candidate_pos[is_first_match], self._ends[candidates]
        )
        self._marked[tokens] = False
        return candidates[overlap >= min_overlap[is_first_match]]

    def _count_marked(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        is_marked = self._marked[self._ranks[concat_ranges(starts, ends - starts)]]
        return segment_sum(is_marked, lengths_to_offsets(ends - starts))


def link_tile(sets: pa.Table, percent: int) -> pa.Table:
    """Aggregate a tile's similar pairs into one row per linked set, regardless of the pair count.

    ``root`` is the ``node`` that represents the set's connected component within the tile.
    ``links`` counts the documents linked to the set, where each set counts as ``copies`` documents.
    """
    tile = Tile(sets, percent)
    nodes = tile.sets["node"].to_numpy()
    copies = tile.sets["copies"].to_numpy()
    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for probe, matches in tile.links():
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
        merged_roots = np.unique(np.append(roots[matches], roots[probe]))
        roots[np.isin(roots, merged_roots[1:])] = merged_roots[0]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )

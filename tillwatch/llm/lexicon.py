"""Fuzzy matching against a lexicon, using Levenshtein automata intersected with a trie.

Each state of the product automaton is the set of trie nodes reachable from the input so far, each
with its minimum edit distance. States and transitions are built lazily and cached. Once they are
cached, matching takes one lookup per character regardless of lexicon size, and most words reach
the dead state within a few characters.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

_MAX_STATES = 50_000


class FuzzyMatch(NamedTuple):
    """A matched term and its Levenshtein distance from the input word."""

    edits: int
    term: str


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 below five characters, 1 below nine, otherwise 2."""
    return (len(term) >= 5) + (len(term) >= 9)


@dataclass(slots=True, eq=False)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    term: str | None = None
    # Maximum edit distance allowed by any term at or below this node.
    budget: int = 0


@dataclass(slots=True, eq=False)
class _State:
    reached: dict[_Node, int]
    match: FuzzyMatch | None
    following: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    """Finds the closest term to a word, within the edit distance allowed for the term's length."""

    def __init__(self, terms: Iterable[str]):
        self._root = _Node()
        for term in terms:
            path = [self._root]
            for character in term:
                path.append(path[-1].children.setdefault(character, _Node()))
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, allowed_edits(term))
        self._forget_states()

    def match(self, word: str) -> FuzzyMatch | None:
        """Return the closest term within its edit limit, or None. Ties break lexicographically."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for character in word:
            state = state.following.get(character) or self._step(state, character)
            if not state.reached:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(self._root, 0)])

    def _step(self, state: _State, character: str) -> _State:
        frontier = []
        for node, edits in state.reached.items():
            if character in node.children:
                frontier.append((node.children[character], edits))
            if edits < node.budget:
                frontier += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
        state.following[character] = self._state(frontier)
        return state.following[character]

    def _state(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Get or create the state for these nodes and their descendants, at one edit per level."""
        distances = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < distances.get(node, node.budget + 1):
                distances[node] = edits
                if edits < node.budget:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(distances.items())
        if key not in self._states:
            candidates = [
                FuzzyMatch(edits, node.term)
                for node, edits in distances.items()
                if node.term
            ]
            matches = [
                match
                for match in candidates
                if match.edits <= allowed_edits(match.term)
            ]
            self._states[key] = _State(distances, min(matches, default=None))
        return self._states[key]

"""Streaming Viterbi segmentation of text into vocabulary pieces.

A *boundary* is a lattice node: a position between characters and the best path ending there. It
stays active only while the text after it is a proper prefix of a piece, so the active window is
bounded by the maximum piece length. Once all active paths converge on one boundary, later input
cannot change the pieces before it, so they are emitted and released from memory.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

# SentencePiece's penalty for an out-of-vocabulary character, relative to the lowest piece score.
_UNKNOWN_PENALTY = 10.0

_PAIR_CACHE_SIZE = 2**18


@dataclass(slots=True, eq=False)
class _Boundary:
    position: int
    score: float
    piece: str
    previous: "_Boundary | None"


class Segmenter:
    """Finds the best segmentation of a text into the pieces in ``scores``.

    For a unigram model, scores are log-probabilities and the best path maximizes their sum. For a
    BPE model (``merged=True``), scores are merge priorities. The BPE encoding is the unique path on
    which re-encoding any two adjacent pieces gives the same pair (Berglund and van der Merwe,
    "Formalizing BPE tokenization", 2023), so only those transitions are allowed, at zero cost.
    """

    def __init__(self, scores: Mapping[str, float], merged: bool):
        self._scores = scores
        self._gains = dict.fromkeys(scores, 0.0) if merged else scores
        self._unknown_gain = min(self._gains.values(), default=0.0) - _UNKNOWN_PENALTY
        self._growing = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._may_follow = self._stay_apart if merged else _always_true
        self._known_pairs: dict[tuple[str, str], bool] = {}

    def stream(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces once they are final. Each unknown character becomes its own piece."""
        piece_scores = self._gains
        prefixes = self._growing
        is_valid_transition = self._may_follow
        best = committed = _Boundary(0, 0.0, "", None)
        window, next_check = [("", best)], 0
        for position, character in enumerate(characters, 1):
            active_paths, best = [], None
            for text, start in window:
                text += character
                if text in prefixes:
                    active_paths.append((text, start))
                if text in piece_scores or len(text) == 1:
                    score = start.score + piece_scores.get(text, self._unknown_gain)
                    if (not best or score > best.score) and is_valid_transition(
                        start.piece, text
                    ):
                        best = _Boundary(position, score, text, start)
            window = [*active_paths, ("", best)]
            if window[0][1] is not committed and position >= next_check:
                convergence_point = _find_convergence_point(window)
                if convergence_point is not committed:
                    yield from _commit(convergence_point)
                    committed = convergence_point
                # Check less often the longer paths take to converge, to keep the runtime linear.
                next_check = position + (position - committed.position) // 16
        yield from _commit(best)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE-encoding ``left + right`` reproduces exactly these pieces."""
        is_valid = self._known_pairs.get((left, right))
        if is_valid is None:
            if len(self._known_pairs) >= _PAIR_CACHE_SIZE:
                self._known_pairs.clear()
            is_valid = self._merge(left + right) == ([left, right] if left else [right])
            self._known_pairs[left, right] = is_valid
        return is_valid

    def _merge(self, text: str) -> list[str]:
        symbols = list(text)
        while merges := [
            (-self._scores[first + second], index)
            for index, (first, second) in enumerate(pairwise(symbols))
            if first + second in self._scores
        ]:
            index = min(merges)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols


def _always_true(_left: str, _right: str) -> bool:
    return True


def _find_convergence_point(window: list[tuple[str, _Boundary]]) -> _Boundary:
    """Return the latest boundary shared by all active paths (their lowest common ancestor)."""
    ancestor = window[0][1]
    for _, boundary in window:
        while boundary is not ancestor:
            if boundary.position > ancestor.position:
                boundary = boundary.previous
            else:
                ancestor = ancestor.previous
    return ancestor


def _commit(end: _Boundary) -> Iterator[str]:
    """Return the pieces from the last commit to ``end``, and clear the backpointer of ``end``."""
    pieces, boundary = [], end
    while boundary.previous:
        pieces.append(boundary.piece)
        boundary = boundary.previous
    end.previous = None
    return reversed(pieces)

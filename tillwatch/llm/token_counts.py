"""Count WordPiece tokens in linear time without materialising them.

Words are tokenised by greedy longest-match-first search. A naive implementation rescans characters
after each piece. Here the vocabulary is a trie in which each node stores what to do on a mismatch:
the number of pieces to emit (*failure pops*) and the node at which to resume matching the remaining
suffix (*failure link*). Based on Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece
tokenization", EMNLP 2021.
"""

from collections import deque
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.sentence_pieces import PieceVocabulary
from tillwatch.llm.tasks import (
    make_arrow_udf,
    document_id,
    struct_column,
    sanitized_text,
)
from tillwatch.llm.tokens import ENCODING_SLICE_BYTES
from tillwatch.llm.words import WordCache, Words

# Trie roots for word-initial and continuation pieces, and the sentinel for a missing failure link.
_WORD_START, _INSIDE, _NOWHERE = 0, 1, -1

_COUNTS_SCHEMA = "n_words long, n_tokens long, n_unknown_words long"


class PieceCounter:
    """A longest-match automaton built from ``initial`` and ``continuation`` pieces.

    An empty initial piece, if present, represents a standalone word-boundary token.
    """

    def __init__(self, initial: Iterable[str], continuation: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial}
        terminal_nodes |= {
            self._insert(_INSIDE, piece) for piece in continuation if piece
        }
        self._failure = [_NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)
        for node in terminal_nodes:
            self._failure[node], self._popped[node] = _INSIDE, 1
        # All failure links point into the continuation trie, so its links must be built first.
        for root in (_INSIDE, _WORD_START):
            self._link(root, terminal_nodes)

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> "PieceCounter":
        """Build a counter from a WordPiece vocabulary, where ``prefix`` marks continuations."""
        pieces = [piece for piece in pieces if piece]
        continuation = [
            piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(prefix)], continuation
        )

    @classmethod
    def from_sentence_pieces(cls, path: str) -> "PieceCounter":
        """Build a counter from a SentencePiece model, where initial pieces start with a space."""
        pieces = PieceVocabulary(path).ids
        initial = [piece[1:] for piece in pieces if piece.startswith(" ")]
        return cls(initial, [piece for piece in pieces if not piece.startswith(" ")])

    def count(self, word: str) -> int:
        """Return the word's greedy token count, or 0 if any part of it matches no piece."""
        children = self._children
        failure_links = self._failure
        failure_pops = self._popped
        node, total = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                node, total = failure_links[node], total + failure_pops[node]
                if node == _NOWHERE:
                    return 0
            node = children[node][character]
        while node not in (_INSIDE, _NOWHERE):
            node, total = failure_links[node], total + failure_pops[node]
        return total if node == _INSIDE else 0

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Count the words, tokens and unknown words in each text."""
        words = Words.of(texts)
        counts = self._word_counts(words.distinct).to_numpy()
        return struct_column(
            n_words=words.counts,
            n_tokens=words.total(np.maximum(counts, 1)),
            n_unknown_words=words.total(counts == 0),
        )

    @cached_property
    def _word_counts(self) -> WordCache:
        return WordCache.of(self.count, pa.int32(), max_bytes=2**23)

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node

    def _link(self, root: int, terminal_nodes: set[int]) -> None:
        queue = deque([root])
        while queue:
            parent = queue.popleft()
            for character, child in self._children[parent].items():
                queue.append(child)
                if child in terminal_nodes:
                    continue
                node = self._failure[parent]
                n_pops = self._popped[parent]
                while node != _NOWHERE and character not in self._children[node]:
                    node, n_pops = self._failure[node], n_pops + self._popped[node]
                if node != _NOWHERE:
                    self._failure[child] = self._children[node][character]
                    self._popped[child] = n_pops


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown_words``.

    Words are split on whitespace and may be of any length. A word that cannot be tokenised counts
    as a single unknown token. All three counts are zero for a text with no words.
    """
    count_udf = make_arrow_udf(
        docs.sparkSession, counter.count_texts, _COUNTS_SCHEMA, ENCODING_SLICE_BYTES
    )
    counts = docs.select(document_id(), count_udf(sanitized_text()).alias("found"))
    return counts.select("doc_id", "found.*")

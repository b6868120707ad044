"""Linear-time WordPiece token counting that does not materialize the tokens.

This is the LinMaxMatch automaton of Song et al., "Fast WordPiece Tokenization" (2021), with each
list of failure pops replaced by its length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from bomcast.llm.batches import TokenizedChunk, select_id_and_text, map_chunks
from bomcast.llm.vocabularies import CONTINUATION_PREFIX

# All ASCII symbols and Unicode category P. Each of these characters counts as a separate word.
_PUNCTUATION = r"!-/:-@\[-`{-~\p{P}"
_WORD_RE = regex.compile(f"[^{_PUNCTUATION}]+|.", regex.DOTALL)

_WORD_START, _INSIDE_WORD, _NO_MATCH = 0, 1, -1
# Together these limits bound task memory, even for scripts written without spaces.
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_CHARS = 64


class LongestMatchAutomaton:
    """A trie with two roots, one for word-initial pieces and one for continuation pieces.

    When the next character has no transition, greedy matching emits ``pops[node]`` pieces from the
    consumed text and resumes at the failure link ``fail[node]``. No character is read twice.
    """

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self.fail = [_NO_MATCH] * len(self.children)
        self.pops = [0] * len(self.children)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for char, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.fail[node], self.pops[node] = _INSIDE_WORD, 1
                    continue
                fail_node = self.fail[parent]
                num_pops = self.pops[parent]
                while fail_node != _NO_MATCH and char not in self.children[fail_node]:
                    fail_node, num_pops = (
                        self.fail[fail_node],
                        num_pops + self.pops[fail_node],
                    )
                if fail_node != _NO_MATCH:
                    self.fail[node], self.pops[node] = (
                        self.children[fail_node][char],
                        num_pops,
                    )

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self.children[node].setdefault(char, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        children = self.children
        fail = self.fail
        pops = self.pops
        node, num_pieces = _WORD_START, 0
        for char in word:
            while char not in children[node]:
                node, num_pieces = fail[node], num_pieces + pops[node]
                if node == _NO_MATCH:
                    return 0
            node = children[node][char]
        while node > _INSIDE_WORD:
            node, num_pieces = fail[node], num_pieces + pops[node]
        return 0 if node == _NO_MATCH else num_pieces


class _TokenCounter:
    """Counts tokens per chunk. Building the automaton per task is cheaper than serializing it."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self.vocabulary = list(vocabulary)
        self.known: dict[str, tuple[int, int, int]] = {}

    @cached_property
    def automaton(self) -> LongestMatchAutomaton:
        return LongestMatchAutomaton(self.vocabulary)

    def _learn(self, segment: str) -> tuple[int, int, int]:
        """Count words, tokens and unknown words in a whitespace-free segment; cache if short."""
        piece_counts = list(
            map(
                self.automaton.count,
                [segment] if segment.isalnum() else _WORD_RE.findall(segment),
            )
        )
        num_unknown = piece_counts.count(0)
        stats = len(piece_counts), sum(piece_counts) + num_unknown, num_unknown
        if len(segment) <= _MAX_CACHED_WORD_CHARS:
            self.known[segment] = stats
        return stats

    def __call__(self, ids: pa.Array, texts: pa.Array) -> list:
        if len(self.known) > _MAX_CACHED_WORDS:
            self.known.clear()
        segments = TokenizedChunk.of(pc.utf8_split_whitespace(texts))
        distinct = segments.distinct.to_numpy(zero_copy_only=False)
        stats = np.array(
            [self.known.get(segment) or self._learn(segment) for segment in distinct]
        )
        totals = (
            np.bincount(segments.row, counts[segments.code], len(ids))
            for counts in stats.T
        )
        return [ids, *(total.astype(np.int64) for total in totals)]


def count_tokens(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return doc_id, n_words, n_tokens and n_unknown for each input row, without a shuffle.

    Text is split on whitespace, and each punctuation mark is a word. Case is preserved and word
    length is unlimited. A word that greedy longest matching cannot tokenize counts as one unknown
    token. Null or blank text gives zero counts; null and duplicate ids are passed through.
    """
    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_chunks(
        select_id_and_text(documents), _TokenCounter(vocabulary), schema, 4 * 2**20
    )

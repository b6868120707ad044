"""Lattice of all SentencePiece segmentations of a chunk of texts, with transition probabilities.

A text is split into words at every boundary that no piece can span, such as before a space or
between most Chinese characters. Its lattice is then a chain of word lattices, built only once per
distinct word in the chunk. A node is a byte position within such a word.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bomcast.llm.batches import lengths_to_offsets, positions_within_runs, splitmix64
from bomcast.llm.vocabularies import (
    SPACE_MARKER,
    load_sentencepiece_model,
    text_piece_ids,
)

WORD_END = 0

# UTF-8 sequence length indexed by leading byte; 0 for continuation bytes.
_UTF8_SEQUENCE_LENGTHS = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16]).astype(
    np.int8
)


class PieceModel:
    """Unigram distribution over the pieces of a SentencePiece model with byte fallback.

    A unigram model provides its own probabilities. A BPE model only ranks its pieces, so their
    probabilities are derived from Zipf's law. Texts are encoded as is, without normalization.
    """

    def __init__(self, path: str | None = None) -> None:
        model = load_sentencepiece_model(path)
        self.text_ids = text_piece_ids(model)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.prefix = b" " if model.normalize("a").startswith(SPACE_MARKER) else b""
        self.surfaces = [b""] * len(model)
        for piece_id, piece in zip(self.text_ids, model.id_to_piece(self.text_ids)):
            self.surfaces[piece_id] = piece.replace(SPACE_MARKER, " ").encode()
        if model.unk_id() in self.byte_ids:
            raise ValueError("the model must have byte fallback")
        # Whether two bytes can be adjacent within a piece or a character.
        self.bound = np.tile(_UTF8_SEQUENCE_LENGTHS == 0, (256, 1))
        for pair in {pair for surface in self.surfaces for pair in pairwise(surface)}:
            self.bound[pair] = True
        for byte, piece_id in enumerate(self.byte_ids):
            self.surfaces[piece_id] = bytes([byte])
        scores = np.array(model.get_score(self.text_ids), np.float64)
        if np.all(scores == scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
            scores -= np.logaddexp.reduce(scores)
        self.scores = np.full(len(model), scores.min())
        self.scores[self.text_ids] = scores

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte trie of the pieces: a transition table and the piece id per state (-1 if none).

        The table maps ``256 * state + byte`` to the next state, or to 0 if there is none.
        """
        next_state: dict[int, int] = {}
        terminal_states = []
        for piece_id in self.text_ids:
            state = 0
            for byte in self.surfaces[piece_id]:
                state = next_state.setdefault(256 * state + byte, len(next_state) + 1)
            terminal_states.append(state)
        transitions = np.zeros(
            256 * (len(next_state) + 1), np.min_scalar_type(len(next_state))
        )
        transitions[list(next_state)] = list(next_state.values())
        piece_by_state = np.full(len(next_state) + 1, -1, np.int32)
        piece_by_state[terminal_states] = self.text_ids
        return transitions, piece_by_state

    @cached_property
    def _surface_column(self) -> pa.Array:
        return pa.array(self.surfaces, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of piece ids to text, skipping control, null and unknown ids."""
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces)))
        surfaces = self._surface_column.take(pc.if_else(in_vocab, ids, None)).fill_null(
            b""
        )
        _, offsets, data = surfaces.buffers()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        bounds = np.frombuffer(offsets, np.int32, len(surfaces) + 1)[
            lengths_to_offsets(lengths)
        ]
        raw_texts = (data[start:end].to_pybytes() for start, end in pairwise(bounds))
        return [
            text.removeprefix(self.prefix).decode(errors="replace")
            for text in raw_texts
        ]


class Lattice:
    """Segmentation lattice with edges stored in compressed sparse row (CSR) layout.

    The outgoing edges of node n are ``first[n]:first[n + 1]``, longest piece first. Each edge has a
    ``piece``, a ``length`` in bytes and a ``target`` node. ``log_chance`` is the log-probability of
    taking the edge given its source node, where a segmentation's probability is proportional to
    the product of its piece probabilities raised to the power ``alpha``.
    """

    def __init__(self, model: PieceModel, texts: list[bytes], alpha: float) -> None:
        texts = [text and model.prefix + text for text in texts]
        self.text_start = lengths_to_offsets(np.array(list(map(len, texts))))
        words = self._cut_words(model, b"".join(texts))
        lengths = pc.binary_length(words.dictionary).to_numpy()

        # Number nodes by level (bytes remaining in the word) so that each level is contiguous.
        by_length = np.argsort(-lengths)
        level_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        level_offsets = np.append(WORD_END, 1 + lengths_to_offsets(level_sizes))
        remaining = np.repeat(
            np.arange(1, len(level_sizes) + 1, dtype=np.int32), level_sizes
        )
        rank = positions_within_runs(level_sizes).astype(np.int32)
        self.word_node = (level_offsets[lengths] + np.argsort(by_length))[
            words.indices.to_numpy()
        ]

        data = np.frombuffer(words.dictionary.buffers()[2] or b"", np.uint8)
        self._find_edges(
            model,
            data,
            lengths_to_offsets(lengths)[1:][by_length][rank] - remaining,
            remaining,
        )
        out_degree = np.diff(self.first)[1:]
        target_level = np.repeat(remaining, out_degree) - self.length
        self.target = level_offsets.astype(np.int32)[target_level] + np.repeat(
            rank, out_degree
        )
        self.target[target_level == 0] = WORD_END
        self._weigh_edges((alpha * model.scores)[self.piece], level_offsets[1:])

    def _cut_words(self, model: PieceModel, joined: bytes) -> pa.DictionaryArray:
        data = np.frombuffer(joined, np.uint8)
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[1:-1] = ~model.bound[data[:-1], data[1:]]
        is_boundary[self.text_start] = True
        offsets = np.flatnonzero(is_boundary)
        self.word_start = offsets[:-1]
        self.first_word = np.searchsorted(offsets, self.text_start)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return words.dictionary_encode()

    def _find_edges(
        self,
        model: PieceModel,
        data: np.ndarray,
        positions: np.ndarray,
        remaining: np.ndarray,
    ) -> None:
        """Traverse the trie from all nodes at once, with byte fallback for unknown characters."""
        transitions, piece_by_state = model.trie
        char_lengths = _UTF8_SEQUENCE_LENGTHS[data[positions]]
        needs_fallback = np.ones(len(positions), bool)
        nodes = np.arange(len(positions))
        states = np.zeros(len(positions), np.int64)
        matches = []
        while len(nodes):
            length = len(matches) + 1
            states = transitions[256 * states + data[length - 1 :][positions[nodes]]]
            pieces = piece_by_state[states]
            terminal = np.flatnonzero(pieces >= 0)
            sources = nodes[terminal]
            matches.append((sources, pieces[terminal], length))
            needs_fallback[sources[char_lengths[sources] == length]] = False
            active = np.flatnonzero((states != 0) & (remaining[nodes] > length))
            nodes = nodes[active]
            states = states[active].astype(np.int64)
        sources = np.flatnonzero(needs_fallback)
        matches.insert(0, (sources, model.byte_ids[data[positions[sources]]], 1))

        out_degree = np.zeros(len(positions), np.int16)
        for sources, _, _ in matches:
            out_degree[sources] += 1
        self.first = np.append(0, lengths_to_offsets(out_degree))
        self.piece = np.empty(self.first[-1], np.int32)
        self.length = np.empty(self.first[-1], np.int16)
        cursors = self.first[2:].copy()
        for sources, pieces, length in matches:
            cursors[sources] = slots = cursors[sources] - 1
            self.piece[slots], self.length[slots] = pieces, length

    def _weigh_edges(self, scores: np.ndarray, level_offsets: np.ndarray) -> None:
        """Compute edge probabilities with a backward pass over all completions of each word."""
        log_beta = np.zeros(len(self.first) - 1)
        for start, end in pairwise(level_offsets.tolist()):
            edges = slice(self.first[start], self.first[end])
            scores[edges] += log_beta[self.target[edges]]
            edge_offsets = self.first[start:end] - edges.start
            log_beta[start:end] = np.logaddexp.reduceat(scores[edges], edge_offsets)
        scores -= np.repeat(log_beta, np.diff(self.first))
        self.log_chance = scores
        # A node's last edge absorbs the remaining probability mass to guard against rounding error.
        self._share = np.exp(scores)
        self._share[self.first[2:] - 1] = np.inf

    def start_node(self, row: int) -> int:
        """Return the start node of a text, or ``WORD_END`` if the text is empty."""
        start_word, end_word = self.first_word[row : row + 2]
        return self.word_node[start_word] if start_word < end_word else WORD_END

    def source(self, edge: int) -> int:
        """Return the source node of an edge."""
        return self.first.searchsorted(edge, side="right") - 1

    def complete(
        self, consumed: np.ndarray, nodes: np.ndarray, seeds: np.ndarray
    ) -> list[np.ndarray]:
        """Sample each text's remaining edges, resuming from its node after ``consumed`` bytes.

        Traversal is vectorized across words. Each step's random number is derived from the text's
        seed and the step's position in the text, so it is independent of the rest of the chunk.
        """
        resume_at = self.text_start[:-1] + consumed
        word_row = np.repeat(np.arange(len(consumed)), np.diff(self.first_word))
        pending = self.word_start >= resume_at[word_row]
        mid_word = np.flatnonzero(nodes != WORD_END)
        positions = np.append(self.word_start[pending], resume_at[mid_word])
        nodes = np.append(self.word_node[pending], nodes[mid_word])
        keys = (seeds - self.text_start[:-1].view(np.uint64))[
            np.append(word_row[pending], mid_word)
        ]
        sampled_edges = np.full(self.text_start[-1], -1, np.int32)
        while len(positions):
            draws = (splitmix64(keys + positions.view(np.uint64)) >> 11).view(
                np.int64
            ) * 2.0**-53
            edges = self.first[nodes]
            draws -= self._share[edges]
            unresolved = np.flatnonzero(draws >= 0)
            while len(unresolved):
                edges[unresolved] += 1
                draws[unresolved] -= self._share[edges[unresolved]]
                unresolved = unresolved[draws[unresolved] >= 0]
            sampled_edges[positions] = edges
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != WORD_END)
            positions = (positions + self.length[edges])[active]
            nodes = nodes[active]
            keys = keys[active]
        edge_starts = np.flatnonzero(sampled_edges >= 0)
        return np.split(
            sampled_edges[edge_starts],
            np.searchsorted(edge_starts, self.text_start[1:-1]),
        )

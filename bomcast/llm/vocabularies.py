"""Load tokenizer vocabularies on the driver, so executors do not need access to the files."""

from __future__ import annotations

import os
from pathlib import Path

import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
CONTINUATION_PREFIX = "##"


def load_sentencepiece_model(
    path: str | None = None,
) -> sentencepiece.SentencePieceProcessor:
    """Load a SentencePiece model, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def text_piece_ids(model: sentencepiece.SentencePieceProcessor) -> list[int]:
    """Return the ids of text pieces, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in special_checks)
    ]


def load_wordpiece_vocabulary(path: str | None = None) -> list[str]:
    """Load a WordPiece vocabulary, in which continuation pieces are prefixed with ``##``.

    A ``.txt`` file lists one piece per line. For a SentencePiece model, pieces with a leading space
    marker are word-initial, the rest are continuations, and single characters can be both.
    """
    if path and path.endswith(".txt"):
        return Path(path).read_text(encoding="utf-8").split()
    model = load_sentencepiece_model(path)
    pieces = model.id_to_piece(text_piece_ids(model))
    initial_pieces = {piece[1:] for piece in pieces if piece[0] == SPACE_MARKER}
    continuation_pieces = {piece for piece in pieces if piece[0] != SPACE_MARKER}
    initial_pieces |= {piece for piece in continuation_pieces if len(piece) == 1}
    vocabulary = initial_pieces | {
        CONTINUATION_PREFIX + piece for piece in continuation_pieces
    }
    return sorted(piece for piece in vocabulary if piece and SPACE_MARKER not in piece)

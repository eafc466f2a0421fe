"""Load the vocabulary of a public byte-level tokenizer."""

from __future__ import annotations

import base64
import os
from pathlib import Path


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def read_pieces(path: str) -> list[bytes]:
    """Read a rank file (one base64 piece and its id per line) and return the pieces in id order."""
    lines = Path(path).read_bytes().splitlines()
    pieces_by_id = {
        int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)
    }
    pieces = [pieces_by_id[rank] for rank in range(len(pieces_by_id))]
    if sum(len(piece) == 1 for piece in pieces) != 256:
        raise ValueError(f"{path} cannot spell every text: it lacks some single bytes")
    return pieces

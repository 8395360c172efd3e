"""Vocabulary file loading and Unicode-to-byte decoding for byte-level tokenizers."""

import base64
import os
from pathlib import Path

from patronage.errors import ConfigurationError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Visible Latin-1 bytes map to themselves; the rest map to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_CODE_POINT_TO_BYTE = {
    0x100 + offset: byte for offset, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def piece_bytes(piece: str) -> bytes:
    """Decode a JSON vocabulary piece, which uses one visible character per byte, to raw bytes."""
    return piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ConfigurationError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)

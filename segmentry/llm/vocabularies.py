"""Helpers for locating and reading pretrained tokenizer files."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Token ids are stored as contiguous little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"
TOKEN_ID_BYTES = 4


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return str(Path(directory) / filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}

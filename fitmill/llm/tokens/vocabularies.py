"""Locate and read pretrained tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from fitmill.errors import ConfigurationError, InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
MAX_FILE_BYTES = 64 * 2**20


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigurationError(
            f"Name the folder of {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, file_name)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, checking that it is small enough to broadcast. Executors do not need a local copy."""
    try:
        if os.path.getsize(path) > MAX_FILE_BYTES:
            raise InputError(
                f"{path} has over {MAX_FILE_BYTES} bytes, which is too large for a tokenizer"
            )
        return Path(path).read_bytes()
    except OSError as error:
        raise InputError(f"Cannot read {path}: {error}") from error

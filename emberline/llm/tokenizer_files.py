"""Tokenizer file loading. Contents are serialised with tasks, so executors need no local copy."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the file at `path`, or `default_name` under TOKENIZER_DIR if no path is given."""
    if path is not None:
        return Path(path).read_bytes()
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(f"give the tokenizer's path, or set {TOKENIZER_DIR_ENV_VAR}")
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name).read_bytes()

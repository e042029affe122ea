"""Locate public tokenizer files. They are read once on the driver, so executors do not need a copy."""

import os
from pathlib import Path


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``name`` in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))

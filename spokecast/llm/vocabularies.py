"""Load tokenizer vocabulary files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 32 << 20


def read_vocabulary(file: str) -> bytes:
    """Read a vocabulary file on the driver, rejecting files that are too large to broadcast.

    A bare filename is resolved against the directory in the `TOKENIZER_DIR` environment variable.
    """
    path = (
        Path(file)
        if os.sep in file
        else Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
    )
    if not path.is_file():
        raise FileNotFoundError(
            f"no vocabulary at {path}; give a path or set {TOKENIZER_DIR_ENV_VAR}"
        )
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return path.read_bytes()

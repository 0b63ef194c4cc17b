"""Path resolution for tokenizer vocabulary files."""

import os
from pathlib import Path


def resolve_vocabulary_path(file: str | Path) -> Path:
    """Resolve a bare file name against `TOKENIZER_DIR`, and return any other path unchanged.

    Only the driver reads the file; executors receive its contents with their tasks.
    """
    return (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )

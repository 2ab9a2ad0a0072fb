"""Path resolution for tokenizer files."""

import os


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``.

    The file is read on the driver and then broadcast, so executors don't need access to it.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

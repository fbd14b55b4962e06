"""Where the test tables live: ``TEST_DATA_DIR`` (required) holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]

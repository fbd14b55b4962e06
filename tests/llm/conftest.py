"""Fixtures of the corpus tests: the tokenizer definition that ``TOKENIZER_DIR`` holds."""

from __future__ import annotations

import pytest

from logflow.llm.token_files import default_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return default_tokenizer()

"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from lakewarden.llm.bpe import BytePairTokenizer
from lakewarden.llm.queries import TOKENIZER_FILE, load_corpus_tokenizer
from lakewarden.operators import joins


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer() -> BytePairTokenizer:
    return load_corpus_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


@pytest.fixture(params=["broadcast", "salted"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test with broadcast joins, then with the salted joins used for larger tables."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)

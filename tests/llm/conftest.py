import pytest

from pisolake.llm.jobs import TRAINING_TOKENIZER
from pisolake.llm.tokens import TokenizerFile


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile(TRAINING_TOKENIZER)

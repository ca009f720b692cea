import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reportsync.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    SENTENCEPIECE_MODEL_FILE,
    get_tokenizer_path,
)


@pytest.fixture(scope="session")
def tokenizer_path():
    return get_tokenizer_path(BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """A reference encoder that returns the token ids of a full text using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def model_path():
    return get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def sentencepiece(model_path):
    return SentencePieceProcessor(model_file=model_path)

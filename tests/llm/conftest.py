import pytest
from tokenizers import Tokenizer

from tapetone.llm.queries import load_word_tokenization


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that maps text to token IDs with a single tokenizer call."""
    tokenizer = Tokenizer.from_file(load_word_tokenization(0).path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

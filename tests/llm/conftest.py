import pytest
from tokenizers import Tokenizer

from tillhouse.llm.vocabularies import BYTE_BPE_FILE, read_vocabulary


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token ids using the `tokenizers` library."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary(BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

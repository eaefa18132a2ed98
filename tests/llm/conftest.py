import pytest

from rollbook.llm.encoding import Vocabulary
from rollbook.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TOKENIZER)

import pytest
import tokenizers

from tabwright.llm.support import exchange
from tabwright.llm.support.pieces import default_tokenizer_path


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        default_tokenizer_path().removeprefix("file://")
    )


@pytest.fixture
def relayed(monkeypatch):
    """Lower the fan-out so that a small number of shards exercises the multi-hop exchange."""
    monkeypatch.setattr(exchange, "FAN_OUT", 7)

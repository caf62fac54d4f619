import pytest
from tokenizers import Tokenizer

from tests.builders import session_settings
from viewlens.llm.queries import BYTE_BPE_FILE
from viewlens.llm.vocabularies import get_tokenizer_path


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def bpe_path():
    return get_tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def library_ids(bpe_path):
    """Return a function that encodes text to reference token ids using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

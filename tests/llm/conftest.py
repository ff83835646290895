import os

import pytest
from tokenizers import Tokenizer

from tests.llm import texts


@pytest.fixture(scope="session")
def awkward_texts(spark, tmp_path_factory) -> str:
    return texts.write_tables(
        spark, tmp_path_factory.mktemp("awkward_texts"), texts.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def odd_texts(spark, tmp_path_factory) -> str:
    """The edge-case tables with a unique id assigned to each row."""
    tables = {
        name: [(i, *row[1:]) for i, row in enumerate(rows)]
        for name, rows in texts.make_edge_case_tables().items()
    }
    return texts.write_tables(spark, tmp_path_factory.mktemp("odd_texts"), tables)


@pytest.fixture(scope="session")
def no_texts(spark, tmp_path_factory) -> str:
    return texts.write_tables(spark, tmp_path_factory.mktemp("no_texts"), {})


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """A reference encoder that returns the token ids of a full text using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

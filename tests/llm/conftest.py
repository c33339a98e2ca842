import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def documents(spark):
    """Make a documents table from texts, with ids from 0 and columns that operators use inside."""

    def make(texts, langs=None, sources=None):
        rows = [
            (i, text, langs[i] if langs else "en", sources[i] if sources else "web", "x", -1, "y")
            for i, text in enumerate(texts)
        ]
        schema = "doc_id long, text string, lang string, source string, bucket string, class int, score string"
        return spark.createDataFrame(rows, schema)

    return make

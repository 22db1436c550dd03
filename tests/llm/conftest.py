import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a documents table of (doc_id, text) pairs, with clashing extra columns."""
    def make(rows, lang="en", source="web"):
        full = [(i, t, lang, source, len(t or ""), "x", "y") for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, key string, `row` string")
    return make

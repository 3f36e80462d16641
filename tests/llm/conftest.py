import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts or (doc_id, text) pairs, with further columns."""

    def build(rows):
        rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        return spark.createDataFrame(
            [(i, t, "en", "src0", len(t or "")) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long",
        )

    return build

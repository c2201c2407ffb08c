import os

import pytest

from kinnis.llm.tokens import tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture()
def odd_documents(spark):
    """Made-up rows with nulls, empty and repeated texts, and columns named like the operators' own."""
    rows = [(1, "The cat sat on the mat and looked at the old dog.", "en", "a", 1.0, "x"),
            (2, None, None, None, None, None), (3, "", "en", "a", 2.0, "y"), (4, "   \n\t ", "de", None, 0.0, "z"),
            (5, "12 34 !!", None, "b", 0.5, "q"), (6, "word " * 30_000, "en", "b", 0.5, "q"),
            (7, "The cat sat on the mat and looked at the old dog.", "en", "c", 1.0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, size string")


@pytest.fixture()
def no_documents(odd_documents):
    return odd_documents.limit(0)

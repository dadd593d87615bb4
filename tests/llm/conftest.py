import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    """Folder of the tokenizer vocabularies."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, repeated, very long, several scripts."""
    long_run = "x" * 5000
    return [None, "", "  \n\t ", "one", "One", "the same words here again and again", "the same words here again and again",
            "déjà vu – naïve café, 東京 и Москва!!  don't stop; it's 3.14\r\n\r\nend",
            " ".join(f"word{i % 97}, {i}" for i in range(9000)), long_run + " " + long_run, "\x1codd\x1fmarks <|endoftext|> </s>"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Those texts as documents, with a null id and columns named like an operator's own."""
    rows = [(None if i == 3 else i // 2 if i == 7 else i, text, "old", -1, "key") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string, n_tokens int, text_key string")

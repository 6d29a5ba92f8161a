import pytest

from tracelake.llm import common


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return common.table(spark, sf001, "documents").cache()


@pytest.fixture(scope="session")
def texts(documents):
    """Given texts and odd ones made up for the tests."""
    odd = ["", " ", "  a  b ", "\n\n a", "a" * 3000, "é" * 700, "x\x00y\x1cz", "日本語 😀😀 ﬁ", "it's we'll 12345", "▁ <s> </s>", "<|endoftext|> a<|startoftext|>", "ΑΣ ΣΑΣ İ", "a b　c\r\n\td"]
    return [r.text for r in documents.select("text").limit(300).collect() if r.text] + odd

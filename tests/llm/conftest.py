import os

import pytest

# Python workers import the library from the repository as well.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def docs(spark, data_root):
    """The documents of the smallest data folder."""
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """The folder of the vocabulary files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample(sample_data):
    return sample_data / "sf0.01"


@pytest.fixture(scope="session")
def sample_rows(sample):
    """Return the sample documents as ``(doc_id, text, source)`` tuples."""
    table = pq.read_table(
        sample / "documents.parquet", columns=["doc_id", "text", "source"]
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))

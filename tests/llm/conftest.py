from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quotemart.llm.queries import END_ID, TOKENIZER_FILE, default_encoder
from quotemart.llm.tokenizing import vocabulary_path


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    """Return ``(doc_id, text)`` tuples for about 1,000 sample documents."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def encoder(spark):
    return default_encoder(spark)


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that runs ``tokenizers`` on a full text and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents with a further column named like an internal one; the texts are made up."""
    def build(texts):
        pairs = texts if texts and isinstance(texts[0], tuple) else enumerate(texts)
        rows = [(*pair, "x") for pair in pairs]
        return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, text_key1 STRING")
    return build

import os

import pytest
from pyspark.sql import DataFrame

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (text, source) pairs or texts, with ids counting from 0 and a clashing extra column."""
    def make(*texts) -> DataFrame:
        rows = [t if isinstance(t, tuple) else (t, "a") for t in texts]
        return spark.createDataFrame([(k, t, "en", s, len(t or ""), k) for k, (t, s) in enumerate(rows)],
                                     DOCUMENTS + ", count long")
    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]

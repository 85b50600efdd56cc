import os
import tempfile

import pytest

from modsift.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="modsift-tests", extra={
        "spark.sql.shuffle.partitions": "4", "spark.ui.enabled": "false",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="modsift-test-")})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with clashing extra columns."""
    def build(rows, lang="en", source="web"):
        full = [(i, t, lang, source, None if t is None else len(t), "extra", -1) for i, t in rows]
        return spark.createDataFrame(
            full, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, key STRING, n_words INT")
    return build


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

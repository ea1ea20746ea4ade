from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_documents, write_documents
from tests.plans import UNSCALABLE_PLAN_PATTERNS


@pytest.fixture(scope="module", autouse=True)
def arrow_batches_allowed() -> Iterator[None]:
    """Allow Python UDFs, since these operators run vectorized code on the executors. Other plan checks still apply."""
    with pytest.MonkeyPatch.context() as patch:
        patch.delitem(UNSCALABLE_PLAN_PATTERNS, "Python in the data path")
        yield


@pytest.fixture(scope="session")
def corpus(sample_dir: str) -> list[dict]:
    """Return the sample documents followed by edge-case documents."""
    return pq.read_table(
        Path(sample_dir) / "documents.parquet"
    ).to_pylist() + make_edge_case_documents(first_id=10**12)


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory: pytest.TempPathFactory, corpus: list[dict]) -> str:
    return write_documents(tmp_path_factory.mktemp("corpus"), corpus)


@pytest.fixture(scope="session")
def no_corpus_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_documents(tmp_path_factory.mktemp("no_corpus"), [])

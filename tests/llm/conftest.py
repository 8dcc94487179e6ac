import pytest

from kerbside.llm.queries import TOKENIZER
from kerbside.llm.vocabularies import vocabulary_path
from tests.llm import samples


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return vocabulary_path(TOKENIZER)


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return samples.fill_null_texts(
        dict(samples.read_table_rows(sample_dir, "documents", "doc_id", "text"))
    )


@pytest.fixture(params=["odd rows", "no rows"])
def case(request, spark):
    """Return an edge-case or empty documents DataFrame and the expected text for each `doc_id`."""
    if request.param == "no rows":
        return samples.documents(spark, []), {}
    return samples.make_edge_case_documents(spark), samples.fill_null_texts(
        samples.EDGE_CASE_TEXTS
    )

import pytest

from threadtone.llm.queries import read_table


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> list[str]:
    return [
        row["text"]
        for row in read_table(spark, sample_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]

"""Check that the query documentation stays in sync with the code."""

import inspect
import re
from pathlib import Path

from threadtone.queries.catalog import QUERIES


def test_docs_list_every_query_with_its_docstring_summary():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    documented_queries = dict(
        re.findall(r"^### (\w+)\n\n(.+)$", markdown, re.MULTILINE)
    )
    assert documented_queries == {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }

"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadtone.queries import (
    collection,
    discussions,
    ingestion,
    jobs,
    lexicons,
    models,
    networks,
    reviews,
    streams,
    verdicts,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    reviews,
    lexicons,
    ingestion,
    jobs,
    collection,
    verdicts,
    discussions,
    networks,
    streams,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

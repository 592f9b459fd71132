"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sitesift.queries import (
    crawl,
    estimates,
    front_end,
    index,
    link_graph,
    record_files,
    relevance,
    streams,
    structured_search,
    text_search,
)

_MODULES = (
    crawl,
    link_graph,
    record_files,
    index,
    text_search,
    structured_search,
    front_end,
    streams,
    estimates,
    relevance,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }

"""Built-in queries. Each takes a SparkSession and an input directory with one `<name>.parquet` per table.

The input directory is never modified. Queries that persist data write under `out`, which defaults to a new directory
in `spark.checkpoint.dir`. Each module has a matching `<module>_sql` with DuckDB reference queries for the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "imports",
    "events",
    "galleries",
    "upkeep",
    "viewer",
    "history",
    "storage",
    "models",
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }

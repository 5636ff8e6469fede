"""Discovery of the library's built-in queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from spokehouse import jobs, reports, streaming


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all reports and end-to-end job functions, keyed by name."""
    return {
        query.__name__: query
        for package in (reports, jobs, streaming)
        for query in _discover_queries(package)
    }


def _discover_queries(package: ModuleType) -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions in a package's modules whose first parameters are ``spark, data_dir``."""
    for module_info in pkgutil.iter_modules(package.__path__):
        module = importlib.import_module(f"{package.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                yield function

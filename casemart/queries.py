"""Discovery of the library's queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from casemart import plans, streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``plans`` and ``streaming`` functions whose first parameters are ``spark, data_dir``."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    queries[name] = function
    return queries

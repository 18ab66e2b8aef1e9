"""Registry of named queries: jobs that run on a directory of stored tables and return a DataFrame."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function that takes ``(spark, data_dir)`` as a CLI query under its own name."""
    _QUERIES[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, sorted by name."""
    for package_name in ("trackmill.plans", "trackmill.streaming"):
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


def writes_output(function: Query) -> bool:
    """Return whether a query writes files or tables, i.e. takes an ``output`` directory as its third argument."""
    return "output" in inspect.signature(function).parameters


def get_reference_sql(function: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if its package has no matching ``.sql`` file."""
    file = (
        resources.files(function.__module__.rpartition(".")[0])
        / f"{function.__name__}.sql"
    )
    return _read_sql(file) if file.is_file() else None


def _read_sql(file: Traversable) -> str:
    """Read a SQL file, recursively expanding ``{{subject/name}}`` to the contents of ``plans/subject/name.sql``."""
    plans_dir = resources.files("trackmill.plans")
    return re.sub(
        r"{{([\w/]+)}}",
        lambda match: _read_sql(plans_dir / f"{match[1]}.sql"),
        file.read_text(encoding="utf-8"),
    )

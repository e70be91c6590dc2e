"""Registry of the built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.queries import (
    audits,
    baskets,
    corrections,
    estimates,
    loads,
    models,
    rankings,
    requests,
    saved_totals,
    stores,
    streams,
    text_reports,
)

_QUERY_MODULES = (
    text_reports,
    saved_totals,
    rankings,
    baskets,
    stores,
    requests,
    loads,
    corrections,
    audits,
    streams,
    estimates,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL that defines a query's expected result, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)

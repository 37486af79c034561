"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tapewick.plans import (
    audits,
    bars,
    dashboard,
    estimates,
    indicators,
    inventory,
    log,
    pairs,
    streams,
    tables,
)

MODULES = (
    dashboard,
    bars,
    pairs,
    indicators,
    estimates,
    audits,
    log,
    inventory,
    tables,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

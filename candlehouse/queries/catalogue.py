"""Discover queries and look them up by name."""

import inspect
from types import ModuleType

from candlehouse.queries import (
    Query,
    archiving,
    audit,
    estimates,
    live,
    market,
    steps,
    upkeep,
)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name and in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return discover_queries(archiving, steps, audit, upkeep, market, live, estimates)

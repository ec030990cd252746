"""Finding the ready-to-run jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from tillframe.jobs import catalogue, layers, layouts, quality, rental, sales

_MODULES = [layers, sales, rental, quality, catalogue, layouts]


def all_jobs() -> dict[str, Callable]:
    """Every public ``job(spark, data_dir)`` function of the job modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found

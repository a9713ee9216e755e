"""Predefined pipelines over a data directory in the standard layout described in ``tables``.

A plan is a function that takes a SparkSession and that directory and returns a DataFrame. Any files
it writes go to scratch space, unless ``run-plan --output`` specifies a directory to persist them in.

Where a plan can be expressed in SQL, a constant next to it holds the reference query in DuckDB's dialect.
That query serves as the plan's specification, and the tests validate the plan's output against it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return a plan's reference SQL query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)

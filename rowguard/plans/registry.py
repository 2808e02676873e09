"""Plan discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from rowguard import plans

Plan = Callable[..., DataFrame]


def _is_plan(value: object) -> bool:
    return inspect.isfunction(value) and inspect.getfullargspec(value).args == [
        "spark",
        "data_dir",
    ]


def all_plans() -> dict[str, Plan]:
    """Return this package's functions with positional parameters `(spark, data_dir)`, by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        plans_by_name.update(
            inspect.getmembers(importlib.import_module(module_info.name), _is_plan)
        )
    return plans_by_name


def sql_of(plan: Plan) -> str | None:
    """Return the DuckDB query equivalent to the plan with default arguments, if one is defined."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)

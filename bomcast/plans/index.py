"""Registry of report functions, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from bomcast.plans import (
    evaluation,
    forecast,
    materials,
    models,
    published,
    recipe_checks,
    recipes,
    sales_checks,
    sketches,
    stock,
)

_MODULES = (
    forecast,
    evaluation,
    published,
    models,
    sales_checks,
    sketches,
    recipes,
    recipe_checks,
    materials,
    stock,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}

"""Registry of job entry points by name, used by the CLI and schedulers."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from signalyard import plans, streaming


def get_job_packages() -> list[ModuleType]:
    """Return the packages that export job entry points through ``__all__``."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return [
        *(importlib.import_module(module_info.name) for module_info in plan_modules),
        streaming,
    ]


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: getattr(package, name)
        for package in get_job_packages()
        for name in package.__all__
    }

"""Discovery of the jobs that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from typing import get_args

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "records",
    "extracts",
    "exports",
    "reports",
    "plans",
    "refresh",
    "analytics",
    "quality",
)

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find all public functions whose first two parameters are ``spark`` and ``source_dir``."""
    modules = (
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (import_module(f"careloom.{name}") for name in JOB_PACKAGES)
        for module_info in iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


def get_accepted_options(job: Job) -> set[str]:
    """Return the names of a job's keyword arguments, including those declared as ``**options``."""
    option_names = set()
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.kind is parameter.VAR_KEYWORD:
            option_names.update(get_args(parameter.annotation)[0].__annotations__)
        else:
            option_names.add(parameter.name)
    return option_names

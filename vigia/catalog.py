"""Job discovery. A job is a public function that takes ``(spark, data_dir, ...)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "forecasting",
    "models",
    "plans",
    "reports",
    "streaming",
    "text",
    "warehouse",
)


def _is_job(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_parameters = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_parameters
        and signature.return_annotation is DataFrame
        and not name.startswith(("_", "read_"))
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs defined in the job packages, keyed by name."""
    packages = [
        import_module(f"vigia.{package_name}") for package_name in _JOB_PACKAGES
    ]
    module_names = [
        info.name
        for package in packages
        for info in iter_modules(package.__path__, f"{package.__name__}.")
    ]
    modules = [import_module(name) for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(name, function)
    }

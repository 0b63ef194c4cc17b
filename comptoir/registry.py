"""Registry of the jobs that run on a data directory, used by the CLI and schedulers."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = (
    "sources",
    "plans.cleaning",
    "plans.star",
    "plans.loading",
    "plans.quality",
    "plans.history",
    "plans.analytics",
    "plans.identity",
    "plans.sketches",
    "plans.models",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return the functions in the `jobs` modules whose first parameters are `spark` and `data_dir`, keyed by name."""
    modules = [
        importlib.import_module(f"comptoir.{package}.jobs") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

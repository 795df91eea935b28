"""Discover the jobs that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "sources", "lake", "ledger", "analytics", "learning", "streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the ``jobs`` modules that require only a SparkSession and directory paths."""
    modules = (import_module(f"postlake.{package}.jobs") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = {
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    }
    has_supported_params = required_params <= {
        "spark",
        "data_dir",
        "output",
        "lake",
        "captures",
    }
    return (
        has_supported_params
        and signature.return_annotation is DataFrame
        and not func.__name__.startswith("_")
    )

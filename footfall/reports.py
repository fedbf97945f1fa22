"""Discovery of the reports that can be run on a dataset by name.

A report is a public function that takes `(spark, sf_dir)` and returns a DataFrame, where `sf_dir`
is the directory of a `footfall.sources.dataset.Dataset`.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("jobs", "dashboard", "quality", "analytics", "audiences", "learning")


def all_reports() -> dict[str, Report]:
    """Return all reports in the library, keyed by function name."""
    reports = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"footfall.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            reports.update(
                get_module_reports(importlib.import_module(module_info.name))
            )
    return reports


def get_module_reports(module: ModuleType) -> dict[str, Report]:
    """Return the reports in a module, keyed by function name."""
    return dict(inspect.getmembers(module, _is_report))


def _is_report(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters) == ["spark", "sf_dir"]

"""Discovering the runnable jobs of the library by name.

A job is a public function of a module in ``quarry.plans`` or
``quarry.streaming.tweets`` whose first two parameters are ``spark`` and
``data_dir``; the ``load_*`` input readers are not jobs.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import quarry.plans

EXTRA_MODULES = ("quarry.streaming.tweets",)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Job name -> function of (spark, data_dir, ...)."""
    names = [f"quarry.plans.{m.name}" for m in pkgutil.iter_modules(quarry.plans.__path__)]
    found: dict[str, Callable[..., DataFrame]] = {}
    for module_name in [*names, *EXTRA_MODULES]:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith(("_", "load_")) or fn.__module__ != module_name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def run(spark: SparkSession, name: str, data_dir: str, **options) -> DataFrame:
    """Run job ``name`` over the tables in ``data_dir``."""
    jobs = catalog()
    if name not in jobs:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(sorted(jobs))}")
    return jobs[name](spark, data_dir, **options)

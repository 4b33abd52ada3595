"""Catalog of the analysis jobs by name, for the command line and the test suite."""

from __future__ import annotations

import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "orderlens.plans.descriptive",
    "orderlens.plans.quality",
    "orderlens.plans.modeling",
    "orderlens.plans.segmentation",
    "orderlens.plans.rules",
    "orderlens.plans.analysis",
)

Job = Callable[[SparkSession, str], DataFrame]


def job(name: str) -> Job:
    """The job function called ``name``."""
    for mod in _MODULES:
        try:
            m = importlib.import_module(mod)
        except ModuleNotFoundError as e:
            if e.name != mod:
                raise
            continue
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == mod:
            return fn
    raise KeyError(name)

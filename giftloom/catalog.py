"""Discovery of the library's queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("jobs", "audits", "analysis", "models", "streaming", "steps")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are ``spark`` and ``data_dir``, by name."""
    queries = {}
    for package in QUERY_PACKAGES:
        parent = importlib.import_module(f"giftloom.{package}")
        for module_info in pkgutil.iter_modules(parent.__path__, f"{parent.__name__}."):
            members = vars(importlib.import_module(module_info.name))
            queries |= {
                name: member
                for name, member in members.items()
                if _is_query(name, member)
            }
    return queries


def _is_query(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]

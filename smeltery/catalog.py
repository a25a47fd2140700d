"""Registry of built-in queries: the public functions in each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from smeltery.dates import as_date

QUERY_PACKAGES = (
    "ingest",
    "plans",
    "quality",
    "incremental",
    "history",
    "analytics",
    "identity",
    "learning",
    "streaming",
)

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the built-in queries by name. Each takes a SparkSession, a data directory and keyword-only parameters."""
    modules = [
        import_module(f"smeltery.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_parameters(query: Query) -> dict[str, object]:
    """Return a query's keyword-only parameters and their defaults."""
    return dict(query.__kwdefaults__ or {})


def parse_parameters(query: Query, raw_params: Mapping[str, str]) -> dict[str, object]:
    """Parse string parameters into the types of their defaults. List values are comma-separated."""
    defaults = get_query_parameters(query)
    unknown = sorted(set(raw_params) - set(defaults))
    if unknown:
        raise ValueError(f"{query.__name__} takes {sorted(defaults)}, not {unknown}")
    return {
        name: _parse_as_type_of(defaults[name], text)
        for name, text in raw_params.items()
    }


def _parse_as_type_of(default: object, text: str) -> object:
    if isinstance(default, tuple):
        return tuple(_parse_as_type_of(default[0], part) for part in text.split(","))
    if isinstance(default, bool):
        if text.lower() not in ("true", "false"):
            raise ValueError(f"{text!r} is neither true nor false")
        return text.lower() == "true"
    return as_date(text) if isinstance(default, date) else type(default)(text)

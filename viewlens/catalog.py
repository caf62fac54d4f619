"""Registry of named queries that run on the archived tables."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from viewlens.periods import Period, day_name, parse_day

QUERY_PACKAGES = (
    "viewing",
    "search",
    "keywords",
    "quality",
    "sketches",
    "models",
    "plans",
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name.

    Every query takes ``(spark, data_dir)``.
    """
    modules = [
        import_module(f"viewlens.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_summary(query: Callable) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def get_description(query: Callable) -> str:
    """Return the query's docstring, followed by its settings and their defaults."""
    settings = [
        f"--set {name}={_as_text(value)}"
        for name, value in _get_defaults(query).items()
    ]
    return "\n".join([inspect.getdoc(query), "", *settings]).rstrip()


def parse_settings(query: Callable, assignments: Iterable[str]) -> dict:
    """Parse ``name=value`` strings into query kwargs, casting each to the type of its default."""
    defaults, kwargs = _get_defaults(query), {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in defaults:
            raise ValueError(f"{query.__name__} has no setting {name!r}")
        kwargs[name] = _parse_setting(text, like=defaults[name])
    return kwargs


def _get_defaults(query: Callable) -> dict:
    parameters = inspect.signature(query).parameters.values()
    return {p.name: p.default for p in parameters if p.default not in (p.empty, None)}


def _as_text(value: object) -> str:
    if isinstance(value, tuple):
        return ",".join(map(_as_text, value))
    return day_name(value) if isinstance(value, date) else str(value)


def _parse_setting(text: str, like: object) -> object:
    if isinstance(like, tuple):
        return tuple(_parse_setting(part, like[0]) for part in text.split(","))
    return {Period: Period.from_text, date: parse_day, int: int}[type(like)](text)

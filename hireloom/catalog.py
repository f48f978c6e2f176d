"""Registry of the library's ``(spark, data_dir)`` query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import date, datetime
from functools import partial
from types import NoneType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hireloom.analytics import queries as analytics
from hireloom.estimates import queries as estimates
from hireloom.learning import queries as learning
from hireloom.plans import queries as plans
from hireloom.quality import queries as quality

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, analytics, quality, estimates, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_PARAMETER_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    NoneType: str,
}


def parameters(name: str) -> dict[str, Any]:
    """Return the query parameters that can be parsed from strings, with their defaults."""
    declared = inspect.signature(QUERIES[name]).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in declared
        if type(parameter.default) in _PARAMETER_PARSERS
    }


def configure_query(name: str, overrides: Iterable[str]) -> Query:
    """Bind parameter overrides such as 'k=10' to a query. Raises ValueError for an unknown name or invalid value."""
    defaults, kwargs = parameters(name), {}
    for override in overrides:
        parameter, _, raw_value = override.partition("=")
        if parameter not in defaults:
            raise ValueError(
                f"{name} has no parameter '{parameter}'; it has: {', '.join(defaults) or 'none'}"
            )
        kwargs[parameter] = _PARAMETER_PARSERS[type(defaults[parameter])](raw_value)
    return partial(QUERIES[name], **kwargs)


def summary(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]

"""Discover the predefined queries and parse their parameters."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from skytally import queries
from skytally.settings import RiskWeights, YearRange

Query = Callable[[SparkSession, str], DataFrame]

_PARAMETER_PARSERS = {
    int: int,
    str: str,
    Iterable[str]: lambda text: text.split(","),
    YearRange: lambda text: YearRange(*map(int, text.split(","))),
    RiskWeights: lambda text: RiskWeights(*map(float, text.split(","))),
}


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions that take ``spark, data_dir`` and return a DataFrame, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if (
                function.__module__ == module_info.name
                and not name.startswith("_")
                and _is_query(function)
            ):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def parse_parameters(query: Query, raw_params: Mapping[str, str]) -> dict:
    """Parse string parameters, such as ``{"years": "2015,2018"}``, into the types that ``query`` expects."""
    _, _, *parameters = inspect.signature(query, eval_str=True).parameters.values()
    parsers = {
        param.name: _PARAMETER_PARSERS[param.annotation]
        for param in parameters
        if param.annotation in _PARAMETER_PARSERS
    }
    if unknown := sorted(raw_params.keys() - parsers.keys()):
        raise ValueError(
            f"{query.__name__} has no parameter {unknown}; it takes {list(parsers)}"
        )
    return {name: parsers[name](text) for name, text in raw_params.items()}


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )

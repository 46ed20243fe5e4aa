"""Discovery of the built-in queries and their reference SQL by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import queries

Query = Callable[[SparkSession, str], DataFrame]

_USES_DIRECTIVE = "-- uses:"


def discover_queries() -> dict[str, Query]:
    return {
        name: function
        for package in _list_query_packages()
        for name, function in inspect.getmembers(
            import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Return self-contained SQL for each query that has a ``.sql`` file.

    A file's ``-- uses:`` directive lists its dependencies, which are inlined as CTEs.
    """
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _list_query_packages()
        for file in resources.files(package).iterdir()
        if file.name.endswith(".sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        directives = [
            line
            for line in sql_by_name[name].splitlines()
            if line.startswith(_USES_DIRECTIVE)
        ]
        direct_deps = [
            dep
            for line in directives
            for dep in line.removeprefix(_USES_DIRECTIVE).split()
        ]
        return list(
            dict.fromkeys(
                cte_name
                for dep in direct_deps
                for cte_name in [*resolve_dependencies(dep), dep]
            )
        )

    def build_sql(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in resolve_dependencies(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {name: build_sql(name) for name in discover_queries() if name in sql_by_name}


def _list_query_packages() -> list[str]:
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return [module.name for module in modules if module.ispkg]

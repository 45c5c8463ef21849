"""Job discovery, and the reference SQL that defines each job's expected result."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib.resources import files

from pyspark.sql import DataFrame

JOB_PACKAGES = ("reelwright.plans", "reelwright.streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job packages whose required parameters are exactly (spark, source_dir)."""
    jobs = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if required == ["spark", "source_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def load_sql_files() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file name without the extension."""
    paths = [
        path for package in JOB_PACKAGES for path in (files(package) / "sql").iterdir()
    ]
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in paths
        if path.name.endswith(".sql")
    }


def build_result_sql(name: str) -> str:
    """Build a single DuckDB query that computes the named result from the source tables.

    SQL files declare dependencies in lines like ``-- uses: a, b``. These become CTEs in topological order.
    """
    sql_by_name = load_sql_files()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        lines = re.findall(r"^-- uses: (.*)$", sql_by_name[current], re.MULTILINE)
        dependencies[current] = [
            dependency for line in lines for dependency in line.split(", ")
        ]
        pending += dependencies[current]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

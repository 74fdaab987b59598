"""Jobs for the cinema chain. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write tables also take ``output_dir``. Pass the same directory to resume from a previous run;
if omitted, the job starts in a new directory under ``spark.checkpoint.dir``.

If a job can be expressed in SQL, ``sql/<job>.sql`` holds the equivalent DuckDB query, and tests compare the results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"
_SHARED_VIEWS_NAME = "shared_views"


def jobs() -> dict[str, Callable]:
    """Return all jobs by name: this package's public functions whose first parameters are ``spark, data_dir``."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def jobs_with_sql() -> list[str]:
    """Return the names of the jobs that have an equivalent SQL query."""
    names = (
        path.name.removesuffix(".sql")
        for path in _SQL_DIR.iterdir()
        if path.name.endswith(".sql")
    )
    return sorted(name for name in names if name != _SHARED_VIEWS_NAME)


def shared_views() -> str:
    """Return the ``with`` clause of shared CTEs that is prepended to every equivalent query."""
    return (_SQL_DIR / f"{_SHARED_VIEWS_NAME}.sql").read_text("utf-8")


def equivalent_sql(job: str) -> str:
    """Return the DuckDB query equivalent to a job. Each input table must be registered as a view of the same name."""
    job_sql = (_SQL_DIR / f"{job}.sql").read_text("utf-8")
    return f"{shared_views()}select * from (\n{job_sql})"

"""Job discovery. A job is a public function whose first two parameters are ``spark`` and ``data_dir``."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "audience",
    "billing",
    "legacy",
    "lifecycle",
    "maintenance",
    "marketing",
    "models",
    "panel",
    "payments",
    "plans",
    "pricing",
    "referrals",
    "sales",
    "streaming",
    "support",
    "traffic",
)


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (import_module(f"subledger.{name}") for name in JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default arguments, or None if there is none."""
    sql_path = Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None

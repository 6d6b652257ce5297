"""Registry of runnable jobs, keyed by name.

A job is a public function in a ``jobs`` module. It takes a SparkSession, a data directory and any
job-specific options, and returns a DataFrame. Jobs that write output take a ``target`` directory,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from reelmart.plans.drilldown import jobs as drilldown
from reelmart.plans.learning import jobs as learning
from reelmart.plans.loading import jobs as loading
from reelmart.plans.network import jobs as network
from reelmart.plans.quality import jobs as quality
from reelmart.plans.reports import jobs as reports
from reelmart.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to ``job`` with its default options, if one exists."""
    path = Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    return named_sql(path.stem) if path.is_file() else None


@cache
def named_sql(name: str) -> str:
    """Load a packaged DuckDB query by name, recursively inlining ``${query_name}`` references."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: named_sql(match[1]),
        path.read_text(encoding="utf-8"),
    )

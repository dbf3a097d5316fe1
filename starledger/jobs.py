"""Job registry and lookup of each job's reference SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from starledger import streaming
from starledger.plans import (
    baskets,
    customers,
    estimates,
    extracts,
    loading,
    models,
    quality,
    reports,
    sales,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    reports,
    extracts,
    loading,
    quality,
    sales,
    customers,
    baskets,
    estimates,
    models,
    streaming,
)

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def equivalent_sql(job: Job) -> str | None:
    """Return the equivalent DuckDB SQL for the job with default arguments, or None if it has none.

    The query is stored next to the job's module as ``<job>.sql``. It favors readability over
    scalability and serves as an independent correctness check.
    """
    if not (package := inspect.getmodule(job).__package__):
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None

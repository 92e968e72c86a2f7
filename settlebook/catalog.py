"""Catalog of the library's tables, queries and reference SQL."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from settlebook import plans, tables
from settlebook.plans.ingest.files import LOADED_PAYMENTS, REJECTED_LINES
from settlebook.plans.maintenance.retention import PURGED_DAYS
from settlebook.plans.migration.replication import APPLIED_POSITIONS, INVALID_CHANGES
from settlebook.plans.migration.transfer import LEGACY_TABLES, MIGRATION_CHECKS
from settlebook.plans.monitoring.watchdog import ALERT_LOG
from settlebook.plans.privacy.erasure import ERASURE_AUDIT
from settlebook.plans.privacy.register import ERASED_SUBJECTS
from settlebook.plans.reconciliation.events import (
    RECONCILIATION_EVENTS,
    RECONCILIATION_SAMPLE,
)
from settlebook.plans.rollups.definitions import (
    ANALYTICS_ROLLUPS,
    FACT_ROLLUPS,
    SKETCH_ROLLUPS,
)
from settlebook.plans.sync.institutions import INSTITUTION_LOOKUP
from settlebook.sources.warehouse import TableSpec
from settlebook.streaming.jobs import STREAM_TABLES

Query = Callable[..., DataFrame]


def all_tables() -> list[TableSpec]:
    """Return the specs of all tables a warehouse can contain."""
    return [
        tables.ACCOUNTS,
        tables.DEAD_LETTERS,
        tables.JOB_RUNS,
        tables.PAYMENT_VERSIONS,
        tables.PAYMENTS,
        tables.SYNC_WATERMARKS,
        ALERT_LOG,
        APPLIED_POSITIONS,
        ERASED_SUBJECTS,
        ERASURE_AUDIT,
        INSTITUTION_LOOKUP,
        LOADED_PAYMENTS,
        MIGRATION_CHECKS,
        PURGED_DAYS,
        RECONCILIATION_EVENTS,
        RECONCILIATION_SAMPLE,
        REJECTED_LINES,
        INVALID_CHANGES,
        *LEGACY_TABLES.values(),
        *(
            rollup.spec
            for rollup in (*FACT_ROLLUPS, *ANALYTICS_ROLLUPS, *SKETCH_ROLLUPS)
        ),
        *STREAM_TABLES,
    ]


def all_queries() -> dict[str, Query]:
    """Discover the public functions in `queries` modules that take `(spark, data_dir, ...)`."""
    packages = [
        info.name for info in pkgutil.iter_modules(plans.__path__, "settlebook.plans.")
    ]
    modules = [
        import_module(f"{name}.queries") for name in (*packages, "settlebook.streaming")
    ]
    return {
        name: function
        for module in modules
        for name, function in public_functions(module).items()
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_of(query: Query) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has no SQL equivalent.

    The SQL is read from the `sql` folder in the query's package. It assumes the UTC time zone and
    omits nondeterministic columns, such as storage sizes.
    """
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_path = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text() if sql_path.is_file() else None

"""Job and table discovery. A job takes a session and a data directory, and is listed in its module's ``__all__``."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from postwharf.sources.journal import Journal, JournalSpec
from postwharf.sources.tables import TableSpec, Warehouse

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "postwharf.plans",
    "postwharf.streaming",
    "postwharf.reports",
    "postwharf.models",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package and module order."""
    return {
        name: getattr(module, name)
        for module in _iter_job_modules()
        for name in getattr(module, "__all__", ())
    }


def register_tables(warehouse: Warehouse) -> None:
    """Register tables written by earlier runs in the session catalog so that they can be queried by name."""
    for module in _iter_job_modules():
        for spec in vars(module).values():
            if isinstance(spec, TableSpec) and warehouse.has(spec.name):
                warehouse.table(spec)
            elif isinstance(spec, JournalSpec) and warehouse.has(spec.name):
                Journal(warehouse, spec).publish()


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)

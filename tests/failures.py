"""Fault injection helpers for simulating mid-job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from postwharf.sources.journal import Journal, JournalSpec
from postwharf.sources.tables import Table, TableSpec


class Outage(Exception):
    """A simulated failure injected by a test."""


@contextmanager
def failing_write(
    spec: TableSpec | JournalSpec, after_writing: bool = False
) -> Iterator[None]:
    """Make writes to the given table fail, either before they start or just after the files are written."""
    target_class, method_name = (
        (Journal, "record") if isinstance(spec, JournalSpec) else (Table, "_write")
    )
    original_write = getattr(target_class, method_name)

    def patched_write(table: Table | Journal, *args, **kwargs):
        if not table.name.endswith(f".`{spec.name}`"):
            return original_write(table, *args, **kwargs)
        if after_writing:
            original_write(table, *args, **kwargs)
        raise Outage(spec.name)

    with patch.object(target_class, method_name, patched_write):
        yield

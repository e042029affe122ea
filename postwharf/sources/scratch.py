"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from postwharf.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch names generated within each active ``temporary_results`` block.
_active_scopes: list[list[str]] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. If unset, only a local session falls back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    temp_folder = tempfile.mkdtemp(prefix="postwharf-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    context.setCheckpointDir(temp_folder)
    return context.getCheckpointDir()


def generate_unique_name(label: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"postwharf_{label}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    name = generate_unique_name(label)
    for scope in _active_scopes[-1:]:
        scope.append(name)
    return files.join(get_shared_folder(spark), name)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the results and temporary warehouses that this process created within the block.

    Jobs return lazy DataFrames, so their data otherwise stays in the shared folder. Consume them within the block.
    """
    _active_scopes.append([])
    try:
        yield
    finally:
        for name in _active_scopes.pop():
            spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
            _delete_folder(spark, files.join(get_shared_folder(spark), name))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back. The table is retained, so it can be returned lazily."""
    return _materialize(rows, new_scratch_path(rows.sparkSession, "result"))


class ScratchSpace:
    """Context manager for temporary tables, such as the intermediate results of an iterative algorithm.

    Tables are written instead of using ``DataFrame.checkpoint`` because they truncate lineage just as well, while
    also giving the optimizer accurate size statistics and allowing column pruning. Each block gets a uniquely
    named folder, which is deleted on exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        _delete_folder(self._spark, self._folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``. The returned DataFrame is valid until the block exits."""
        return _materialize(
            rows, files.join(self._folder, uuid.uuid4().hex), self._spark
        )


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    file_system, path = files.resolve_path(spark, scratch_folder)
    file_system.delete(path, True)


def _materialize(
    rows: DataFrame, folder: str, read_session: SparkSession | None = None
) -> DataFrame:
    rows.write.options(**files.PARQUET_OPTIONS).parquet(folder)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(folder)

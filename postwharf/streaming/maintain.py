"""Shared ``foreachBatch`` helpers for streams that incrementally maintain a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from postwharf.schemas import LONG, struct
from postwharf.sources.journal import Journal, JournalSpec
from postwharf.sources.streams import await_all_terminated, start_foreach_batch
from postwharf.sources.tables import Table, TableSpec, Warehouse

BatchStep = Callable[[DataFrame, int, Warehouse], None]

STREAM_BATCH = struct(stream_batch=LONG)


def maintain_table(
    spec: TableSpec | JournalSpec,
    stream: DataFrame,
    process_batch: BatchStep,
    warehouse: Warehouse | None,
    every: str | None,
) -> DataFrame:
    """Call ``process_batch`` with each micro-batch of ``stream`` and its batch ID, then return the target table.

    Columns that ``process_batch`` ignores are not pruned, so ``stream`` should select only the required ones.
    """
    warehouse = warehouse or Warehouse.fresh(stream.sparkSession)
    checkpoint = warehouse.checkpoint(spec.name)
    await_all_terminated(
        start_foreach_batch(
            stream,
            lambda df, batch_id: process_batch(df, batch_id, warehouse),
            checkpoint,
            every,
        )
    )
    target = (
        Journal(warehouse, spec)
        if isinstance(spec, JournalSpec)
        else warehouse.table(spec)
    )
    return target.read().select(*spec.columns.names)


def append_batch(target: Table, batch_id: int, df: DataFrame) -> None:
    """Append ``df`` to a table partitioned by ``STREAM_BATCH``. A replayed batch overwrites its own partition."""
    target.replace_partitions(
        df.withColumn("stream_batch", lit(batch_id)), [(batch_id,)]
    )

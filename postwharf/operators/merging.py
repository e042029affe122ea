"""Idempotent appends and upserts. Retrying a write, even after a partial failure, produces the same rows."""

from collections.abc import Callable, Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, signum

from postwharf.operators.joins import broadcast_if_small, semi_join, anti_join
from postwharf.sources.scratch import ScratchSpace
from postwharf.sources.tables import Partition, Table


def append_missing(
    table: Table, df: DataFrame, key: Sequence[str] | None = None
) -> set[Partition]:
    """Append the rows of ``df`` that are not yet in their partition, and return the partitions of all input rows.

    Rows are matched on ``key``, which must be unique. Without a key, they are deduplicated and matched on all
    columns. Only the key columns of the affected partitions are read.
    """
    with ScratchSpace(table.spark) as scratch:
        incoming = df.select(*table.schema.names)
        incoming = scratch.keep(incoming if key else incoming.distinct())
        key = key or table.schema.names
        partitions = table.partitions_of(incoming)
        existing = table.read(partitions)
        if existing.inputFiles():
            incoming = anti_join(incoming, semi_join(existing, incoming, key), key)
        if partitions:
            table.append(incoming, partitions)
    return partitions


class MergePlan:
    """A planned upsert into a table that keeps one row per key. The table is not modified until ``apply`` is called.

    ``existing`` holds the table's rows for the keys in ``incoming``, and ``deduplicate`` selects one row per key.
    Incoming rows that are duplicates or are not selected have no effect. Partitions with only inserts get a new
    file; only partitions with deletes are rewritten. ``changes`` holds the rows to insert (``gain`` 1) and to
    delete (``gain`` -1).
    """

    def __init__(
        self,
        table: Table,
        key: Sequence[str],
        existing: DataFrame,
        incoming: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        scratch: ScratchSpace,
    ) -> None:
        columns = table.schema.names
        existing = scratch.keep(existing.select(*columns))
        merged = deduplicate(existing.unionByName(incoming.select(*columns))).select(
            *columns
        )
        signed_rows = merged.withColumn("gain", lit(1)).union(
            existing.withColumn("gain", lit(-1))
        )
        net_changes = signed_rows.groupBy(*columns).agg(
            signum(F.min("gain") + F.max("gain")).alias("gain")
        )
        self.changes = scratch.keep(net_changes.filter("gain != 0"))

        partition_changes = (
            self.changes.select(*table.partition_columns, col("gain") > 0)
            .distinct()
            .collect()
        )
        self._gaining = {tuple(row[:-1]) for row in partition_changes if row[-1]}
        self._losing = {tuple(row[:-1]) for row in partition_changes if not row[-1]}
        self._table = table
        self._place = list(dict.fromkeys([*key, *table.partition_columns]))

    @property
    def partitions(self) -> set[Partition]:
        """The partitions modified by the merge."""
        return self._gaining | self._losing

    @cached_property
    def emptied(self) -> set[Partition]:
        """The partitions left empty by the merge."""
        delete_only = self._losing - self._gaining
        return delete_only and delete_only - self._table.partitions_of(
            self.rows_after(delete_only)
        )

    def rows_after(self, partitions: Collection[Partition]) -> DataFrame:
        """Return the rows of ``partitions`` after the merge. Unchanged rows are only scanned, never aggregated."""
        unchanged = anti_join(self._table.read(partitions), self._removed, self._place)
        return unchanged.unionByName(self._added(partitions))

    def apply(self) -> None:
        """Write the changes. To avoid data loss, a row is added to its new partition before the old copy is deleted."""
        if insert_only := self._gaining - self._losing:
            self._table.append(self._added(insert_only), insert_only)
        if self._losing:
            self._table.replace_partitions(
                self.rows_after(self._losing), self._losing - self.emptied, self.emptied
            )

    @cached_property
    def _removed(self) -> DataFrame:
        return broadcast_if_small(self.changes.filter("gain < 0").select(*self._place))

    def _added(self, partitions: Collection[Partition]) -> DataFrame:
        return self.changes.filter(
            (col("gain") > 0) & self._table.lies_in(partitions)
        ).drop("gain")

"""Append-only, merge-on-read tables for streaming updates, where each batch writes only its changes.

Each batch writes its entries to its own partition, which a replay overwrites. A row's current value is an aggregate
over its entries, and is also exposed as a view. Once enough new entries accumulate relative to the compacted data, they
are compacted and sorted by key. This amortizes compaction across batches and lets Parquet skip most rows in a lookup.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from postwharf import schemas
from postwharf.operators.joins import semi_join_by_id, anti_join
from postwharf.sources import files
from postwharf.sources.tables import Warehouse, quoted

MIN_BATCHES_PER_MERGE = 16

# Compacted entries are stored under a single batch ID that precedes all others.
_COMPACTED_BATCH = -1
_GENERATION_PREFIX = "_generation_"
_COMPACTION_GROWTH_RATIO = 0.25


@dataclass(frozen=True)
class JournalSpec:
    """Schema and merge rules of a journal.

    ``merge`` maps value columns to SQL aggregates (default: the latest value), and ``shown`` filters the merged rows.
    Entries are sorted by key, or by ``sort_by`` when lookups use other columns.
    """

    name: str
    key: StructType
    values: StructType = schemas.struct()
    merge: Mapping[str, str] = field(default_factory=dict)
    shown: str = "true"
    sort_by: Sequence[str] = ()

    @property
    def columns(self) -> StructType:
        """The full schema: key columns followed by value columns."""
        return schemas.struct(self.key, self.values)

    @property
    def aggregates(self) -> list[str]:
        """The SQL expressions that merge each value column and assign the compacted batch ID."""
        merge_exprs = (
            f"{self.merge.get(name, f'max_by({name}, batch)')} AS {name}"
            for name in self.values.names
        )
        return [*merge_exprs, f"bigint({_COMPACTED_BATCH}) AS batch"]


class Journal:
    """A journal with a current and a standby folder. Compaction writes to the standby and swaps only on completion."""

    def __init__(self, warehouse: Warehouse, spec: JournalSpec) -> None:
        self._spark = warehouse.spark
        self._spec = spec
        self._order = spec.sort_by or spec.key.names
        self.name = f"{quoted(warehouse.database)}.{quoted(spec.name)}"
        folders = (
            files.make_folder(
                self._spark, files.join(warehouse.folder(spec.name), subdir)
            )
            for subdir in "ab"
        )
        self._current, self._standby = sorted(
            folders, key=self._generation, reverse=True
        )

    def is_new(self) -> bool:
        """Return whether the journal has no data files yet."""
        return not self._all_entries().inputFiles()

    def next_batch(self) -> int:
        """Return a batch ID greater than all recorded ones, for non-streaming writers."""
        return max(self._batches(), default=-1) + 1

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self.merged(self._all_entries()).filter(self._spec.shown).drop("batch")

    def entries_before(self, batch: int) -> DataFrame:
        """Return the entries written before ``batch``, so a replay sees the same state as the first attempt."""
        return self._all_entries().filter(col("batch") < batch)

    def look_up(
        self, batch: int, lookup_keys: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Return the merged rows before ``batch`` that match ``lookup_keys`` on the leading ``key`` columns.

        ``lookup_keys`` must be cheap to read.
        """
        return self.merged(
            semi_join_by_id(self.entries_before(batch), lookup_keys, *key)
        ).drop("batch")

    def merged(self, entries: DataFrame) -> DataFrame:
        """Aggregate ``entries`` into one row per key."""
        return entries.groupBy(*self._spec.key.names).agg(
            *map(expr, self._spec.aggregates)
        )

    def record(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the entries of ``batch`` and return them as written. Earlier batches become final."""
        folder = files.join(self._current, f"batch={batch}")
        self._writer(rows).parquet(folder)
        if self._is_due():
            self._merge_before(batch)
        self.publish()
        return self._spark.read.schema(self._spec.columns).parquet(folder)

    def record_unseen(self, batch: int, rows: DataFrame) -> DataFrame:
        """Record only the rows whose key is in no earlier batch. ``rows`` must be unique by key and cheap to read."""
        key = self._spec.key.names
        if any(batch_id < batch for batch_id in self._batches()):
            rows = anti_join(rows, self.look_up(batch, rows, key), key)
        return self.record(batch, rows)

    def publish(self) -> None:
        """Create or replace a view of the current rows under the journal's name, if anything has been written."""
        if self.is_new():
            return
        spec = self._spec
        key_sql = ", ".join(self._spec.key.names)
        source = f"parquet.{quoted(self._current)}"
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {', '.join(spec.columns.names)} "
            f"FROM (SELECT {key_sql}, {', '.join(spec.aggregates)} FROM {source} GROUP BY {key_sql}) WHERE {spec.shown}"
        )

    def _all_entries(self) -> DataFrame:
        return self._spark.read.schema(
            schemas.struct(self._spec.columns, batch=schemas.LONG)
        ).parquet(self._current)

    def _batches(self) -> list[int]:
        return self._numbers(self._current, "batch=")

    def _generation(self, folder: str) -> int:
        return max(self._numbers(folder, _GENERATION_PREFIX), default=0)

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        return [
            int(name.removeprefix(prefix))
            for name in files.names(self._spark, folder)
            if name.startswith(prefix)
        ]

    def _is_due(self) -> bool:
        batch_ids = self._batches()
        if len(batch_ids) <= MIN_BATCHES_PER_MERGE:
            return False
        compacted_bytes = (
            files.size(
                self._spark, files.join(self._current, f"batch={_COMPACTED_BATCH}")
            )
            if _COMPACTED_BATCH in batch_ids
            else 0
        )
        return (
            files.size(self._spark, self._current)
            > (1 + _COMPACTION_GROWTH_RATIO) * compacted_bytes
        )

    def _merge_before(self, batch: int) -> None:
        """Compact all earlier batches. ``batch`` itself may still be replayed, so it keeps its own partition."""
        batch_entries = self._all_entries().filter(col("batch") == batch)
        entries = self.merged(self.entries_before(batch)).unionByName(batch_entries)
        self._writer(entries.repartitionByRange(*self._order), "batch").parquet(
            self._standby
        )
        commit_marker = f"{_GENERATION_PREFIX}{self._generation(self._current) + 1}"
        files.write_text(self._spark, files.join(self._standby, commit_marker), "")
        self._current, self._standby = self._standby, self._current

    def _writer(self, entries: DataFrame, *partition_by: str) -> DataFrameWriter:
        typed = entries.select(
            *(col(column.name).cast(column.dataType) for column in self._spec.columns),
            *partition_by,
        )
        writer = typed.sortWithinPartitions(
            *partition_by, *self._order
        ).write.partitionBy(*partition_by)
        return writer.mode("overwrite").options(
            **files.PARQUET_OPTIONS, partitionOverwriteMode="static"
        )

"""Warehouse tables: plain partitioned Parquet directories, each registered in the catalog as an external table."""

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postwharf import schemas
from postwharf.session import overriding, get_shuffle_partitions
from postwharf.sources import files, scratch
from postwharf.sources.inputs import InputTable
from postwharf.sources.streams import build_stream_writer

Partition = tuple[object, ...]
Result = TypeVar("Result")

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_SWITCH_BEGUN = "_switch_begun"
_SWITCH_DONE = "_switch_done"

# A small write may still open hundreds of files, so parallelize it across all cores regardless of its size.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}

# With this many shuffle buckets, table partitions rarely share one, so splitting a bucket does not fragment them.
_MIN_WRITE_BUCKETS = 2000

# Above this limit, discover partitions by directory listing instead of naming them in one ALTER TABLE statement.
_MAX_NAMED_PARTITIONS = 1000


@dataclass(frozen=True)
class TableSpec:
    """A table's name, data columns and partition columns. Partition columns are numbers or dates.

    ``rebalance`` shuffles rows by the partition columns before each write. It can be disabled for tables that are
    written one partition at a time, or whose input is already grouped by partition.
    """

    name: str
    columns: StructType
    partition_by: StructType = schemas.struct()
    rebalance: bool = True


class Table:
    """An external table. Opening it creates the directory and catalog entry if missing, and never modifies data.

    Parquet directories are not transactional, so a table supports only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, database: str, spec: TableSpec, location: str
    ) -> None:
        self.spark = spark
        self.name = f"{quoted(database)}.{quoted(spec.name)}"
        self.location = files.make_folder(spark, location)
        self.schema = schemas.struct(spec.columns, spec.partition_by)
        self.data_columns = spec.columns.names
        self.partition_columns = spec.partition_by.names
        self._rebalance = spec.rebalance and bool(self.partition_columns)
        self._next_version = f"{self.location}.next"
        if spark.catalog.tableExists(self.name):
            self._check_location()
        else:
            self._declare()
        if not self.is_new():
            self.sync()

    def sync(self, partitions: Collection[Partition] | None = None) -> None:
        """Sync the catalog with the partitions and files in the table directory.

        Pass the ``partitions`` that were written to avoid listing the whole directory.
        """
        if self.partition_columns:
            if (
                partitions is None
                or len(partitions) > _MAX_NAMED_PARTITIONS
                or _has_null_partition_value(partitions)
            ):
                self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")
            elif partitions:
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(self._clause, partitions))}"
                )
        self.spark.catalog.refreshTable(self.name)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others.

        Partitions may also be given as key prefixes, provided they all have the same length.
        """
        reader = self.spark.read.schema(self.schema)
        location = self._next_version if self._is_switching() else self.location
        if partitions is None:
            return reader.parquet(location)
        if location != self.location or self._has_stream_log():
            return reader.parquet(location).filter(self.lies_in(partitions))
        # List hourly partitions at the day level, which takes far fewer requests.
        paths = {self._folder_of(partition[:3]) for partition in partitions}
        existing_paths = sorted(
            path for path in paths if files.exists(self.spark, path)
        )
        return (
            reader.option("basePath", self.location)
            .parquet(*existing_paths)
            .filter(self.lies_in(partitions))
        )

    def is_new(self) -> bool:
        """Return True if no data has been written yet."""
        return (
            not files.has_data_files(self.spark, self.location)
            and not self._is_switching()
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partitions of ``df``. Only one row per partition is collected to the driver."""
        return {
            tuple(row)
            for row in df.select(*self.partition_columns).distinct().collect()
        }

    def lies_in(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that matches rows in any of the given ``partitions``."""
        filter_columns = self.partition_columns[: max(map(len, partitions), default=0)]
        values_sql = ", ".join(
            f"coalesce(string({name}), '{_NULL_PARTITION_VALUE}')"
            for name in filter_columns
        )
        in_list = ", ".join(
            _string_literal("/".join(_format_partition_values(partition)))
            for partition in partitions
        )
        return (
            expr(f"concat_ws('/', {values_sql}) IN ({in_list})")
            if filter_columns
            else lit(bool(partitions))
        )

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` as new files without updating the catalog, as an external writer would."""
        self._prepare_write()
        self._write(df, "append")

    def append(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Append ``df`` as new files and sync the catalog. Pass the affected ``partitions`` if they are known."""
        self.deliver(df)
        self.sync(partitions)

    def start_from(self, df: DataFrame) -> None:
        """Seed a new table with ``df``. Do nothing if the table already has data."""
        if self.is_new():
            self.append(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. A failure at any point leaves the old or the new version intact.

        The new version is first staged in a sibling directory. Only then is the table marked as switching, and
        ``read`` uses the staged version until the table directory has been rewritten.
        """
        self._prepare_write()
        if self.is_new():
            self._write(df, "overwrite", partitionOverwriteMode="static")
            self.sync()
        else:
            self._typed(df).write.options(**files.PARQUET_OPTIONS).parquet(
                self._next_version, "overwrite"
            )
            files.write_text(
                self.spark, files.join(self._next_version, _SWITCH_BEGUN), ""
            )
            self._finish_switch()

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        emptied: Collection[Partition] = (),
    ) -> None:
        """Overwrite the ``partitions`` present in ``df``, and truncate those listed in ``emptied``."""
        if _has_null_partition_value(emptied):
            raise ValueError(
                "Spark cannot overwrite a partition with a null value by an empty one."
            )
        self._prepare_write()
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        self.sync(partitions)
        empty_query = (
            f"SELECT {', '.join('NULL' for _ in self.data_columns)} WHERE false"
        )
        for partition in emptied:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {self._clause(partition)} {empty_query}"
            )

    def append_stream(
        self, df: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start an exactly-once streaming append. Readers see only the files of committed micro-batches."""
        if not self.is_new() and not self._has_stream_log():
            raise ValueError(
                f"A stream's log of files would hide the rows that {self.name} holds already."
            )
        writer = build_stream_writer(self._laid_out(df), checkpoint, every).partitionBy(
            *self.partition_columns
        )
        with overriding(self.spark, _WRITE_SETTINGS):
            return writer.start(self.location, "parquet", **files.PARQUET_OPTIONS)

    def _declare(self) -> None:
        """Register the table in the catalog.

        Spark drops the partition columns of a table created over a streaming sink's directory, so such a table is
        created at a placeholder location and then pointed at the real one.
        """
        initial_location = (
            f"{self.location}.undeclared" if self._has_stream_log() else self.location
        )
        partitioning = (
            f"PARTITIONED BY ({', '.join(self.partition_columns)})"
            if self.partition_columns
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet "
            f"OPTIONS (compression 'snappy') {partitioning} LOCATION {_string_literal(initial_location)}"
        )
        if initial_location != self.location:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_string_literal(self.location)}"
            )

    def _is_switching(self) -> bool:
        begun_marker, done_marker = (
            files.join(self._next_version, name)
            for name in (_SWITCH_BEGUN, _SWITCH_DONE)
        )
        return files.exists(self.spark, begun_marker) and not files.exists(
            self.spark, done_marker
        )

    def _prepare_write(self) -> None:
        if self._has_stream_log():
            raise ValueError(
                f"{self.name} belongs to a stream, whose log of files would hide these rows."
            )
        self._finish_switch()

    def _finish_switch(self) -> None:
        if self._is_switching():
            self._write(self.read(), "overwrite", partitionOverwriteMode="static")
            files.write_text(
                self.spark, files.join(self._next_version, _SWITCH_DONE), ""
            )
            self.sync()

    def _has_stream_log(self) -> bool:
        """Check for a file sink's log of committed files, which Spark uses instead of the catalog or a file listing."""
        return files.exists(self.spark, files.join(self.location, "_spark_metadata"))

    def _check_location(self) -> None:
        """Validate the location so that warehouses sharing a database name cannot write to each other's tables."""
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        if files.get_absolute_uri(self.spark, details["Location"]) != self.location:
            raise ValueError(
                f"{self.name} lies in {details['Location']}, not in {self.location}."
            )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        writer = self._laid_out(df).write.options(**files.PARQUET_OPTIONS, **options)
        with overriding(df.sparkSession, _WRITE_SETTINGS):
            writer.parquet(self.location, mode, self.partition_columns)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema and rebalance it if enabled.

        Rebalancing writes a small partition as one file and splits a large one across many tasks.
        """
        df = self._typed(df)
        if not self._rebalance:
            return df
        num_buckets = max(_MIN_WRITE_BUCKETS, get_shuffle_partitions(self.spark))
        return df.hint("rebalance", num_buckets, *self.partition_columns)

    def _clause(self, partition: Partition) -> str:
        assignments = (
            f"{name} = '{value}'"
            for name, value in zip(self.partition_columns, partition)
        )
        return f"PARTITION ({', '.join(assignments)})"

    def _folder_of(self, partition: Partition) -> str:
        parts = (
            f"{name}={value}"
            for name, value in zip(
                self.partition_columns, _format_partition_values(partition)
            )
        )
        return files.join(self.location, *parts)


class Warehouse:
    """A database and the root directory that holds its tables and streaming checkpoints."""

    def __init__(self, spark: SparkSession, root: str, database: str) -> None:
        self.spark = spark
        self.root = files.make_folder(spark, str(root))
        self.database = database
        self._open: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {_string_literal(self.root)}"
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch directory, for jobs run without an output location."""
        root = scratch.new_scratch_path(spark, "run")
        return cls(spark, root, root.rpartition("/")[2])

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it if it is missing."""
        if spec.name not in self._open:
            self._open[spec.name] = Table(
                self.spark, self.database, spec, self.folder(spec.name)
            )
        return self._open[spec.name]

    def has(self, name: str) -> bool:
        """Return True if the named table has ever been written to, even with an empty result."""
        return files.exists(self.spark, self.folder(name)) and bool(
            files.names(self.spark, self.folder(name))
        )

    def attach(self, source: InputTable, data_dir: str) -> str:
        """Register an input in place as an external table and return its qualified name."""
        name = f"{quoted(self.database)}.{quoted(source.name)}"
        location, file_format = source.find(self.spark, data_dir)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({source.schema.toDDL()}) USING {file_format} "
            f"LOCATION {_string_literal(files.get_absolute_uri(self.spark, location))}"
        )
        self.spark.catalog.refreshTable(name)
        return name

    def folder(self, name: str) -> str:
        """Return the path of a directory under the warehouse root."""
        return files.join(self.root, name)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return files.join(self.root, "checkpoints", stream_name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run steps on different tables concurrently, so that one step's straggler tasks do not leave cores idle.

    Waits for all steps to finish before returning the results or raising the first error.
    """
    with overriding(spark, _WRITE_SETTINGS), ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def quoted(identifier: str) -> str:
    """Quote a SQL identifier with backticks, escaping any that it contains."""
    return "`" + identifier.replace("`", "``") + "`"


def _has_null_partition_value(partitions: Collection[Partition]) -> bool:
    return any(None in partition for partition in partitions)


def _format_partition_values(partition: Partition) -> Sequence[str]:
    return [
        _NULL_PARTITION_VALUE if value is None else str(value) for value in partition
    ]


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

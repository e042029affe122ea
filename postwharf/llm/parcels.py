"""Utilities for shuffling NumPy arrays in bulk.

One row per token would produce shuffle files several times the size of the corpus. Instead, each task batches all
data for one destination into a single row, a *message*: the destination partition ID (``place``), the source partition
ID (``sender``), and compressed arrays in binary columns. A *step* is a function that maps the messages of one logical
partition to batches of output columns.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postwharf.llm.arrays import lengths_to_offsets, run_length_encode

Step = Callable[..., Iterable[dict]]


class PartitionMessages:
    """Messages for one partition. ``messages[name]`` concatenates the arrays in that column in sender order."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by("sender") if len(rows) > 1 else rows

    def __getitem__(self, name: str) -> np.ndarray:
        arrays = [_unpack(packed.as_buffer()) for packed in self.rows[name]]
        return np.concatenate(arrays) if arrays else np.zeros(0, np.int64)

    @property
    def place(self) -> int:
        """The ID of the partition that received these messages."""
        return self.rows["place"][0].as_py()

    @property
    def senders(self) -> np.ndarray:
        """The source partition ID of each scattered array element. Pass these to ``scatter`` to send responses."""
        return np.repeat(self.rows["sender"].to_numpy(), self.rows["size"].to_numpy())


def build_message_schema(*array_columns: str, plain: str = "") -> StructType:
    """Build a message schema with binary ``array_columns`` and the regular columns in the DDL string ``plain``."""
    fields = [
        "place long",
        "sender long",
        "size long",
        *(f"{name} binary" for name in array_columns),
        plain,
    ]
    return StructType.fromDDL(", ".join(filter(None, fields)))


def make_local_message(place: int, **fields: object) -> dict:
    """Build a single message from partition ``place`` to itself."""
    columns = {
        name: [_pack(value) if isinstance(value, np.ndarray) else value]
        for name, value in fields.items()
    }
    return {"place": [place], "sender": [place], **columns}


def scatter(sender: int, partition_ids: np.ndarray, **arrays: np.ndarray) -> dict:
    """Split ``arrays`` into one message per destination. The per-element ``partition_ids`` must be sorted ascending."""
    destinations, sizes = run_length_encode(partition_ids)
    offsets = lengths_to_offsets(sizes).tolist()
    packed = {
        name: [_pack(values[a:b]) for a, b in zip(offsets, offsets[1:])]
        for name, values in arrays.items()
    }
    return {
        "place": destinations,
        "sender": np.full(len(sizes), sender),
        "size": sizes,
        **packed,
    }


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes evenly into ``num_shards`` shards, so sorted hashes give sorted shard IDs."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)


def map_messages(step: Step, schema: StructType, messages_df: DataFrame) -> DataFrame:
    """Apply ``step`` to each message without a shuffle."""
    to_batch = _make_batch_builder(schema)

    def apply_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from map(
                    to_batch,
                    step(PartitionMessages(pa.table(batch.slice(row_index, 1)))),
                )

    return messages_df.mapInArrow(apply_step, schema)


def cogroup_by_partition(
    step: Step, schema: StructType, *input_dfs: DataFrame
) -> DataFrame:
    """Cogroup ``input_dfs`` by partition ID and call ``step`` on each group with one ``PartitionMessages`` per input."""
    to_batch = _make_batch_builder(schema)
    num_inputs = len(input_dfs)

    def apply_step(rows: pa.Table) -> pa.Table:
        step_args = [
            PartitionMessages(rows.filter(pc.equal(rows["input"], index)))
            for index in range(num_inputs)
        ]
        return pa.Table.from_batches(map(to_batch, step(*step_args)))

    tagged_dfs = [
        df.withColumn("input", lit(index)) for index, df in enumerate(input_dfs)
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    return union_df.groupBy("place").applyInArrow(apply_step, schema)


def _make_batch_builder(schema: StructType) -> Callable[[dict], pa.RecordBatch]:
    """Return a function that converts a dict of columns to a record batch, filling missing columns with nulls."""
    fields = to_arrow_schema(schema)

    def to_batch(columns: dict) -> pa.RecordBatch:
        num_rows = len(next(iter(columns.values())))
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(num_rows, field.type))
                for field in fields
            ],
            fields,
        )

    return to_batch


def _pack(values: np.ndarray) -> bytes:
    """Serialize and compress an array.

    Signed integers hold counts and indices, which compress best when downcast and byte-shuffled.
    """
    values = np.ascontiguousarray(values).ravel()
    if values.dtype.kind != "i":
        return (
            b"=" + values.dtype.char.encode() + zstandard.compress(values.tobytes(), 1)
        )
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return (
        b"|"
        + downcast.dtype.char.encode()
        + zstandard.compress(byte_planes.tobytes(), 1)
    )


def _unpack(packed: pa.Buffer) -> np.ndarray:
    layout = chr(packed[0])
    dtype = np.dtype(chr(packed[1]))
    data = zstandard.decompress(packed[2:])
    if layout == "=":
        return np.frombuffer(data, dtype)
    byte_planes = np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1)
    return np.stack(byte_planes, axis=1).view(dtype).ravel().astype(np.int64)

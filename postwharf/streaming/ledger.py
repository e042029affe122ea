"""An audit ledger of the sender's transfers, used to trace rows and errors back to their source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, when

from postwharf.operators.lines import LANDED, parse_lines
from postwharf.schemas import INT, LONG, RECORD, STRING, TIMESTAMP, struct
from postwharf.sources.inputs import POST_LINES
from postwharf.sources.tables import TableSpec, Warehouse
from postwharf.streaming.maintain import maintain_table

__all__ = ["stream_batch_ledger"]

_LEDGER_ENTRY = struct(
    batch_id=LONG,
    num_lines=LONG,
    valid_lines=LONG,
    num_bytes=LONG,
    last_received_at=TIMESTAMP,
    oldest_post_at=TIMESTAMP,
    newest_post_at=TIMESTAMP,
)
_TRACED_LINE = struct(
    struct(
        line_id=LONG,
        batch_id=LONG,
        received_at=TIMESTAMP,
        num_bytes=INT,
        outcome=STRING,
    ),
    RECORD,
)

TRACED_LINES = TableSpec(
    "traced_lines", _TRACED_LINE, struct(stream_batch=LONG), rebalance=False
)
TALLIES = TableSpec(
    "batch_ledger_tallies", _LEDGER_ENTRY, struct(ledger_page=INT, stream_batch=LONG)
)
LEDGER = TableSpec("batch_ledger", _LEDGER_ENTRY, struct(ledger_page=INT))

_TRANSFERS_PER_PAGE = 1024
_NUM_PAGES = 1024


def record_transfers(lines: DataFrame, stream_batch: int, warehouse: Warehouse) -> None:
    """Land one micro-batch and update the ledger.

    Incrementing the ledger would double-count a replayed batch. Instead, each micro-batch overwrites its own partial
    aggregates, and the affected ledger partitions are recomputed.
    """
    traced_lines, partials, ledger = (
        warehouse.table(spec) for spec in (TRACED_LINES, TALLIES, LEDGER)
    )
    parsed = parse_lines(lines).withColumns(
        {"num_bytes": octet_length("value"), "stream_batch": lit(stream_batch)}
    )
    traced_lines.replace_partitions(parsed, [(stream_batch,)])

    is_valid = col("outcome") == LANDED
    line_metrics = traced_lines.read([(stream_batch,)]).withColumns(
        {
            "ledger_page": pmod(
                expr(f"batch_id div {_TRANSFERS_PER_PAGE}"), lit(_NUM_PAGES)
            ),
            "num_lines": lit(1),
            "valid_lines": is_valid.cast("int"),
            "last_received_at": col("received_at"),
            "oldest_post_at": when(is_valid, col("created_at")),
            "newest_post_at": when(is_valid, col("created_at")),
        }
    )
    partitions = ledger.partitions_of(line_metrics)
    batch_aggregates = line_metrics.groupBy(
        "ledger_page", "stream_batch", "batch_id"
    ).agg(*_ledger_aggregates())
    partials.replace_partitions(
        batch_aggregates, [(*partition, stream_batch) for partition in partitions]
    )
    ledger.replace_partitions(
        partials.read(partitions)
        .groupBy("ledger_page", "batch_id")
        .agg(*_ledger_aggregates()),
        partitions,
    )


def stream_batch_ledger(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one ledger row per sender transfer, with its line, valid line and byte counts and its post time range.

    A line is valid if it has a post ID and a parseable timestamp. A transfer (``batch_id``) has one row even if it
    spans several micro-batches.
    """
    return maintain_table(
        LEDGER, POST_LINES.stream(spark, data_dir), record_transfers, warehouse, every
    )


def _ledger_aggregates() -> list[Column]:
    return [
        *(
            F.sum(name).alias(name)
            for name in ("num_lines", "valid_lines", "num_bytes")
        ),
        *(F.max(name).alias(name) for name in ("last_received_at", "newest_post_at")),
        F.min("oldest_post_at").alias("oldest_post_at"),
    ]

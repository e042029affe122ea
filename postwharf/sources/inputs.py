"""Batch and streaming readers for the input tables, always using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from postwharf import schemas
from postwharf.sources import files

# Approximate micro-batch size when processing a backlog of files.
BATCH_BYTES = 64 * 1024**3


@dataclass(frozen=True)
class InputTable:
    """A table in a data folder: the file or folder ``NAME.parquet``, falling back to ``NAME.json`` (JSON Lines)."""

    name: str
    schema: StructType

    def find(self, spark: SparkSession, data_dir: str) -> tuple[str, str]:
        """Return the table's path and file format."""
        parquet_path, json_path = (
            files.join(data_dir, f"{self.name}.{suffix}")
            for suffix in ("parquet", "json")
        )
        if not files.exists(spark, parquet_path) and files.exists(spark, json_path):
            return json_path, "json"
        return parquet_path, "parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.load(*self.find(spark, data_dir), self.schema)

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Stream the table's files in place, including files added later."""
        _, file_format = self.find(spark, data_dir)
        # The file stream source rejects a single file path, but accepts a glob that matches one file.
        pattern = files.join(data_dir, f"{self.name}.{{{file_format}}}")
        return stream_folder(spark, pattern, self.schema, file_format, batch_bytes)


API_RESPONSES = InputTable("api_responses", schemas.RAW_RESPONSE)
SEARCH_PAGES = InputTable("search_pages", schemas.PAGE)
POST_LINES = InputTable("post_lines", schemas.LINE)
STAGED_POSTS = InputTable("staged_posts", schemas.STAGED_RECORD)
STORED_POSTS = InputTable("stored_posts", schemas.struct(schemas.POST, schemas.HOUR))
STORED_AUTHORS = InputTable(
    "stored_authors", schemas.struct(schemas.AUTHOR, schemas.HOUR)
)
COUNTRY_WORDS = InputTable("country_words", schemas.COUNTRY_NAME)
SEARCH_RULES = InputTable("search_rules", schemas.SEARCH_RULE)

INPUTS = (
    API_RESPONSES,
    SEARCH_PAGES,
    POST_LINES,
    STAGED_POSTS,
    STORED_POSTS,
    STORED_AUTHORS,
    COUNTRY_WORDS,
    SEARCH_RULES,
)


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the existing and newly arriving files in ``folder``."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .load(folder, file_format)
    )


def stream_lines(
    spark: SparkSession, source: str = "text", **options: str
) -> DataFrame:
    """Stream text lines from any source with a ``value`` column: ``text``, ``kafka`` or ``socket``.

    The socket source is not replayable, so only the others can resume from a checkpoint without data loss.
    """
    return (
        spark.readStream.format(source)
        .options(**options)
        .load()
        .select(col("value").cast("string"))
    )

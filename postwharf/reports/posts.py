"""Shared post reader for reports."""

from pyspark.sql import DataFrame, SparkSession

from postwharf.operators.dimensions import current_posts
from postwharf.plans.layout import POST_DIM
from postwharf.sources.inputs import STAGED_POSTS
from postwharf.sources.tables import Warehouse


def read_posts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    """Return one row per post from the post dimension, or derive the same rows from staging if no warehouse is given.

    Reading the dimension avoids a report's largest shuffle, the one that deduplicates posts.
    """
    if not warehouse:
        return current_posts(STAGED_POSTS.read(spark, data_dir))
    if not warehouse.has(POST_DIM.name):
        raise ValueError(
            f"{warehouse.root} has no {POST_DIM.name}. Run hourly_fact_build first, or give no warehouse."
        )
    return warehouse.table(POST_DIM).read()

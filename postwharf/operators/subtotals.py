"""Subtotals at several grains, each with an exact count of distinct authors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    when,
)

from postwharf.functions.measures import total

TOTAL_GRAIN = "total"


def compute_subtotals(
    posts: DataFrame, grains: Mapping[str, Sequence[str]], **sums: Column
) -> DataFrame:
    """Aggregate ``num_tweets``, ``num_authors`` and the named ``sums`` at each grain, always with a grand total row.

    ``grains`` maps a grain's name to its grouping columns. Posts are pre-aggregated per author at the finest grain,
    and each author's first row in every coarser group is flagged. Distinct counts are then sums of these flags, which
    avoids a large shuffle.
    """
    grains = {TOTAL_GRAIN: (), **grains}
    columns = list(dict.fromkeys(name for keys in grains.values() for name in keys))
    pre_agg = posts.groupBy(*columns, "author_id").agg(
        count("*").alias("num_tweets"),
        *(F.sum(value).alias(name) for name, value in sums.items()),
    )
    grain, authors = lit(None), lit(None)
    for name, keys in grains.items():
        finer_columns = [column for column in columns if column not in keys]
        window = Window.partitionBy("author_id", *keys).orderBy(
            *finer_columns or columns
        )
        pre_agg = pre_agg.withColumn(
            f"first_in_{name}",
            isnotnull("author_id") & (row_number().over(window) == 1),
        )
        is_grain = grouping_id() == int(
            "".join("0" if column in keys else "1" for column in columns), base=2
        )
        grain = when(is_grain, name).otherwise(grain)
        authors = when(is_grain, count_if(f"first_in_{name}")).otherwise(authors)

    # Grouping sets return no grand total for an empty input, so add a placeholder row with a zero count.
    placeholder = posts.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("num_tweets")
    )
    subtotals = (
        pre_agg.unionByName(placeholder, allowMissingColumns=True)
        .groupingSets([list(keys) for keys in grains.values()], *columns)
        .agg(
            grain.alias("grain"),
            authors.alias("num_authors"),
            *(total(n).alias(n) for n in ("num_tweets", *sums)),
        )
    )
    result = subtotals.filter((col("num_tweets") > 0) | (col("grain") == TOTAL_GRAIN))
    return result.select("grain", *columns, "num_tweets", "num_authors", *sums)

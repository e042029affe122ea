"""Feature engineering helpers shared by the models."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, greatest, lit, log1p


def log_count(count: Column | str) -> Column:
    """Return ln(1 + count) to compress long-tailed counts. Null and negative counts are treated as 0."""
    return log1p(greatest(count, lit(0)))


def is_repost(text_col: str) -> Column:
    """Return whether the text starts with the repost prefix ``RT @``."""
    return col(text_col).startswith("RT @")


def feature_vector(*features: Column) -> Column:
    """Assemble the features into a vector, replacing nulls with 0."""
    return array_to_vector(
        array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))
    )

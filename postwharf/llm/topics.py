"""Topics and sizes for a corpus that comes without them, in built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    desc,
    get,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sort_array,
    transform,
    when,
)

from postwharf.llm.expressions import let
from postwharf.llm.frames import text_or_empty
from postwharf.sources.scratch import materialize

OTHER_TOPIC = "other"

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Shorter words are mostly function words, in any language.
_CONTENT_WORD_PATTERN = r"\p{L}{6,}"


def with_topics(
    documents: DataFrame,
    text_column: str = "text",
    topics: int | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """Add each whole text's number of words as ``n_tokens``, and its ``topic``.

    A text's keyword is the content word that it uses most, the last in the alphabet on a tie. Every keyword names a
    topic; texts without one, null and empty ones too, have the topic ``other``. For a coarser view, ``topics`` names
    only that many keywords, those that cover the most tokens, and counts the rest as ``other``. Repeated rows each
    count. The texts are read once, and the result is written to the shared folder, without them unless ``keep_text``.
    """
    text = text_or_empty(text_column)
    keyword = let(
        sort_array(regexp_extract_all(lower(text), lit(_CONTENT_WORD_PATTERN), 0)),
        _most_frequent_word,
    )
    described = documents.withColumns(
        {
            "n_tokens": regexp_count(text, lit(_WORD_PATTERN)).cast("long"),
            "topic": keyword,
        }
    )
    described = materialize(described if keep_text else described.drop(text_column))
    if topics is None:
        return described.withColumn("topic", coalesce("topic", lit(OTHER_TOPIC)))
    sizes = (
        described.select("topic", "n_tokens")
        .dropna()
        .groupBy("topic")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    names = [row.topic for row in sizes.orderBy(desc("tokens"), "topic").take(topics)]
    return described.withColumn(
        "topic", when(col("topic").isin(names), col("topic")).otherwise(OTHER_TOPIC)
    )


def _most_frequent_word(words: Column) -> Column:
    """The word that an ordered array repeats most; null for an empty one."""
    marked = transform(
        words, lambda word, at: when(~word.eqNullSafe(get(words, at + 1)), at)
    )

    def longest(ends: Column) -> Column:
        runs = transform(
            ends, lambda end, at: array(end - coalesce(get(ends, at - 1), lit(-1)), end)
        )
        return get(words, get(array_max(runs), 1))

    return let(array_compact(marked), longest)

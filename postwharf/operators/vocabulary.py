"""Match texts against a vocabulary of phrases, such as country names or saved keywords."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    lower,
    split,
    struct,
    transform,
)

from postwharf.functions.text import normalize_text, pad_with_spaces, tokens
from postwharf.operators import joins
from postwharf.sources.inputs import COUNTRY_WORDS

# Country names to match when no lookup table is provided. The search keyword is deliberately excluded because it
# appears in nearly every post.
DEFAULT_COUNTRIES = (
    "Algeria",
    "Argentina",
    "Australia",
    "Austria",
    "Brazil",
    "Canada",
    "China",
    "Colombia",
    "Denmark",
    "Ethiopia",
    "Finland",
    "France",
    "Germany",
    "Greece",
    "India",
    "Indonesia",
    "Iran",
    "Iraq",
    "Ireland",
    "Italy",
    "Japan",
    "Kenya",
    "Kuwait",
    "Lebanon",
    "Libya",
    "Mexico",
    "Morocco",
    "Netherlands",
    "New Zealand",
    "Nigeria",
    "Norway",
    "Oman",
    "Pakistan",
    "Palestine",
    "Peru",
    "Philippines",
    "Poland",
    "Portugal",
    "Qatar",
    "Russia",
    "Saudi Arabia",
    "Somalia",
    "South Africa",
    "South Korea",
    "Spain",
    "Sudan",
    "Syria",
    "Tunisia",
    "Turkey",
    "Ukraine",
    "United Arab Emirates",
    "United Kingdom",
    "United States",
    "Venezuela",
    "Vietnam",
    "Yemen",
)


class Vocabulary:
    """The distinct rows of ``terms``, matched against texts by the phrase in ``phrase_column``.

    The vocabulary's size is estimated once. Up to ``broadcast_bytes`` it is broadcast, so texts are matched without a
    shuffle; larger vocabularies use a regular join.
    """

    def __init__(
        self,
        terms: DataFrame,
        phrase_column: str,
        broadcast_bytes: int = joins.BROADCAST_BYTES,
    ) -> None:
        self._terms = terms.distinct()
        self._phrase = phrase_column
        word_count = F.size(split(normalize_text(phrase_column), " "))
        size, self._word_counts = terms.agg(
            F.sum(joins.estimate_row_bytes(terms.columns)), collect_set(word_count)
        ).first()
        self._is_small = (size or 0) <= broadcast_bytes

    @classmethod
    def of_countries(cls, spark: SparkSession, data_dir: str | None = None) -> Self:
        """Build a vocabulary of lowercase names in a ``country`` column, from ``data_dir`` or the default list."""
        if data_dir:
            names = COUNTRY_WORDS.read(spark, data_dir)
        else:
            names = spark.tvf.explode(lit(list(DEFAULT_COUNTRIES)))
        return cls(names.select(lower(names[0]).alias("country")), "country")

    @property
    def terms(self) -> DataFrame:
        """The deduplicated terms, one per row."""
        return self._terms

    def phrase_matches(self, df: DataFrame, with_blank: bool = False) -> DataFrame:
        """Return one row per input row and phrase found in its ``text``, replacing the text with the term's columns.

        Matching ignores case, punctuation and extra whitespace, and a term matches once per text. ``with_blank`` adds
        an all-null term that matches every row, so input rows and matches can be counted in a single pass.
        """
        normalized = normalize_text("text")
        terms = self._terms.withColumn("_wanted", normalize_text(self._phrase)).filter(
            col("_wanted") != ""
        )
        if with_blank:
            # Prepend a space so that every text has an empty token to match the blank term.
            normalized = concat_ws(" ", lit(""), normalized)
            blank_term = terms.sparkSession.range(0, 1, numPartitions=1).select(
                lit("").alias("_wanted")
            )
            terms = terms.unionByName(blank_term, allowMissingColumns=True)
        match_terms = self._match_by_anchor if self._is_small else self._match_by_ngram
        return match_terms(
            df.withColumn("_folded", normalized).drop("text"), terms
        ).drop("_folded", "_wanted")

    def token_matches(self, df: DataFrame) -> DataFrame:
        """Match like ``phrase_matches``, but by the classic rule: a term must equal a whole space-delimited token."""
        tokenized = df.withColumn(
            "_token", explode(array_distinct(tokens("text")))
        ).drop("text")
        terms = self._terms.withColumn("_token", lower(self._phrase))
        return tokenized.join(
            broadcast(terms) if self._is_small else terms, "_token"
        ).drop("_token")

    @staticmethod
    def _match_by_anchor(texts: DataFrame, terms: DataFrame) -> DataFrame:
        """Broadcast join each text's distinct words to each term's longest word, then filter on the full phrase."""
        by_length = transform(
            split("_wanted", " "), lambda word: struct(length(word), word.alias("word"))
        )
        anchored_terms = terms.withColumn("_anchor", array_max(by_length)["word"])
        candidates = texts.withColumn(
            "_anchor", explode(array_distinct(split("_folded", " ")))
        )
        phrase = col("_wanted")
        has_phrase = (col("_anchor") == phrase) | pad_with_spaces(
            col("_folded")
        ).contains(pad_with_spaces(phrase))
        return (
            candidates.join(broadcast(anchored_terms), "_anchor")
            .filter(has_phrase)
            .drop("_anchor")
        )

    def _match_by_ngram(self, texts: DataFrame, terms: DataFrame) -> DataFrame:
        """Join on word n-grams of every term length, which avoids shuffling the full text with each word."""

        def build_ngrams(n: int) -> Column:
            return transform(
                "_words",
                lambda _, index: array_join(F.slice("_words", index + 1, n), " "),
            )

        ngrams = array_distinct(
            concat(*(build_ngrams(n) for n in sorted({1, *self._word_counts})))
        )
        tokenized = texts.withColumn("_words", split("_folded", " "))
        return (
            tokenized.withColumn("_wanted", explode(ngrams))
            .drop("_words", "_folded")
            .join(terms, "_wanted")
        )

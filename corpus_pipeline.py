"""Corpus pipeline: language filtering, near-duplicate removal, secret masking, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last return only
the columns of ``documents``. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, xxhash64

from postwharf.llm.byte_bpe import encode_texts
from postwharf.llm.frames import text_or_empty
from postwharf.llm.jaccard import drop_near_duplicates
from postwharf.llm.language import fit_language_model, identify_language, is_identified
from postwharf.llm.markov import fit_randomness_model, build_labelled_tokens
from postwharf.llm.mixing import mix_to_targets
from postwharf.llm.queries import RANK_FILE, read_table
from postwharf.llm.secret_scan import mask_secrets
from postwharf.llm.topics import with_topics
from postwharf.llm.vocabularies import resolve_vocabulary_path
from postwharf.sources.scratch import ScratchSpace, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between the labelled languages.

    A null ``lang`` is filled with the predicted language. If there are no labelled rows, the result is empty.
    """
    identified_df = identify_language(docs, fit_language_model(docs)).filter(
        is_identified()
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Identical rows are kept once. Null or blank texts never match other documents.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``, which is null for null text. No rows are dropped."""
    masked_df = mask_secrets(docs, fit_randomness_model(build_labelled_tokens(docs)))
    return masked_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, prioritizing source and language balance over preserving topic proportions.

    Null is treated as its own category.
    """
    return (
        mix_to_targets(with_topics(docs.select(*DOCUMENT_COLUMNS)))
        .filter("selected")
        .select(*DOCUMENT_COLUMNS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with ``token_ids`` (empty for null); ``round_trip`` flags whether they decode back to it."""
    hashed_df = docs.select(
        *DOCUMENT_COLUMNS, xxhash64(text_or_empty("text")).alias("text_hash")
    )
    encoded_df = encode_texts(
        hashed_df, resolve_vocabulary_path(RANK_FILE), with_decoded=True
    )
    return encoded_df.withColumn(
        "round_trip", xxhash64("decoded") == col("text_hash")
    ).drop("text_hash", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_credentials),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    *preprocessing_stages, (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(encode(spark, docs, sf_dir))

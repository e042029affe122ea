"""Queries that run each corpus operator, with its production settings, on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from postwharf.llm.byte_bpe import encode_texts
from postwharf.llm.collision_search import nearest_neighbours
from postwharf.llm.jaccard import jaccard_groups
from postwharf.llm.language import fit_language_model, identify_language
from postwharf.llm.markov import fit_randomness_model, build_labelled_tokens
from postwharf.llm.mixing import mix_to_targets
from postwharf.llm.pitman_yor import score_texts
from postwharf.llm.pivot_index import embedding_groups
from postwharf.llm.quality import score_quality
from postwharf.llm.secret_scan import PATTERN_KINDS, find_secrets
from postwharf.llm.token_counts import count_tokens
from postwharf.llm.topics import with_topics
from postwharf.llm.vocabularies import resolve_vocabulary_path
from postwharf.sources import files

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def pitman_yor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity under a model trained on 6/7 of the corpus."""
    scores = score_texts(read_table(spark, data_dir, "documents"), ~_is_held_out(7))
    return scores.withColumn("trained_on", ~col("trained_on")).withColumnRenamed(
        "trained_on", "held_out"
    )


def language_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the corpus from training."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~_is_held_out(4)))
    return identify_language(
        documents.select("doc_id", _is_held_out(4).alias("held_out"), "text"), model
    ).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts by kind and a hash of the regex-matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    documents = read_table(spark, data_dir, "documents")
    return find_secrets(
        documents,
        fit_randomness_model(build_labelled_tokens(documents)),
        whole_matches=True,
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine similarity >= 0.9), its group and whether to keep it."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 by inner product, using those with an id divisible by 20 as queries."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context window of ``limit`` tokens."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(
        texts, resolve_vocabulary_path(RANK_FILE, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count, duplicate group and link count at a Jaccard threshold of 0.75."""
    groups = jaccard_groups(read_table(spark, data_dir, "documents"), count_links=True)
    return groups.select(
        "doc_id", "n_shingles", "component_id", "n_members", "kept", "n_links"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality, training on ``labels`` and unlabelled documents."""
    return score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's inclusion probability and whether it was sampled.

    The sample targets half the tokens and is raked to source, language and topic shares.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "text"
    )
    return mix_to_targets(with_topics(documents, keep_text=False))


def _is_held_out(n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)

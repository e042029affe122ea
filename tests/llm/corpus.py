"""Helpers for building small test corpora. All texts, languages and vectors are synthetic."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.made_up import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en ing".split(),
    "south": "os as ci ón que ra do ez ue ga mi ñ".split(),
    "east": "ка ро ни ле ст ва то ми пр ов".split(),
    "west": "sch ein ung ver ch ie au keit ü pf".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "ÉCOLE école\u00a0École\u2003x\u0085y \u00a0  z",
    "a\x00 a a\x00\x00 \x1c\x1f",
    "😀 𝐀𝐁 日本語。ไทย İstanbul ΣΟΦΟΣ e\u0301",
    "it's  we'LL   12345 x\n\n y <|endoftext|>z<|ENDOFTEXT|> ",
    "12345678 123456789 1234567812345678 12345678123456789",
    "ab" * 20_000,
]

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [np.nan] + [1.0] * 15,
    [-np.inf] + [1.0] * 15,
    [1.0],
]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate a text of random words, each with one to three syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with new ones."""
    words = text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def make_documents_df(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ID."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def make_embeddings_df(spark: SparkSession, vectors: list) -> DataFrame:
    """Create an embeddings DataFrame, using each vector's list index as its ID."""
    return make_df(spark, list(enumerate(vectors)), EMBEDDING_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own columns, plus one that needs quoting."""
    column_names = "id row key group cell tokens draw place node size vector label score n_tokens secrets decoded a.b".split()
    return df.withColumns(
        {name: lit("extra") for name in column_names if name not in df.columns}
    )


def write_table(data_dir: Path, table_name: str, rows: list[tuple], schema: str) -> str:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}

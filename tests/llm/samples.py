"""Small synthetic corpora and shared test helpers."""

import random
import re
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from grantloom.llm.tokens import vocabulary_file

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "no\N{NO-BREAK SPACE}break\x1cand\x85more\0nul",
    "İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x 日本語 🙂🙂",
    "it's we'LL 'tis ''s  're\n'd 12,345.6 <|endoftext|> a<|startoftext|>b",
    "x" * 300 + " " + "x" * 299 + "y",
]

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row chunk count size group start ids score id key position page block host part".split(),
    *"n_words n_tokens fingerprint language first vector _route _range a.b ____".split(),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema. Any field may be null."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and all the conflicting columns."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each conflicting name not already in ``df``."""
    return df.withColumns(
        {c: lit("extra") for c in CONFLICTING_COLUMN_NAMES if c not in df.columns}
    )


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random alphabetic words, skewed toward the start of the vocabulary."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "etaoinshrd")
    )


def edge_case_documents() -> list[tuple]:
    """Return rows with edge-case, very long and duplicate texts, and extreme, null and duplicate IDs."""
    long_text = random_text(0, 60_000)
    return [
        *enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS, 1000),
        (-(1 << 63), long_text),
        ((1 << 63) - 1, f"{long_text} and one more"),
        (None, "has no id"),
        (2000, "the same row"),
        (2000, "the same row"),
        (2001, None),
        (2001, "a lesser text"),
        (2001, "the greatest text"),
    ]


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, ordered by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^ \t-\r]+", text)


@cache
def library_tokenizer(name: str) -> Tokenizer:
    """Load the named vocabulary file as a reference ``tokenizers.Tokenizer``."""
    return Tokenizer.from_file(vocabulary_file(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text with the reference tokenizer and return its token IDs."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_ids(packed_ids: bytes) -> list[int]:
    """Decode little-endian uint32 token IDs into a list of integers."""
    return np.frombuffer(packed_ids, "<u4").tolist()

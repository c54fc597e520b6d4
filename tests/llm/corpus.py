"""Synthetic documents and helpers for testing the corpus operators."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantflow.llm.vocabulary import DEFAULT_TOKENIZER
from tests.support import create_dataframe

# Text fragments that exercise edge cases in byte-level pre-tokenization.
_EDGE_CASE_FRAGMENTS = (
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r\n",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "\0",
    "'",
    "'s",
    "'re",
    "'ll",
    "'S",
    "r",
    "e",
    "l",
    "a",
    "the",
    "ing",
    "é",
    "é",
    "中",
    "😀",
    "\U0001e5d0",
    "1",
    "00",
    "²",
    "!",
    "-",
    "=",
    ".",
    "<|endoftext|>",
    "<|",
    "|>",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_dataframe(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting, all set to 'mine'."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*column_names, "_row", "_salt", "a.b `c`")
        ),
    )


def stored_rows(folder: str, table: str = "documents") -> list[dict]:
    return pyarrow.parquet.read_table(f"{folder}/{table}.parquet").to_pylist()


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values sorted by `doc_id`, as scalars for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate a single line of random words, grouped into ten-word sentences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (position % 10 == 0 or position == num_words)
        for position, word in enumerate(words, 1)
    )


def edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(count)
    ]


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids

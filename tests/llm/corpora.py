"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.building import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "a",
    "12 34 !!",
    "zero\x00byte and\x1ccontrol\x85characters",
    "no\u00a0break\u00a0  space\u2028 \u3000  wide blanks",
    "Größe ΟΔΟΣ İstanbul e\u0301 \u0301 日本語のテキスト 📉📉 ١٢٣",
    "it's  <|endoftext|> they'll,  go.\r\n\r\n  'S",
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """words lines marks x group stratum kept size grams block key row rest others score
    n_lines n_dropped shard sequence_id offset ids start length toxic row_hash text_hash content"""


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka to mi ra ne su lo vi an er"
) -> str:
    """Generate random sentences and lines of synthetic words."""
    parts, syllable_list = [], syllables.split()
    for _ in range(num_words):
        word = "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        starts_sentence = not parts or "." in parts[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
        parts.append((word.title() if starts_sentence else word) + separator)
    return "".join(parts).rstrip()


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with id, text, `extra_schema` and conflicting columns."""
    df = create_df(
        spark, "doc_id long, text string" + (extra_schema and f", {extra_schema}"), rows
    )
    conflicting_cols = (
        F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS.split(), "a.b"]
    )
    return df.select("*", *conflicting_cols).repartition(3)


@cache
def tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


def reference_token_ids(file_name: str, text: str | None) -> list[int]:
    """Encode `text` directly with the tokenizer and append the end-of-text token id."""
    return [*tokenizer(file_name).encode(text or "", add_special_tokens=False).ids, 0]

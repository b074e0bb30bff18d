"""Helpers for building small test corpora. All texts are synthetic."""

import zlib
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ledgermart.llm.encoding import get_tokenizer_path
from tests.support import make_df, read_input_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "12 345",
    "one",
    "\x00 nul \x00",
    "ΣΊΣΥΦΟΣ İstanbul J\u030c e\u0301 \u0301",
    "漢字とかな mixed 🙂\u00a0\n\nend",
    "it's <|endoftext|> here,  too...\r\n",
    "x" * 20_000,
    "again " * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """row score digest node bucket block length rank offset ids piece start word found
    features positive host rule class_id leads training id column held_out""".split()
)


def generate_words(
    rng: Random, count: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate `count` random words from `alphabet`."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with ids starting at 0, plus `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and a column with a dot in its name."""
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Write tables as Parquet files in the layout the queries expect."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def is_held_out(doc_id: int, folds: int = 5) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == 0


def read_column_by_id(folder: str, table: str, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in read_input_rows(folder, table)}


def reference_token_ids(
    vocabulary: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the expected token ids for each text by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]

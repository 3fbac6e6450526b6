"""Test helpers and small corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.definitions import build_definition_sql
from duebook.llm.tokenizing import SPLIT_PATTERN, read_ranks

DOCUMENTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Document = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words of two to eight letters from a vocabulary shared by all texts."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(
        str(word_id).translate(str.maketrans(string.digits, "abdeiklnot")) * 2
        for word_id in word_ids
    )


def generate_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, duplicate rows and IDs, Unicode whitespace, repetition and extreme lengths."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, generate_text(1, 60)),
        (None, None),
        (4, generate_text(2, 70)),
        (4, generate_text(2, 70)),
        (4, generate_text(3, 40)),
        (0, "One"),
        (
            -5,
            "Élan\u00a0ÉLAN \u2003 straße\u0085日本語 🙂\x00\x1c it's 12'll  \n\n x\u3000 y ",
        ),
        (6, "ha " * 200),
        (7, "tick tock\r\n" * 60),
        (8, generate_text(4, 200_000)),
        (2**62, "y" * 30_000),
    ]


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_dummy_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each of `names`, using the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in names))


def to_row_counts(df: DataFrame, *columns: str) -> Counter:
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def split_words(
    text: str | None, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(LOWER_CASE if lower else {}))


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def build_tiktoken_encoding(rank_file: str | None = None) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(rank_file),
        special_tokens={},
    )


def assert_matches_sql(actual_df: DataFrame, definition_name: str, folder: str) -> None:
    """Assert that `actual_df` has the same rows as the SQL definition, comparing only the columns the SQL returns."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(build_definition_sql(definition_name))
        assert to_row_counts(actual_df, *expected.columns) == Counter(
            expected.fetchall()
        )

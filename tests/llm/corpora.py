"""Builders and helpers for small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

from tapewick.sources.scratch import literal_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row rank size shard words group place score block passage digest n_words number _is_own".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    return literal_rows(spark, list(rows), StructType.fromDDL(schema_ddl))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns | {"a.b": create_map(lit(1), lit(2))})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra conflicting columns that every operator must tolerate."""
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def generate_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    edited = list(words)
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        edited[position] = f"e{seed % 3}"
    return edited


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with null, empty and very long texts, a very long word, null IDs, and duplicate rows and IDs."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "Éé ß 日本語 😀",
        "x" * 50_000,
        " ".join(generate_words(first_id, 30_000)),
    ]
    duplicates = [
        (-5, "said twice"),
        (-5, "said twice"),
        (-6, "one id"),
        (-6, "another text"),
        (-6, None),
    ]
    return [
        *enumerate(texts, first_id),
        *duplicates,
        (None, "nameless"),
        (None, None),
        (2**63 - 1, "the last id"),
    ]


def deduplicate_by_id(rows: Iterable[tuple]) -> dict[int, str | None]:
    """Return the lexicographically smallest text for each non-null ID, ordering nulls last."""
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is None, row[1] or ""), reverse=True
    )
    return {row[0]: row[1] for row in sorted_rows if row[0] is not None}


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def positions_to_spans(positions: set[int]) -> list[dict]:
    starts, ends = (
        sorted(pos for pos in positions if pos + step not in positions)
        for step in (-1, 1)
    )
    return [
        {"first": start, "last": end} for start, end in zip(starts, ends, strict=True)
    ]

"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from minutebook.llm.corpus import SCHEMAS

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "12 34 !?",
    "a\u00a0b\x1cc\x85d",
    "\x00",
    "É😀 İß 漢字",
    "w" * 70_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: Random, count: int) -> list[str]:
    """Generate random words that are very unlikely to repeat."""
    return [
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=rng.randint(5, 11)))
        for _ in range(count)
    ]


def random_prose(
    rng: Random,
    count: int,
    syllables: Sequence[str] = ("th", "er", "on", "an", "re", "he", "in", "ed"),
) -> str:
    """Generate text from a small set of syllables, so that words recur as in natural language."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)
    )


def apply_random_edits(
    rng: Random,
    words: Sequence[str],
    num_edits: int,
    operations: str = "replace insert delete",
) -> list[str]:
    result = list(words)
    for operation in rng.choices(operations.split(), k=num_edits):
        position = rng.randrange(len(result))
        result[position : position + (operation != "insert")] = random_words(
            rng, operation != "delete"
        )
    return result


def corpus_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples of leading column values; the remaining columns are null."""
    fields = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema([(field, ARROW_TYPES[data_type]) for field, data_type in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def corpus_frame(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(corpus_table(name, rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return corpus_frame(spark, "documents", enumerate(texts))


def make_labels_df(
    spark: SparkSession, labels: Iterable[int | str | None]
) -> DataFrame:
    values = list(labels)
    label_type = "string" if any(isinstance(value, str) for value in values) else "int"
    return spark.createDataFrame(
        list(enumerate(values)), f"doc_id long, label {label_type}"
    )


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            corpus_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()


def column(df: DataFrame, name: str, sort_key: str = "doc_id") -> list:
    return [row[name] for row in collect_sorted(df.select(sort_key, name), sort_key)]

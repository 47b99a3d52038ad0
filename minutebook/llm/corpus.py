"""Read the corpus tables and join per-document results back to their source rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.llm.tasks import unique_column_name
from minutebook.session import (
    SHUFFLE_CLEANUP_SETTING,
    configure,
    materialize,
    parallelism,
    scratch_tables,
)
from minutebook.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Composite key: the document id (null maps to the maximum) and a hash that distinguishes texts sharing an id.
DOCUMENT_KEY = ("doc", "version")
NULL_DOC_ID = (1 << 63) - 1
MAX_BROADCAST_KEYS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Wrap `scratch_tables` with shuffle cleanup, so each corpus-sized shuffle is freed once its table is written."""
    was_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_tables(spark) as write_scratch:
            yield write_scratch
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `text` and the `DOCUMENT_KEY` columns for every row."""
    return docs.select(
        "text",
        *(
            key_col.alias(name)
            for name, key_col in zip(DOCUMENT_KEY, _document_key_columns())
        ),
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results` on the document key and add the columns built by `derive_columns`.

    `derive_columns` receives the matching result row as a struct, or null if there is none. `results` should be a
    materialized table, so that AQE can broadcast it if its actual size allows, or otherwise split skewed partitions.
    """
    name = unique_column_name(docs)
    result_col = F.col(name)
    join_condition = [
        result_col[field] == key_col
        for field, key_col in zip(DOCUMENT_KEY, _document_key_columns())
    ]
    joined = docs.join(
        results.select(F.struct("*").alias(name)), join_condition, "left"
    )
    return joined.withColumns(dict(derive_columns(result_col))).drop(name)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` with `keys`, whose columns are numeric. Small key sets are broadcast to avoid a shuffle."""
    can_broadcast = keys.count() <= MAX_BROADCAST_KEYS
    return rows.join(
        F.broadcast(keys) if can_broadcast else keys, keys.columns, "left_semi"
    )


def find_skewed_keys(counts: DataFrame, key: str) -> list[int]:
    """Return hashes of the keys whose `count` exceeds half a task's share of the total, for use in `salted_join`."""
    threshold = counts.agg(
        F.sum("count") / (2 * parallelism(counts.sparkSession))
    ).scalar()
    return [
        key_hash
        for (key_hash,) in counts.filter(F.col("count") > threshold)
        .select(F.xxhash64(key))
        .collect()
    ]


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one arbitrary row per id and text. Texts are shuffled only if duplicates exist."""
    duplicates = (
        select_keyed_texts(docs).groupBy(*DOCUMENT_KEY).count().filter("count > 1")
    )
    return (
        materialize(docs.dropDuplicates(["doc_id", "text"]))
        if duplicates.count()
        else docs
    )


def fold(num_folds: int) -> Column:
    """Assign each row to one of `num_folds` folds by hashing only its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _document_key_columns() -> tuple[Column, Column]:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_DOC_ID)), F.xxhash64(
        "text"
    )

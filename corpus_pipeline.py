"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve their input columns, so an operator's
result column never overwrites one of the caller's. An empty input produces an empty output.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.llm.corpus import deduplicate_documents, read_corpus_table
from minutebook.llm.decontamination import mark_benchmark_leaks
from minutebook.llm.jobs import judge_quality, pack_for_training
from minutebook.llm.near_duplicates import group_near_duplicates
from minutebook.llm.passages import remove_repeated_passages
from minutebook.session import build_session, materialize, scratch_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules. Null and empty texts fail; duplicate rows get the same result."""
    return _restored(
        judge_quality(_pack_passthrough_columns(docs), sf_dir).filter("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Rows with the same id and text are deduplicated. Null and blank texts are not grouped, and null ids sort last.
    """
    return _restored(
        group_near_duplicates(
            deduplicate_documents(_pack_passthrough_columns(docs))
        ).filter("kept"),
        docs,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop rows left with no words as a result.

    `n_chars` is updated for modified rows. Null, empty and short texts are unchanged, and duplicate rows get the
    same result.
    """
    is_modified = F.col("n_removed_words") > 0
    cleaned = remove_repeated_passages(_pack_passthrough_columns(docs)).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.when(is_modified, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        cleaned = cleaned.withColumn(
            "others", F.col("others").withField("n_chars", length)
        )
    return _restored(cleaned, docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item. Null and empty texts are kept; duplicate rows get the same result."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _restored(
        mark_benchmark_leaks(_pack_passthrough_columns(docs), benchmark).filter(
            "not contaminated"
        ),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning each piece's token ids and checksum. Null text is treated as empty."""
    return pack_for_training(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as persist_result:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _restored(df: DataFrame, input_df: DataFrame) -> DataFrame:
    return df.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in input_df.columns
        )
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the pieces, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)

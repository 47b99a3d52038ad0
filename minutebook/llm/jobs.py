"""Job entry points for the corpus operators. Each reads full tables from a directory and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.llm.corpus import filter_by_keys, fold, read_corpus_table
from minutebook.llm.decontamination import mark_benchmark_leaks
from minutebook.llm.language import fit_language_model, identify_language
from minutebook.llm.licenses import scan_licenses
from minutebook.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from minutebook.llm.packing import pack_documents
from minutebook.llm.passages import remove_repeated_passages
from minutebook.llm.quality_classifier import classify, fit_subword_classifier
from minutebook.llm.quality_rules import apply_quality_rules, fit_log_ratios
from minutebook.llm.style_tree import extract_main_text
from minutebook.llm.toxicity import fit_toxicity_model, score_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is `held_out` from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", fold(4).eqNullSafe(2)
    )
    train_docs = docs.filter("not held_out")
    model = fit_language_model(
        train_docs, train_docs.select("doc_id", F.col("lang").alias("label"))
    )
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on its text statistics and its similarity to documents labelled as high quality."""
    evaluated = judge_quality(read_corpus_table(spark, data_dir, "documents"), data_dir)
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *stat_columns, "base_failed", "kept", "log_ratio")


def toxicity(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score each document for toxicity, with the nearest examples as evidence. A third is `held_out`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = fold(3).eqNullSafe(1)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(held_out, threshold), "evidence"
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, percent: int = 80
) -> DataFrame:
    """Label each near-duplicate group with its smallest document id, and flag that document as `kept`."""
    grouped = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words, percent),
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and return each segment with a checksum of its token ids."""
    segments = pack_for_training(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    placement_columns = (
        "doc_tokens",
        "sequence_id",
        "offset",
        "context_size",
        "step_id",
        "device",
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *placement_columns,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, and report the matched items and their positions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_benchmark_leaks(docs, benchmark).select(
        "doc_id", "contaminated", "leaks"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_kind", "license_sentences")


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score each document with a classifier trained on the quality labels. A fifth is `held_out`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = fold(5).eqNullSafe(0)
    model = fit_subword_classifier(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return classify(docs, model).select(*_prediction_columns(held_out, threshold))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages by removing those that also appear in an earlier document."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "has_repeat", "n_removed_words", "removed", "text")


def judge_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Apply the quality rules to `docs`, using documents labelled as high quality in `data_dir` as the reference."""
    high_quality_ids = (
        _read_labels(docs.sparkSession, data_dir, "quality")
        .filter("label = 1")
        .select("doc_id")
    )
    reference_docs = filter_by_keys(
        read_corpus_table(docs.sparkSession, data_dir, "documents"), high_quality_ids
    )
    return apply_quality_rules(docs, fit_log_ratios(docs, reference_docs))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the tokenizer in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(
        docs, os.path.join(resolved_dir, TOKENIZER_FILE), end_id=END_OF_DOCUMENT
    )


def _read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(name).alias("label")
    )


def _prediction_columns(held_out: Column, threshold: float) -> tuple[Column | str, ...]:
    return (
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )

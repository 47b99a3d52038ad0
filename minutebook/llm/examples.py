"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.session import materialize, scratch_tables

MAX_CLASSES = 1_000


@dataclass(frozen=True)
class TrainingExamples:
    """A table of distinct texts (`text`, `label`, `doc_id`, `draw`), where `draw` is a hash of the text.

    `sizes` is the sample count per label, and `weights` is the number of labelled texts each example represents.
    """

    rows: DataFrame
    sizes: dict
    weights: dict


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> TrainingExamples:
    """Sample whole texts that have a label in `labels` (`doc_id`, `label`), up to `max_examples` and `max_bytes`.

    Classes are balanced as far as their sizes allow. Duplicate texts count once and take their most frequent label,
    the smallest on a tie. Null labels and null ids are excluded. The sample depends only on the texts and labels.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("draw", F.xxhash64("text"))
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    with scratch_tables(spark) as write_scratch:
        candidates = materialize(
            texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
            .distinct()
            .join(valid_labels, "doc_id")
            .groupBy("draw", "size")
            .agg(
                F.mode("label", deterministic=True).alias("label"),
                F.min("doc_id").alias("doc_id"),
            )
        )
        label_counts = dict(
            candidates.groupBy("label")
            .count()
            .orderBy("label")
            .limit(MAX_CLASSES + 1)
            .collect()
        )
        if len(label_counts) > MAX_CLASSES:
            raise ValueError(f"more than {MAX_CLASSES} different labels")
        sample = _select_within_budget(
            candidates, label_counts, max_examples, max_bytes
        )
        sample_df = F.broadcast(spark.createDataFrame(sample, candidates.schema))
        rows = write_scratch(
            texts.join(sample_df, ["doc_id", "draw"])
            .select("text", "label", "doc_id", "draw")
            .distinct()
        )
    sizes = dict(sorted(Counter(sample["label"].to_pylist()).items()))
    return TrainingExamples(
        rows,
        sizes,
        {label: label_counts[label] / size for label, size in sizes.items()},
    )


def _select_within_budget(
    candidates: DataFrame, label_counts: dict, max_examples: int, max_bytes: int
) -> pa.Table:
    """Select the top candidates by expected rank within their label, skipping any over the remaining byte budget."""
    if not label_counts:
        return candidates.toArrow()
    label_count = F.create_map(
        *(F.lit(value) for entry in label_counts.items() for value in entry)
    )[F.col("label")]
    rank = F.shiftrightunsigned("draw", 1).cast("double") * label_count
    top_candidates = candidates.orderBy(rank, "draw").limit(max_examples).toArrow()
    selected_indices, remaining_bytes = [], max_bytes
    for index, size in enumerate(top_candidates["size"].to_pylist()):
        if size <= remaining_bytes:
            selected_indices.append(index)
            remaining_bytes -= size
    return top_candidates.take(pa.array(selected_indices, pa.int64()))

"""Tests for jobs, operators and pipeline stages on edge-case and empty tables, and for parity with reference SQL."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from minutebook.llm import jobs, sql
from minutebook.llm.__main__ import main
from minutebook.llm.corpus import read_corpus_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_labels_df,
    random_prose,
    write_corpus,
)
from tests.rows import collect_dicts, collect_tuples

# Input column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept label draw doc version node key size content keys component_id n_words n_removed_words has_repeat "
    "removed leaks contaminated licenses host nodes row start end count ids lang_pred evidence _work0 a.b"
).split()

EXPECTED_SCHEMAS = {
    jobs.language_id: "doc_id:bigint held_out:boolean lang_pred:string score:double",
    jobs.quality_rules: "doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint n_dup_lines:bigint "
    "n_repeat_words:bigint base_failed:boolean kept:boolean",
    jobs.toxicity: "doc_id:bigint held_out:boolean score:double predicted:int",
    jobs.main_text: "page_id:bigint url:string text:string n_chars:bigint",
    jobs.near_duplicates: "doc_id:bigint n_shingles:bigint component_id:bigint kept:boolean",
    jobs.packed_sequences: "doc_id:bigint start:bigint length:bigint ids_crc32:bigint doc_tokens:bigint "
    "sequence_id:bigint offset:bigint",
    jobs.benchmark_leaks: "doc_id:bigint contaminated:boolean",
    jobs.license_scan: "doc_id:bigint licenses:array<string> license_kind:string",
    jobs.quality_scores: "doc_id:bigint held_out:boolean score:double predicted:int",
    jobs.repeated_passages: "doc_id:bigint has_repeat:boolean n_removed_words:bigint",
    corpus_pipeline.run: "doc_id:bigint start:bigint length:bigint",
}
STAGES = dict(corpus_pipeline.STAGES)


def make_model_operator(
    fit: Callable, predict: Callable, *labels: int | str | None
) -> Callable[[DataFrame, str], DataFrame]:
    return lambda docs, _: predict(
        docs, fit(docs, make_labels_df(docs.sparkSession, labels * 8))
    )


OPERATORS = {
    "language": make_model_operator(
        jobs.fit_language_model, jobs.identify_language, "aa", None, "bb"
    ),
    "toxicity": make_model_operator(
        jobs.fit_toxicity_model, jobs.score_toxicity, 0, None, 1
    ),
    "classifier": make_model_operator(
        jobs.fit_subword_classifier, jobs.classify, 0, None, 1
    ),
    "rules": jobs.judge_quality,
    "groups": lambda docs, _: jobs.group_near_duplicates(docs),
    "passages": lambda docs, _: jobs.remove_repeated_passages(docs),
    "leaks": lambda docs, _: jobs.mark_benchmark_leaks(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "licenses": lambda docs, _: jobs.scan_licenses(docs),
    "pages": lambda docs, _: jobs.extract_main_text(
        docs.withColumns({"html": F.col("text"), "url": F.col("source")})
    ),
}


@contextmanager
def side_by_side(
    runs: Mapping[object, Callable[[], object]],
) -> Iterator[dict[object, Future]]:
    """Run the callables concurrently and yield their futures, since jobs on tiny tables mostly wait."""
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run) for name, run in runs.items()}


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory) -> Iterator[dict[object, Future]]:
    corpus_dir = write_corpus(tmp_path_factory.mktemp("empty"))

    def run_job(job: Callable) -> tuple[str, list]:
        result = job(spark, corpus_dir)
        return " ".join(map(":".join, result.dtypes)), result.collect()

    with side_by_side(
        {job: partial(run_job, job) for job in EXPECTED_SCHEMAS}
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def awkward_rows() -> list[tuple]:
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(rng, 60_000),
        *(random_prose(rng, 80) for _ in range(10)),
    ]
    rows = [
        (doc_id, text, "aa", "https://a.example/", 0)
        for doc_id, text in enumerate(texts)
    ]
    return rows + [
        rows[-1],
        rows[-1],
        (None, None),
        (None, random_prose(rng, 80)),
        (10, random_prose(rng, 80)),
        (-(2**63), "x"),
    ]


@pytest.fixture(scope="module")
def on_awkward(spark, tmp_path_factory, awkward_rows) -> Iterator[dict[object, Future]]:
    labels = [(10, 1, 0), (10, 0, None), (None, 1, 1), (11, None, 1)]
    tables = {"documents": awkward_rows, "labels": labels, "benchmark": [(None, None)]}
    corpus_dir = write_corpus(tmp_path_factory.mktemp("awkward"), **tables)
    docs = read_corpus_table(spark, corpus_dir, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs"))
    )
    runs = OPERATORS | {name: partial(stage, spark) for name, stage in STAGES.items()}
    with side_by_side(
        {
            name: lambda run=run: run(docs, corpus_dir).toArrow()
            for name, run in runs.items()
        }
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(on_empty, job):
    schema, rows = on_empty[job].result()
    assert schema.startswith(EXPECTED_SCHEMAS[job]) and rows == []


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_edge_case_rows_and_treats_duplicates_identically(
    on_awkward, awkward_rows, name
):
    result: pa.Table = on_awkward[name].result()
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        row[0] for row in awkward_rows
    )
    assert len(set(result.column_names)) == len(result.column_names) and set(
        CONFLICTING_COLUMNS
    ) < set(result.column_names)
    assert all(
        set(result[col].to_pylist()) == {"theirs"}
        for col in ("doc", "node", "host", "_work0", "a.b")
    )
    assert not any(
        result[col].null_count
        for col in set(result.column_names[5:]) - {"component_id", "html", "url"}
    )
    first, *duplicates = (row for row in result.to_pylist() if row["doc_id"] == 19)
    assert duplicates == [first, first]


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", 11),
        ("near_duplicates", 3),
        ("repeated_passages", 0),
        ("decontamination", 0),
    ],
)
def test_stage_preserves_input_columns_and_values(
    on_awkward, awkward_rows, name, dropped
):
    result: pa.Table = on_awkward[name].result()
    assert result.column_names == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    input_counts = Counter(
        (*row, *[None] * (5 - len(row)), *["theirs"] * len(CONFLICTING_COLUMNS))
        for row in awkward_rows
    )
    assert Counter(tuple(row.values()) for row in result.to_pylist()) <= input_counts
    assert len(result) == len(awkward_rows) - dropped


def test_packing_stage_packs_all_edge_case_rows(on_awkward, awkward_rows):
    assert on_awkward["packing"].result()["start"].to_pylist().count(0) == len(
        awkward_rows
    )


def test_cli_runs_job_with_options(spark, tmp_path):
    main(
        [
            "quality_scores",
            write_corpus(tmp_path, documents=[(1, "a")]),
            str(tmp_path / "out"),
            "--threshold",
            "0.6",
        ]
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out")), "score", "predicted"
    ) == [(0.5, 0)]


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(2)
    clean_texts = [random_prose(rng, 200) for _ in range(40)]
    item = random_prose(rng, 25)
    unique_text = random_prose(rng, 150)
    halves = [" ".join(text.split()[:100]) for text in clean_texts]
    dirty_texts = [
        f"{unique_text}\n{halves[2]}",
        f"{halves[3]} {halves[4]}",
        clean_texts[0],
        " ".join(apply_random_edits(rng, clean_texts[1].split(), 2)),
        f"{random_prose(rng, 90)} {item} {random_prose(rng, 90)}",
        "too short",
        *(random_prose(rng, 200).replace(" ", "$$$ ") for _ in range(4)),
    ]
    docs = [
        (doc_id, text, "aa", "web", len(text))
        for doc_id, text in enumerate(clean_texts + dirty_texts)
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=docs,
        labels=[(doc_id, 1) for doc_id in range(20)],
        benchmark=[(0, item)],
    )

    pieces = collect_dicts(corpus_pipeline.run(spark, corpus_dir))
    assert {piece["doc_id"] for piece in pieces} == set(range(41))
    assert all(piece["ids_crc32"] == zlib.crc32(piece["ids"]) for piece in pieces)
    deduplicated_df = STAGES["repeated_passages"](
        spark, read_corpus_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert collect_tuples(deduplicated_df.filter("doc_id = 40"), "text", "n_chars") == [
        (f"{unique_text}\n", len(unique_text) + 1)
    ]


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.quality_rules, sql.TEXT_STATISTICS),
        (jobs.near_duplicates, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["statistics", "groups"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    conn = duckdb.connect()
    conn.read_parquet(str(Path(sample_dir) / "documents.parquet")).create_view(
        "documents"
    )
    expected = conn.sql(statement)
    assert collect_tuples(job(spark, sample_dir), *expected.columns) == sorted(
        expected.fetchall()
    )

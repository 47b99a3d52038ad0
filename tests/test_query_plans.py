"""Tests for Spark query plans: scan pruning, partial aggregation, single-pass parsing and the shared directory."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from minutebook import session
from minutebook.operators import decode, ingest, retention
from minutebook.plans import counting, serving
from minutebook.sources.location import Location
from minutebook.sources.store import Store
from minutebook.sources.tables import read_table
from tests.rows import at, collect_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_minute_rollup_prunes_columns_and_aggregates_before_both_shuffles(
    spark, sample_dir, plan_of
):
    plan = plan_of(counting.minute_rollup(spark, sample_dir))
    assert (
        "ReadSchema: struct<seq:bigint,event_id:string,event_type:string,value:double,occurred_at:timestamp>"
        in plan
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2
    assert "partial_min_by" in plan and "partial_sum" in plan


def test_time_filters_are_pushed_down_to_scan(spark, sample_dir, tmp_path, plan_of):
    assert "GreaterThanOrEqual(bucket,2026-03-02T14:21:00.000Z)" in plan_of(
        serving.timeseries(spark, sample_dir)
    )
    store = Store(spark, str(tmp_path))
    store.load(rollups=read_table(spark, sample_dir, "stored_rollups"))
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2026-03-02", plan_of(store.rollups(since=at()))
    )


def test_json_is_parsed_once_without_shuffle(spark, sample_dir, plan_of):
    ingest_df = ingest.build_ingest_records(
        ingest.validate_requests(read_table(spark, sample_dir, "ingest_requests"))
    )
    decoded_df = decode.decode_payloads(read_table(spark, sample_dir, "log_messages"))
    for plan in (
        plan_of(ingest_df.filter(ingest.is_accepted())),
        plan_of(decoded_df.filter(decode.is_usable())),
    ):
        assert plan.count("parseJson") == 1
        assert "Exchange" not in plan and "Python" not in plan


def test_hot_key_rows_are_limited_before_shuffle(spark, plan_of):
    skewed_df = spark.range(10_000).selectExpr(
        "'stuck' || id % 2 AS event_id", "id AS at", "id AS seq"
    )
    with retention.passing_rows(
        skewed_df, 5000, retention.MAX_ROWS_PER_INTERVAL
    ) as passed_df:
        assert f"row_number(), {retention.MAX_ROWS_PER_INTERVAL}, Partial" in plan_of(
            passed_df
        )


def test_intermediate_results_are_written_to_shared_directory(spark):
    root = session.shared_root(spark).removeprefix("file:")
    assert all(
        root in file for file in session.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_context_deletes_only_its_own_temporary_tables(spark):
    def table_exists(df: DataFrame) -> bool:
        return Location.from_uri(spark, df.inputFiles()[0]).exists()

    outer_df = session.materialize(spark.range(1))
    with session.scratch_tables(spark) as keep:
        inner_df = session.materialize(outer_df)
        result_df = keep(inner_df)
    assert [table_exists(df) for df in (outer_df, inner_df, result_df)] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("job", [counting.bounded_batches, counting.dedupe_first_wins])
def test_result_is_unchanged_when_lost_shuffle_output_is_recomputed(
    spark, awkward_dir, job
):
    result_df = job(spark, awkward_dir)
    expected = collect_tuples(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_tuples(result_df) == expected


def test_rejects_cluster_without_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "an.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor"):
        session.new_work_dir(spark, "anything")

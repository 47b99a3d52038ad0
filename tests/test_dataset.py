from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from minutebook.sources.feeds import replay
from minutebook.streaming.runner import consume


def test_replay_streams_unsorted_table_in_order_across_multiple_batches(
    spark, tmp_path
):
    feed = replay(
        spark.range(80_000).orderBy(F.hash("id")), ["id"], str(tmp_path / "a feed")
    )
    batch_stats = []
    consume(
        feed.stream(spark),
        lambda batch_df, _: batch_stats.append(
            batch_df.agg(F.min("id"), F.max("id"), F.count("*")).first()
        ),
        str(tmp_path / "progress"),
    )
    assert len(batch_stats) >= 3 and feed.files_per_batch > 1
    assert [min_id for min_id, _, _ in batch_stats] == [0] + [
        max_id + 1 for _, max_id, _ in batch_stats[:-1]
    ]
    assert sum(row_count for _, _, row_count in batch_stats) == 80_000


def test_replay_reuses_files_for_same_input_and_rejects_changed_input(spark, tmp_path):
    path = str(tmp_path / "feed")
    files = replay(spark.range(3), ["id"], path).read(spark).inputFiles()
    assert sorted(
        replay(spark.range(3), ["id"], path).read(spark).inputFiles()
    ) == sorted(files)
    for changed_df in (spark.range(9), spark.range(1, 4)):
        with pytest.raises(ValueError, match="has changed"):
            replay(changed_df, ["id"], path)

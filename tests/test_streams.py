"""Streaming recovery tests: stop each stream, delete its last checkpoint commit, and restart with late and duplicate rows."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabwright.runtime import storage
from tabwright.runtime.bounds import local_table
from tabwright.streaming import risk, runs, sales
from tabwright.streaming.tables import AppendTable, KeyedTable
from tests.helpers import rows

STREAMS = {
    "reports": (
        "patient_requests",
        risk.REQUEST_SCHEMA,
        risk.start_reports,
        risk.reports_table,
    ),
    "latest_risk": (
        "patient_requests",
        risk.REQUEST_SCHEMA,
        risk.start_latest_risk,
        risk.latest_risk_table,
    ),
    "daily_bands": (
        "patient_requests",
        risk.REQUEST_SCHEMA,
        risk.start_daily_bands,
        risk.daily_bands_table,
    ),
    "daily_metrics": (
        "risk_score_log",
        risk.SCORE_SCHEMA,
        risk.start_daily_metrics,
        risk.daily_metrics_table,
    ),
    "sale_replies": (
        "sale_requests",
        sales.REQUEST_SCHEMA,
        sales.start_replies,
        sales.replies_table,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_after_crash_recovery_matches_single_batch_run(
    spark, small_dir, tmp_path, name
):
    source_table, schema, start_query, get_output_table = STREAMS[name]
    model_args = [] if name == "daily_metrics" else [small_dir]
    input_dir = tmp_path / "inbox"
    events = pq.read_table(f"{small_dir}/{source_table}.parquet")
    reversed_events = events.take(np.arange(len(events))[::-1])
    input_dir.mkdir()

    def run_stream(output_dir):
        stream_df = runs.file_stream(spark, str(input_dir), schema, files_per_batch=9)
        start_query(
            stream_df, *model_args, runs.Run(str(output_dir), state_partitions=2)
        ).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        return rows(get_output_table(spark, str(output_dir)).read())

    pq.write_table(
        reversed_events.slice(0, len(events) // 2), input_dir / "first.parquet"
    )
    partial_result = run_stream(tmp_path / "crashed")
    for commit_file in (tmp_path / "crashed" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    pq.write_table(
        reversed_events.slice(len(events) // 4), input_dir / "second.parquet"
    )

    assert (
        partial_result
        != run_stream(tmp_path / "crashed")
        == run_stream(tmp_path / "at_once")
    )


def test_sale_stream_output_is_unchanged_when_weights_are_not_broadcast(
    spark, small_dir, request
):
    expected = rows(sales.sale_inference_stream(spark, small_dir))
    request.getfixturevalue("tiny_limits")
    assert rows(sales.sale_inference_stream(spark, small_dir)) == expected


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), 0)
    with pytest.raises(InterruptedError), storage.replacing(
        spark, f"{tmp_path}/batch_no=1"
    ) as staging_path:
        spark.range(2, 4).write.parquet(staging_path)
        raise InterruptedError
    assert rows(table.read()) == [(0,), (1,)]
    table.append(spark.range(2, 4), 1)
    assert rows(table.read()) == [(0,), (1,), (2,), (3,)]


def test_keyed_table_merges_upserts_across_snapshots_and_ignores_replayed_batches(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key int, n bigint"
    table = KeyedTable(spark, str(tmp_path), schema, sum_by_key, snapshot_every=2)
    assert rows(table.read()) == []
    for batch_no in (0, 1, 1, 2, 2, 3):
        table.upsert(
            local_table(spark, [(batch_no % 2, 1), (9, 1), (9, 1)], schema), batch_no
        )
    assert rows(table.read()) == [(0, 2), (1, 2), (9, 8)]
    assert [path.name[13:] for path in sorted(tmp_path.glob("0*"))] == [
        "changes",
        "changes",
        "snapshot",
        "changes",
    ]

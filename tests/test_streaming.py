"""Tests that streaming results match batch results across micro-batch splits and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starlens.schema import SALES
from starlens.streaming import plumbing, replays_sql
from starlens.streaming.live_reports import (
    DoctorProfiles,
    RegionalTrends,
    RepLeaderboards,
)
from starlens.streaming.plumbing import stream_sales
from tests.comparing import assert_matches_sql
from tests.deliveries import make_sales_csv

STATEMENTS = {
    RegionalTrends: replays_sql.WEEKLY_REGIONAL_TRENDS_SQL,
    DoctorProfiles: replays_sql.LIVE_DOCTOR_PROFILES_SQL,
    RepLeaderboards: replays_sql.QUARTERLY_LEADERBOARDS_SQL,
}


def run_with_failure_after_write(job, handler_name: str, source) -> None:
    """Run a job that fails after writing its micro-batch, so Spark replays it on restart."""
    write_batch = getattr(job, handler_name)

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    setattr(job, handler_name, write_then_fail)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.start(source).awaitTermination()


@pytest.mark.parametrize("kind", STATEMENTS)
def test_live_reports_are_exactly_once_across_restarts(
    spark, awkward, tmp_path, kind, settings
):
    settings({"spark.sql.shuffle.partitions": "2"})
    sales = pq.read_table(f"{awkward}/fact_sales.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for part in range(3):
        pq.write_table(
            sales.take(list(range(part, len(sales), 3))),
            landing_dir / f"{part}.parquet",
        )
        report = kind(spark, awkward, f"{tmp_path}/report")
        stream_df = stream_sales(spark, str(landing_dir))
        if part == 1:
            run_with_failure_after_write(report, "store_batch", stream_df)
        else:
            report.start(stream_df).awaitTermination()
    assert_matches_sql(report.read(), awkward, STATEMENTS[kind])


def test_backlog_batches_respect_size_limit_without_splitting_deliveries(
    spark, tmp_path, monkeypatch
):
    content = make_sales_csv((1, 1))
    for delivery_no in (30, 4, 100, 2, 9):
        csv_dir = tmp_path / f"inbox/delivery_no={delivery_no}/fact_sales.csv"
        csv_dir.mkdir(parents=True)
        for part_name in ("a", "b [1]"):
            (csv_dir / part_name).write_text(content)
    monkeypatch.setattr(plumbing, "MAX_BATCH_BYTES", 5 * len(content))
    batches = {}

    def record_batch(batch_df, batch_id):
        batches[batch_id] = sorted(row.delivery_no for row in batch_df.collect())

    inbox_dir = f"{tmp_path}/inbox"
    state_dir = f"{tmp_path}/state"
    plumbing.start_delivery_stream(
        spark, inbox_dir, SALES, record_batch, state_dir, None
    ).awaitTermination()
    assert batches == {0: [2, 2, 4, 4], 1: [9, 9, 30, 30], 2: [100, 100]}

"""The live error count over hand-built micro-batches: revision, lateness, restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logscope.sinks import read_upserted
from logscope.streaming.error_windows import (
    WINDOW_SCHEMA,
    error_window_stream,
    start_error_windows,
    upsert_each_batch,
)
from logscope.streaming.checkpoints import checkpoint_location


def line(clock: str, code: int) -> str:
    """A made-up request line at 2025-02-02 ``clock`` UTC with status ``code``."""
    return f'10.0.0.1 - - [02/Feb/2025:{clock} +0000] "GET /a HTTP/1.1" {code} 12'


# One list of lines per micro-batch, in arrival order.
BATCHES = [
    [line("15:19:50", 404), line("15:19:59", 404), line("15:19:55", 500), line("15:20:00", 404),
     line("15:19:51", 200), line("15:19:52", 403), '10.0.0.1 - - [bad] "GET /a HTTP/1.1" 404 12', "junk"],
    [line("15:30:00", 200)],
    [line("15:19:53", 404)],
    [line("15:21:05", 500)],
    [line("15:19:54", 500)],
    [line("15:19:56", 404), line("15:20:01", 404)],
]


def at(clock: str) -> dt.datetime:
    h, m, s = map(int, clock.split(":"))
    return dt.datetime(2025, 2, 2, h, m, s)


# Each batch is processed by its own run that resumes from the checkpoint.
# The watermark a run reaches (latest error time minus one minute) is in force
# from the start of the next run, so 15:19:54 (batch 4) and 15:19:56 (batch 5)
# are dropped: their windows ended before 15:20:05, one minute behind the
# 15:21:05 seen earlier. Every other error row is counted, late ones included
# while their window is still open (15:19:53 in batch 2).
FINAL = {
    (at("15:19:50"), "404"): 3,
    (at("15:19:50"), "500"): 1,
    (at("15:20:00"), "404"): 2,
    (at("15:21:00"), "500"): 1,
}


def land(spark, folder: str, lines: list[str]) -> None:
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.mode("append").parquet(folder)


def table(spark, target: str) -> dict:
    rows = read_upserted(spark, target, WINDOW_SCHEMA).collect()
    for r in rows:
        assert r.end_time - r.start_time == dt.timedelta(seconds=10)
    return {(r.start_time, r.code): r["count"] for r in rows}


def test_late_rows_revise_until_the_watermark_passes(spark, scratch):
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    seen = []
    for i, batch in enumerate(BATCHES):
        land(spark, landing, batch)
        stream = spark.readStream.schema("value string").parquet(landing)
        start_error_windows(stream, target, ckpt, reset=(i == 0), once=True, state_partitions=2).awaitTermination()
        seen.append(table(spark, target))
    assert seen[0] == {(at("15:19:50"), "404"): 2, (at("15:19:50"), "500"): 1, (at("15:20:00"), "404"): 1}
    assert seen[1] == seen[0]
    assert seen[2][(at("15:19:50"), "404")] == 3
    assert seen[3][(at("15:21:00"), "500")] == 1
    assert seen[4] == seen[3]
    assert seen[5] == FINAL


def test_upsert_replay_after_a_crash_counts_each_row_once(spark, scratch):
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    crashed = []
    write = upsert_each_batch(target)

    def crash_once_after_writing(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 2 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated loss of the job after its write")

    location = checkpoint_location(spark, ckpt)
    for i, batch in enumerate(BATCHES):
        land(spark, landing, batch)
        for _attempt in range(2):
            stream = spark.readStream.schema("value string").parquet(landing)
            query = (
                error_window_stream(stream).writeStream.outputMode("update")
                .foreachBatch(crash_once_after_writing)
                .option("checkpointLocation", location)
                .trigger(availableNow=True)
                .start()
            )
            try:
                query.awaitTermination()
                break
            except Exception:
                assert crashed, "only the simulated crash may stop the query"
    assert crashed == [2]
    assert table(spark, target) == FINAL


def test_reset_empties_target_and_starts_a_new_checkpoint(spark, scratch):
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    land(spark, landing, BATCHES[0])
    stream = spark.readStream.schema("value string").parquet(landing)
    start_error_windows(stream, target, ckpt, reset=True, once=True).awaitTermination()
    first = checkpoint_location(spark, ckpt)
    assert len(table(spark, target)) == 3
    start_error_windows(stream, target, ckpt, reset=True, once=True).awaitTermination()
    assert checkpoint_location(spark, ckpt) != first
    # A new generation reads the landed batch again from scratch: same table, no double counts.
    assert table(spark, target) == {(at("15:19:50"), "404"): 2, (at("15:19:50"), "500"): 1,
                                    (at("15:20:00"), "404"): 1}


def test_stream_transform_on_a_batch_frame_counts_everything(spark):
    lines = spark.createDataFrame([(v,) for b in BATCHES for v in b], "value string")
    got = {(r.start_time, r.code): r["count"] for r in error_window_stream(lines).collect()}
    assert got == {(at("15:19:50"), "404"): 4, (at("15:19:50"), "500"): 2,
                   (at("15:20:00"), "404"): 2, (at("15:21:00"), "500"): 1}


@pytest.mark.parametrize("window", ["1 hour"])
def test_hourly_windows_count_many_rows(spark, window):
    lines = spark.createDataFrame([(v,) for b in BATCHES for v in b], "value string")
    got = error_window_stream(lines, window=window).select("code", "count").collect()
    assert sorted((r.code, r["count"]) for r in got) == [("404", 6), ("500", 3)]
    assert error_window_stream(lines, window=window).where(F.col("count") > 1).count() == 2

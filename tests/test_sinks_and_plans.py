"""Sinks (overwrite, upsert, reset), the replay source, and the shape of physical plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logscope.plans import batch
from logscope.sinks import VersionedTable, mongodb_upsert_options, overwrite, read_upserted, reset_upserted, upsert, versions
from logscope.sources.replay import Recording
from logscope.streaming.error_windows import WINDOW_SCHEMA

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")


def windows(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime(2025, 2, 8, h, m, s), dt.datetime(2025, 2, 8, h, m, s) + dt.timedelta(seconds=10), c, n)
         for h, m, s, c, n in rows],
        WINDOW_SCHEMA,
    )


def as_dict(df):
    return {(r.start_time, r.code): r["count"] for r in df.collect()}


def test_upsert_replaces_by_key_and_is_idempotent(spark, scratch):
    target = f"{scratch}/t"
    first = windows(spark, [(9, 0, 0, "404", 1), (9, 0, 10, "500", 2), (10, 0, 0, "404", 5)])
    upsert(first, target, ["start_time", "end_time", "code"])
    second = windows(spark, [(9, 0, 0, "404", 3), (11, 0, 0, "500", 1)])
    upsert(second, target, ["start_time", "end_time", "code"])
    upsert(second, target, ["start_time", "end_time", "code"])
    got = as_dict(read_upserted(spark, target, WINDOW_SCHEMA))
    assert got == {
        (dt.datetime(2025, 2, 8, 9, 0, 0), "404"): 3,
        (dt.datetime(2025, 2, 8, 9, 0, 10), "500"): 2,
        (dt.datetime(2025, 2, 8, 10, 0, 0), "404"): 5,
        (dt.datetime(2025, 2, 8, 11, 0, 0), "500"): 1,
    }
    reset_upserted(spark, WINDOW_SCHEMA, target)
    assert read_upserted(spark, target, WINDOW_SCHEMA).count() == 0
    upsert(second, target, ["start_time", "end_time", "code"])
    assert read_upserted(spark, target, WINDOW_SCHEMA).count() == 2


def test_overwrite_replaces_everything(spark, scratch):
    target = f"{scratch}/o"
    overwrite(spark.range(5), target)
    overwrite(spark.range(2), target)
    assert spark.read.parquet(target).count() == 2


def test_mongodb_options_replace_by_key():
    assert mongodb_upsert_options("stream_errors", ["start_time", "end_time", "code"]) == {
        "collection": "stream_errors", "operationType": "replace", "idFieldList": "start_time,end_time,code"}


def test_upsert_reads_only_the_hours_it_touches(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/t", WINDOW_SCHEMA)
    hour = F.floor(F.unix_seconds("start_time") / 3600)
    keys = ["start_time", "end_time", "code"]
    table.upsert(windows(spark, [(h, 0, 0, "404", h) for h in range(6)]), keys, hour)
    read = []
    rows_of = table._rows
    monkeypatch.setattr(table, "_rows", lambda parts: read.append(rows_of(parts)) or read[-1])
    table.upsert(windows(spark, [(4, 0, 0, "404", 9), (4, 0, 10, "404", 1)]), keys, hour)
    (four,) = {f for frame in read for f in frame.inputFiles()}
    assert f"{int(dt.datetime(2025, 2, 8, 4, tzinfo=dt.timezone.utc).timestamp()) // 3600}/" in four
    assert sorted(as_dict(table.read()).values()) == [0, 1, 1, 2, 3, 5, 9]


def test_a_job_lost_while_writing_changes_nothing(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/t", WINDOW_SCHEMA)
    table.replace(windows(spark, [(9, 0, 0, "404", 1)]))
    before = as_dict(table.read())
    for write in (table.replace, table.append):
        with monkeypatch.context() as lost:
            lost.setattr(table, "_publish", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                write(windows(spark, [(9, 0, 0, "404", 7)]))
        assert as_dict(table.read()) == before
    table.append(windows(spark, [(9, 0, 0, "500", 2)]))
    assert sorted(as_dict(VersionedTable(spark, f"{scratch}/t", WINDOW_SCHEMA).read()).values()) == [1, 2]


def test_a_writer_clears_only_its_own_old_versions(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "KEPT_VERSIONS", 2)
    folder = f"{scratch}/t"
    VersionedTable(spark, folder, WINDOW_SCHEMA).replace(windows(spark, [(9, 0, 0, "404", 0)]))
    (earlier,) = os.listdir(f"{folder}/data")
    table = VersionedTable(spark, folder, WINDOW_SCHEMA)
    for n in range(6):
        table.replace(windows(spark, [(9, 0, 0, "404", n)]))
    assert list(as_dict(table.read()).values()) == [5]
    left = os.listdir(f"{folder}/data")
    assert earlier in left and len(left) <= 4


def test_recordings_keep_the_order(spark, scratch):
    rows = [("b", 1, "x"), ("a", 3, "y"), ("a", 1, "z"), ("a", 1, "z"), ("b", 5, "w")] + [("c", i, "v") for i in range(50)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string").repartition(5)
    feed = Recording(df, ["file_name", "line_no"], f"{scratch}/feed", micro_batches=8)
    seen = []
    for share in (0.5, 1.0):
        feed.release(share)
        query = feed.stream().writeStream.foreachBatch(
            lambda batch, _: seen.append([tuple(r) for r in batch.select("file_name", "line_no").collect()])
        ).option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True).start()
        query.awaitTermination()
    batches = [sorted(b) for b in seen if b]
    assert len(batches) > 4 and sum(batches, []) == sorted((f, n) for f, n, _ in rows)


@pytest.mark.parametrize("name", ["http_code_report", "top_ips", "count_by_ip", "parse_clf", "late_error_rows",
                                  "error_windows_hourly", "requests_per_minute", "approx_top_ips",
                                  "error_spike_anomalies", "parse_quality_by_file", "grammar_mismatch_lines"])
def test_plans_have_no_python_steps(spark, data_root, name):
    job = getattr(batch, name)
    kwargs = {"show": False} if name == "http_code_report" else {}
    plan = job(spark, f"{data_root}/sf0.001", **kwargs)._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_builtin_labels_are_jvm_literals(spark):
    from logscope.functions.labels import default_labels

    plan = default_labels(spark)._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan and "Generate inline" in plan


def test_parse_runs_the_strict_regex_once(spark, data_root):
    from logscope.functions.grammar import STRICT_CLF

    for name in ("parse_clf", "count_by_ip", "parse_quality_by_file"):
        job = getattr(batch, name)
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert plan.count(STRICT_CLF[:40]) == 1, (name, plan)


def test_reports_sharing_a_table_keep_their_own_results(spark, data_root):
    tables = f"{data_root}/sf0.001"
    built_in = batch.http_code_report(spark, tables, show=False)
    looked_up = batch.http_code_report_labels(spark, tables)
    labels_a = {r.description for r in built_in.collect()}
    labels_b = {r.description for r in looked_up.collect()}
    assert "Ressource non trouvée" in labels_a and "Ressource non trouvée" not in labels_b

"""Streaming jobs equal their batch forms, whatever the micro-batches and restarts."""

import json
import os
import random
import shutil
import tempfile

import pyarrow.compute as pc
from pyspark.sql import functions as F
import pyarrow.parquet as pq
import pytest

from tessera.operators import outbox as O
from tessera.plans import jobs as job_plans
from tessera.plans import results
from tessera.sources.tables import read_table
from tessera.streaming import fan_in, job_table, relay, session_state
from tessera.streaming.sources import read_table_stream
from tests.compare import compare, duck


def _stage(src_root: str, dst_root: str, name: str, parts: int, sort_key: str, start: int = 0,
           stop: int | None = None) -> None:
    """Land a table as ``parts`` files in ``sort_key`` order (rows shuffled
    within each file), writing files start..stop-1."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[(sort_key, "ascending")]))
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    stop = parts if stop is None else stop
    for i in range(start, stop):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        rev = chunk.take(list(range(chunk.num_rows - 1, -1, -1)))
        pq.write_table(rev, os.path.join(folder, f"part-{i:04d}.parquet"))


@pytest.fixture()
def stage(sf001):
    folder = tempfile.mkdtemp(prefix="tessera-stream-test-")
    shutil.copy(os.path.join(sf001, "tasks.parquet"), os.path.join(folder, "tasks.parquet"))
    shutil.copy(os.path.join(sf001, "training_jobs.parquet"), os.path.join(folder, "training_jobs.parquet"))
    return folder


def test_fan_in_survives_small_batches_and_a_restart(spark, sf001, stage):
    _stage(sf001, stage, "result_messages", parts=12, sort_key="arrived_at", stop=5)
    out = os.path.join(stage, "out")
    ckpt = os.path.join(stage, "ckpt")
    tasks = read_table(spark, stage, "tasks")
    for _ in range(2):
        q = fan_in.start_fan_in(read_table_stream(spark, stage, "result_messages", max_files_per_trigger=1),
                                tasks, out, ckpt, available_now=True)
        q.awaitTermination(600)
        assert q.exception() is None
        # The remaining files land after the first run stopped.
        _stage(sf001, stage, "result_messages", parts=12, sort_key="arrived_at", start=5)
    ok, msg = compare(fan_in.task_status(spark, out), duck(sf001), results.COLLECT_RESULTS_SQL)
    assert ok, msg


def test_job_table_stream_in_small_batches(spark, sf001, stage):
    # Updates land in reverse update order, so lower ids arrive after higher ones.
    _stage(sf001, stage, "job_updates", parts=6, sort_key="changed_at")
    jobs = read_table(spark, stage, "training_jobs")
    table = os.path.join(stage, "table")
    q = job_table.start_job_table_stream(spark, jobs, read_table_stream(spark, stage, "job_updates", 1), table,
                                         os.path.join(stage, "rejects"), os.path.join(stage, "ckpt"),
                                         available_now=True)
    q.awaitTermination(600)
    assert q.exception() is None
    got = job_table.current_jobs(spark, table, jobs)
    sql = ("WITH " + job_plans.CURRENT_CTE +
           " SELECT training_job_id, status, zip_path, metrics, error_msg, ray_job_id, updated_at FROM cur")
    ok, msg = compare(got, duck(sf001), sql)
    assert ok, msg


def test_relay_publishes_each_known_event_once(spark, sf001, stage):
    _stage(sf001, stage, "outbox", parts=4, sort_key="outbox_id")
    out = os.path.join(stage, "out")
    q = relay.start_relay(read_table_stream(spark, stage, "outbox", 1), out, os.path.join(stage, "ckpt"),
                          available_now=True)
    q.awaitTermination(600)
    assert q.exception() is None
    got = relay.published(spark, out)
    expected = O.relay_messages(read_table(spark, sf001, "outbox"))
    assert sorted(got.collect()) == sorted(expected.collect())
    rejects = {r.outbox_id for r in relay.rejected(spark, out).collect()}
    assert rejects == {r.outbox_id for r in O.relay_rejects(read_table(spark, sf001, "outbox")).collect()}


def test_relay_resumes_after_a_stop_without_loss(spark, sf001, stage):
    _stage(sf001, stage, "outbox", parts=6, sort_key="outbox_id", stop=2)
    out = os.path.join(stage, "out")
    ckpt = os.path.join(stage, "ckpt")
    for _ in range(2):
        q = relay.start_relay(read_table_stream(spark, stage, "outbox", 1), out, ckpt, available_now=True)
        q.awaitTermination(600)
        assert q.exception() is None
        _stage(sf001, stage, "outbox", parts=6, sort_key="outbox_id", start=2)
    got = spark.read.parquet(os.path.join(out, "messages"))
    expected = O.relay_messages(read_table(spark, sf001, "outbox"))
    assert got.count() == expected.count() == got.select("outbox_id").distinct().count()


def test_fan_in_emits_status_changes(spark, sf001, stage):
    _stage(sf001, stage, "result_messages", parts=6, sort_key="arrived_at")
    out = os.path.join(stage, "out")
    q = fan_in.start_fan_in(read_table_stream(spark, stage, "result_messages", 1), read_table(spark, stage, "tasks"),
                            out, os.path.join(stage, "ckpt"), available_now=True)
    q.awaitTermination(600)
    assert q.exception() is None
    changes = fan_in.status_changes(spark, out)
    last = {r.task_id: r.status for r in fan_in.task_status(spark, out).collect()}
    final_change = {r.task_id: r.r.status for r in changes.groupBy("task_id")
                    .agg(F.max_by(F.struct("status"), F.col("batch_id")).alias("r")).collect()}
    assert final_change == last
    assert changes.filter(~F.col("status").isin("RUNNING", "COMPLETED")).count() == 0


def test_result_documents_stream_equals_batch(spark, sf001, stage):
    from tessera.plans import results as result_plans
    from tessera.streaming import documents as docs
    _stage(sf001, stage, "result_messages", parts=5, sort_key="arrived_at")
    out = os.path.join(stage, "out")
    q = docs.start_result_documents(spark, read_table_stream(spark, stage, "result_messages", 1),
                                    read_table(spark, stage, "tasks"), out, os.path.join(stage, "ckpt"),
                                    available_now=True)
    q.awaitTermination(900)
    assert q.exception() is None
    ok, msg = compare(fan_in.task_status(spark, os.path.join(out, "status")), duck(sf001), results.COLLECT_RESULTS_SQL)
    assert ok, msg
    got = docs.documents(spark, out).select("task_id", "seq", "filename", "status")
    want = result_plans.result_documents(spark, sf001).select("task_id", "seq", "filename", "status")
    assert sorted(str(tuple(r)) for r in got.collect()) == sorted(str(tuple(r)) for r in want.collect())

    # Each document is one JSON object under its key, with the same rows in order.
    rows = {}
    for r in docs.documents(spark, out).orderBy("task_id", "seq").collect():
        rows.setdefault(r.task_id, []).append((r.filename, r.status, r.error_msg))
    store = os.path.join(out, "objects", "results")
    assert sorted(os.listdir(store)) == sorted(rows)
    for task_id, want_rows in rows.items():
        with open(os.path.join(store, task_id, "result.json"), encoding="utf-8") as file:
            found = json.load(file)
        assert list(found) == ["task_id", "num_image", "results"] and found["task_id"] == task_id
        assert [(r["filename"], r["status"], r["error_msg"]) for r in found["results"]] == want_rows


def test_sessions_merge_in_any_order(spark):
    """Results at most ten seconds apart belong together, also when what joins them comes last."""
    rng = random.Random(6)
    times = [0, 8, 16, 30, 37, 60, 71]
    want = [(0, 16, 3), (30, 37, 2), (60, 60, 1), (71, 71, 1)]
    for _ in range(3):
        rng.shuffle(times)
        state = spark.createDataFrame([], session_state.SESSIONS)
        for t in times:
            new = spark.createDataFrame([("a", t * 1_000_000, t * 1_000_000, 1, 0)], session_state.SESSIONS)
            state = session_state.merge_sessions(state.unionByName(new), 10)
            state = spark.createDataFrame(state.collect(), session_state.SESSIONS)
        assert sorted((r.first_t // 1_000_000, r.last_t // 1_000_000, r.n_results) for r in state.collect()) == want


def test_a_repeated_batch_leaves_the_same_state(spark, tmp_path):
    folder = str(tmp_path / "sessions")
    at = lambda *rows: spark.createDataFrame(rows, "task_id string, arrived_at string, status string").withColumn(
        "arrived_at", F.to_timestamp("arrived_at"))
    batches = [at(("a", "2026-02-02 00:00:00", "SUCCESS"), ("b", "2026-02-02 00:00:00", "FAILED")),
               at(("a", "2026-02-09 00:00:00", "SUCCESS")), at(("a", "2026-02-05 00:00:00", "FAILED"))]
    for batch_id in (0, 1, 1, 2, 2):
        before, after = session_state.add_results(spark, batches[batch_id], folder, batch_id)
        got = sorted((r.task_id, r.n_results, r.n_failed) for r in after.collect())
        assert got == [[("a", 1, 0), ("b", 1, 1)], [("a", 1, 0), ("a", 1, 0)], [("a", 1, 0), ("a", 2, 1)]][batch_id]
    # The last batch read the parts of its own task alone.
    assert {r.task_id for r in before.collect()} == {"a"}

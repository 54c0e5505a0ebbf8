"""Behaviour that is easy to get wrong, on small made-up tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.operators import jobs as J
from tessera.operators import results as R
from tessera.sources.messages import valid_results

T0 = dt.datetime(2026, 3, 1)
TASKS = "task_id string, tenant_id string, model_id string, num_image int, status string, result_url string, " \
        "meta string, created_at timestamp, updated_at timestamp"


def _task(tid, n):
    return (tid, "acme", "xception", n, "QUEUED", "", None, T0, T0)


def _msg(offset, tid, filename, status="SUCCESS", hours=0.0, label="REAL"):
    value = {"task_id": tid, "model_name": "xception", "filename": filename, "status": status,
             "result": {"label": label, "logits": [1.0, 0.0], "probabilities": [0.73, 0.27]}
             if status == "SUCCESS" else None, "num_image": 99, "error_msg": None if status == "SUCCESS" else "boom",
             "timestamp": 1.0}
    return (offset, 0, T0 + dt.timedelta(hours=hours), "inference-result-topic", json.dumps(value))


@pytest.fixture()
def frames(spark):
    def make(tasks, msgs):
        t = spark.createDataFrame(tasks, TASKS)
        m = spark.createDataFrame(msgs, "offset long, partition int, arrived_at timestamp, topic string, value string")
        return t, valid_results(m)
    return make


def test_failed_images_complete_a_task_and_zero_needs_one_result(frames):
    # Made-up results: t1 wants 2 (one success, one failure); t0 wants 0 and has one; tz wants 0 and has none.
    tasks, res = frames([_task("t1", 2), _task("t0", 0), _task("tz", 0)],
                        [_msg(1, "t1", "a", "SUCCESS"), _msg(2, "t1", "b", "FAILED"), _msg(3, "t0", "a")])
    got = {r.task_id: r.status for r in R.task_progress(tasks, res).collect()}
    assert got == {"t1": "COMPLETED", "t0": "COMPLETED", "tz": "QUEUED"}
    fake = {r.task_id: r for r in R.task_fake_summary(tasks, res).collect()}
    assert fake["t1"].finished and fake["t1"].n_scored == 1 and fake["t1"].n_fake == 0
    assert fake["tz"].fake_share is None and not fake["tz"].finished


def test_repeats_count_unless_deduplicated_and_landed_copies_count_once(frames):
    m = [_msg(1, "t", "a"), _msg(2, "t", "a", hours=1), _msg(2, "t", "a", hours=1)]
    tasks, res = frames([_task("t", 2)], m)
    assert R.task_progress(tasks, res).first().n_results == 2
    dedup = R.deduplicated_task_progress(tasks, res).first()
    assert (dedup.n_images, dedup.status) == (1, "RUNNING")


def test_expiry_restarts_the_count_and_extra_results_recomplete(frames):
    # Two results, a gap of just over three days, then three more; num_image is 2.
    m = [_msg(1, "t", "a"), _msg(2, "t", "b", hours=1), _msg(3, "t", "c", hours=1 + 72.001),
         _msg(4, "t", "d", hours=74), _msg(5, "t", "e", hours=75)]
    tasks, res = frames([_task("t", 2)], m)
    c = R.collect_results(tasks, res).first()
    assert (c.status, c.n_results, c.completed_sessions) == ("COMPLETED", 3, 2)
    tr = {r.offset: r for r in R.task_transitions(tasks, res).collect()}
    assert [tr[o]["count"] for o in range(1, 6)] == [1, 2, 1, 2, 3]
    assert tr[5].recompletes and not tr[4].recompletes and tr[3].starts
    docs = R.assemble_results(tasks, res).collect()
    assert sorted(r.seq for r in docs) == [1, 2, 3]


def test_exactly_three_days_is_the_same_session(frames):
    m = [_msg(1, "t", "a"), _msg(2, "t", "b", hours=72)]
    tasks, res = frames([_task("t", 5)], m)
    assert [r.session for r in R.result_sessions(tasks, res).collect()] == [1]


def test_orphans_match_exactly(frames):
    tasks, res = frames([_task("t", 1)], [_msg(1, "t", "a"), _msg(2, "T", "a"), _msg(3, "t ", "a")])
    assert sorted(r.task_id for r in R.orphan_results(tasks, res).collect()) == ["T", "t "]


def test_metrics_win_and_old_errors_survive(spark):
    jobs = spark.createDataFrame(
        [("j", "acme", "QUEUED", "xception", 5, 16, 0.001, False, "", "", None, "", "", T0, T0)],
        "training_job_id string, tenant_id string, status string, architecture string, epochs int, batch_size int, "
        "lr double, face_based boolean, zip_path string, result_url string, metrics string, error_msg string, "
        "ray_job_id string, created_at timestamp, updated_at timestamp")
    # Made-up log: a failure, then completion with metrics; update 2 is replayed and arrives late.
    upd = spark.createDataFrame([
        (1, T0, "j", "FAILED", None, None, "worker lost", None),
        (3, T0 - dt.timedelta(hours=1), "j", "COMPLETED", None, '{"loss": 0.1}', None, None),
        (2, T0, "j", "TRAINING", None, None, None, "ray-1"),
        (2, T0, "j", "TRAINING", None, None, None, "ray-1"),
        (4, T0, "unknown", "FAILED", None, None, "x", None),
    ], "update_id long, changed_at timestamp, training_job_id string, status string, zip_path string, "
       "metrics string, error_msg string, ray_job_id string")
    cur = J.current_training_jobs(jobs, upd).first()
    assert (cur.status, cur.metrics, cur.error_msg, cur.ray_job_id) == ("COMPLETED", '{"loss": 0.1}', "worker lost",
                                                                         "ray-1")
    assert cur.updated_at == T0 - dt.timedelta(hours=1)
    hist = [(r.update_id, r.prev_status, r.status) for r in J.job_status_history(jobs, upd).orderBy("update_id").collect()]
    assert hist == [(1, "QUEUED", "FAILED"), (2, "FAILED", "TRAINING"), (3, "TRAINING", "COMPLETED")]
    assert [r.training_job_id for r in J.unknown_updates(jobs, upd).collect()] == ["unknown"]


@pytest.mark.parametrize("total,skipped,fails", [(4, 2, True), (4, 1, False), (0, 0, False)])
def test_skip_gate(spark, total, skipped, fails):
    from tessera.operators.datasets import skip_gate
    df = spark.createDataFrame([(total, skipped)], "total long, skipped long")
    assert df.select(skip_gate(F.col("total"), F.col("skipped"))).first()[0] == fails


def test_days_are_utc_whatever_the_session_zone(spark, frames):
    tasks, res = frames([_task("t", 1)], [_msg(1, "t", "a", hours=23.5)])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = [r.day for r in R.model_daily_outcomes(res).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == [dt.date(2026, 3, 1)]

"""Job reports on a few made-up rows whose answers are worked out by hand."""

import datetime as dt

import pytest

from tessera.operators import jobs as J

DAY = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def jobs(spark):
    rows = [("a", "t1", "PENDING", "x", True, None, ""),
            ("b", "t1", "COMPLETED", "x", False, '{"loss": "low", "accuracy": 1, "epochs": 2.5}', ""),
            ("c", "t1", "COMPLETED", "y", False, "[1]", None),
            ("d", "t1", "FAILED", "y", False, None, "boom")]
    return spark.createDataFrame(
        [(*r, "", "", DAY, DAY) for r in rows],
        "training_job_id string, tenant_id string, status string, architecture string, face_based boolean, "
        "metrics string, error_msg string, zip_path string, ray_job_id string, created_at timestamp, updated_at timestamp")


@pytest.fixture(scope="module")
def updates(spark):
    # "A" names no job: ids are compared exactly. Update 4 landed twice.
    rows = [(2, "a", "TRAINING", None, None), (1, "a", "QUEUED", None, None), (4, "a", "COMPLETED", None, None),
            (4, "a", "COMPLETED", None, None), (3, "a", None, '{"loss": 0.5, "accuracy": 0.9, "epochs": 3}', None),
            (5, "a", None, None, "late warning"), (6, "d", "TRAINING", None, None), (7, "A", "COMPLETED", None, None),
            (8, "d", None, None, "")]
    return spark.createDataFrame(
        [(*r, None, None, DAY + dt.timedelta(minutes=90 * r[0])) for r in rows],
        "update_id long, training_job_id string, status string, metrics string, error_msg string, zip_path string, "
        "ray_job_id string, changed_at timestamp")


def answers(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_final_metrics(jobs, updates):
    assert answers(J.job_final_metrics(jobs, updates)) == [
        ("a", "x", 0.5, 0.9, 3, True), ("b", "x", None, 1.0, None, True), ("c", "y", None, None, None, False)]


def test_outcomes_by_architecture(jobs, updates):
    assert answers(J.job_outcomes_by_architecture(jobs, updates)) == [
        ("x", "COMPLETED", 2, 1, 1), ("y", "COMPLETED", 1, 0, 0), ("y", "TRAINING", 1, 0, 0)]


def test_turnaround(jobs, updates):
    def minutes(name):
        return f"CAST((unix_seconds({name}) - unix_seconds(TIMESTAMP'2026-01-01 00:00:00')) / 60 AS INT)"
    zero = jobs.sparkSession.createDataFrame([(DAY,)], "t timestamp").selectExpr(minutes("t")).first()[0]
    rows = J.training_turnaround(jobs, updates).selectExpr(
        "training_job_id", *(f"{minutes(c)} - {zero}" for c in ("queued_at", "training_at", "finished_at")),
        "final_status", "hours_to_finish")
    assert answers(rows) == [("a", 90, 180, 360, "COMPLETED", 6.0), ("d", None, 540, None, "TRAINING", None)]


def test_lookup_returns_stored_values(jobs, updates):
    assert answers(J.lookup_jobs(jobs, updates)) == [
        ("A", False, None, None, None, "Training job not found"), ("a", True, "PENDING", None, "", None),
        ("d", True, "FAILED", None, "", None)]


def test_archive_paths_prefer_the_own_tenant(spark, jobs):
    def key(tenant, job):
        return f"tenants/{tenant}/training-jobs/{job}/input/upload.zip"
    keys = [key("t1", "a"), key("t0", "a"), key("t2", "a"), key("t9", "b"), key("t1", "d") + "x"]
    archives = spark.createDataFrame([(k,) for k in keys], "object_key string")
    assert answers(J.attach_archive_paths(jobs, archives)) == [
        ("a", key("t1", "a"), key("t0", "a"), key("t1", "a"), False), ("b", None, key("t9", "b"), key("t9", "b"), True),
        ("c", None, None, "", False), ("d", None, None, "", False)]

"""Pipeline jobs write what their queries compute, and a rerun changes nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from tessera.operators.saved_models import load_models
from tessera.plans import pipelines as P
from tessera.plans import results
from tessera.streaming import snapshots


def _sorted(rows):
    # Compared as text so NaN equals NaN.
    return sorted(str(tuple(r)) for r in rows)


def _rows(spark, path):
    df = spark.read.parquet(path)
    return _sorted(df.select(sorted(df.columns)).collect())


def test_fan_in_job_is_idempotent(spark, sf001):
    out = tempfile.mkdtemp(prefix="tessera-fan-in-test-")
    P.run_result_fan_in(spark, sf001, out).collect()
    first = {name: _rows(spark, os.path.join(out, name)) for name in ("documents", "orphans", "quarantine")}
    first_tasks = _sorted(snapshots.read_current(spark, os.path.join(out, "tasks")).collect())
    P.run_result_fan_in(spark, sf001, out).collect()
    assert first == {name: _rows(spark, os.path.join(out, name)) for name in first}
    again = _sorted(snapshots.read_current(spark, os.path.join(out, "tasks")).collect())
    assert again == first_tasks
    expected = results.current_tasks(spark, sf001)
    assert _sorted(expected.collect()) == first_tasks
    docs = spark.read.parquet(os.path.join(out, "documents"))
    assert docs.count() == results.result_documents(spark, sf001).count()
    assert docs.filter(~F.col("document").endswith("/result.json")).count() == 0


def test_preparation_and_training_jobs(spark, sf001):
    out = tempfile.mkdtemp(prefix="tessera-prep-test-")
    statuses = {r.training_job_id: r for r in P.run_preparation(spark, sf001, out, "2026-05-01T00:00:00Z").collect()}
    crops = spark.read.parquet(os.path.join(out, "crops"))
    prepared = {j for j, r in statuses.items() if r.status == "PREPARED"}
    assert {r.training_job_id for r in crops.select("training_job_id").distinct().collect()} <= prepared
    per_job = {r.training_job_id: r.n for r in crops.groupBy("training_job_id").agg(F.count("*").alias("n")).collect()}
    for job, n in per_job.items():
        assert n == statuses[job].real + statuses[job].fake + statuses[job].other
    events = spark.read.parquet(os.path.join(out, "job_events"))
    assert events.filter(F.col("status") == "RUNNING").count() == len(statuses)
    failed = {j for j, r in statuses.items() if r.status == "FAILED"}
    assert {r.training_job_id for r in events.filter(F.col("status") == "FAILED").collect()} == failed

    tout = tempfile.mkdtemp(prefix="tessera-train-test-")
    summary = P.run_training(spark, sf001, tout, "2026-05-01T00:00:00Z").collect()
    done = {r.training_job_id for r in summary if r.metrics is not None}
    models = spark.read.parquet(os.path.join(tout, "models"))
    assert {r.training_job_id for r in models.select("training_job_id").collect()} == done
    assert models.filter(~F.col("key").rlike(r"^tenants/[^/]+/training-jobs/[^/]+/model/model\.npz$")).count() == 0
    assert set(load_models(models).names) == done


def test_enqueue_jobs_emit_nothing_on_rerun(spark, sf001):
    out = tempfile.mkdtemp(prefix="tessera-enqueue-test-")
    first = P.run_enqueue_uploaded_images(spark, sf001, out, "2026-05-01T00:00:00Z").collect()
    assert first
    changes = snapshots.read_current(spark, os.path.join(out, "changes"))
    n_events = changes.filter(F.col("kind") == "outbox").count()
    assert n_events == len(first)
    ids = [r.outbox_id for r in changes.filter(F.col("kind") == "outbox").collect()]
    assert len(set(ids)) == len(ids)
    assert P.run_enqueue_uploaded_images(spark, sf001, out, "2026-05-01T00:00:00Z").count() == 0
    assert snapshots.read_current(spark, os.path.join(out, "changes")).filter(F.col("kind") == "outbox").count() \
        == n_events
    pre = {r.training_job_id: r.action for r in P.run_enqueue_preprocess(spark, sf001, out, "2026-05-01").collect()}
    again = {r.training_job_id: r.action for r in P.run_enqueue_preprocess(spark, sf001, out, "2026-05-01").collect()}
    assert set(again) == set(pre) and all(a == "ALREADY_QUEUED" for a in again.values())


def test_latest_results_merge_is_idempotent(spark, sf001):
    from tessera.streaming import latest_results as L
    from tessera.streaming.sources import read_table_stream
    from tests.compare import compare, duck
    out = tempfile.mkdtemp(prefix="tessera-latest-test-")
    table = os.path.join(out, "latest")
    q = L.start_latest_results(spark, read_table_stream(spark, sf001, "result_messages"), table,
                               os.path.join(out, "ckpt"), available_now=True)
    q.awaitTermination(600)
    assert q.exception() is None
    ok, msg = compare(L.read_latest(spark, table), duck(sf001), results.LATEST_RESULT_PER_IMAGE_SQL)
    assert ok, msg
    before = _sorted(L.read_latest(spark, table).collect())
    L._merge_batch(spark, table)(spark.createDataFrame([], L.read_latest(spark, table).schema), 0)
    assert _sorted(L.read_latest(spark, table).collect()) == before

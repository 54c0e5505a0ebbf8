"""Training jobs run to their end: outcomes, job rows, saved models, and a run that is stopped."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import job_log
from tessera.operators import job_runs as JR
from tessera.operators.saved_models import load_models
from tessera.operators.training import Model
from tessera.sources.tables import read_table

NOW = "2026-05-01T00:00:00Z"


def test_saved_job_model_gives_the_trained_outputs(spark, tmp_path):
    rng = np.random.default_rng(5)
    model = Model.init(12, 1, rng.normal(size=12), rng.uniform(1, 2, 12))
    history = spark.createDataFrame([("j", 0, 1, 0.5, 1.0, bytearray(model.to_bytes()), None)],
                                    "training_job_id string, epoch int, n_samples long, loss double, accuracy double, "
                                    "weights binary, error string")
    JR.save_job_models(history, spark.createDataFrame([("j", "t")], "training_job_id string, tenant_id string"), str(tmp_path))
    assert (tmp_path / "tenants/t/training-jobs/j/model/layers.json").is_file()
    images = rng.normal(size=(4, 12))
    served = load_models(JR.read_job_models(spark, str(tmp_path))).logits(np.hstack([np.zeros((4, 192)), images]))
    assert np.allclose(served[:, 0], model.logits(images), atol=1e-9)


def test_first_reason_that_stops_a_job(spark):
    jobs = spark.createDataFrame([(j, a) for j, a in [
        ("gone", "xception"), ("unlabelled", "xception"), ("half", "other"), ("others", "other"), ("odd", "other"),
        ("good", "xception"), ("empty", "xception")]], "training_job_id string, architecture string")
    ok = "ok"
    items = spark.createDataFrame(
        [("unlabelled", "labels.json not found", None, None, None)]
        + [(j, ok, None, None, None) for j in ("half", "others", "odd", "good", "empty")]
        + [("half", ok, 0, "real", True), ("half", ok, 1, "fake", False), ("others", ok, 0, "cat", False),
           ("others", ok, 1, None, False), ("odd", ok, 0, "fake", False), ("good", ok, 0, "real", False)],
        "training_job_id string, state string, member_index int, label string, skipped boolean")
    got = {r.training_job_id: (r.error_kind, r.n_real, r.n_fake) for r in JR.check_jobs(jobs, items).collect()}
    assert got == {"gone": ("NO_ARCHIVE", None, None), "unlabelled": ("NO_LABELS", None, None),
                   "half": ("TOO_MANY_SKIPPED", 0, 1), "others": ("NO_CROPS", 0, 0), "odd": ("UNSUPPORTED", 0, 1),
                   "good": (None, 1, 0), "empty": ("NO_CROPS", 0, 0)}


def test_later_changes_override_earlier_ones(spark, sf001, tmp_path):
    service_log = read_table(spark, sf001, "job_updates")
    jobs = read_table(spark, sf001, "training_jobs")
    change = lambda status: jobs.select("training_job_id", F.lit(status).alias("status"))
    for status in ("RUNNING", "FAILED"):
        job_log.append_changes(change(status), str(tmp_path), service_log, NOW)
    # What a stopped append left is no part of the log.
    job_log.read_log(spark, str(tmp_path)).withColumn("status", F.lit("LOST")).write.parquet(str(tmp_path / "append=2"))
    log = job_log.read_log(spark, str(tmp_path))
    n = jobs.count()
    top = service_log.agg(F.max("update_id")).first()[0]
    assert sorted(r.update_id for r in log.collect()) == list(range(top + 1, top + 1 + 2 * n))
    assert {r.status for r in job_log.job_rows(jobs, service_log, str(tmp_path)).collect()} == {"FAILED"}

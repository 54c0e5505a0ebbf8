"""Small operators checked on rows built in the test."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.operators import datasets as D
from tessera.operators import outbox as O
from tessera.operators import training as TR
from tessera.operators.ordering import global_positions


def test_assign_batches_leaves_a_short_last_batch(spark):
    df = spark.createDataFrame([("j", i) for i in range(5)] + [("k", 0)], "training_job_id string, i int")
    got = {(r.training_job_id, r.i): r.batch for r in TR.assign_batches(df, 2, ["i"]).collect()}
    assert got == {("j", 0): 0, ("j", 1): 0, ("j", 2): 1, ("j", 3): 1, ("j", 4): 2, ("k", 0): 0}


def test_epoch_loss_is_the_mean_of_batch_means(spark):
    # Batches of 2 and 1 samples with mean losses 1.0 and 4.0 give 2.5, not 2.0.
    rows = [("j", 0, 0, 0.5, True), ("j", 0, 0, 1.5, False), ("j", 0, 1, 4.0, True)]
    df = spark.createDataFrame(rows, "training_job_id string, epoch int, batch int, loss double, correct boolean")
    r = TR.epoch_metrics(df).first()
    assert r.loss == pytest.approx(2.5) and r.accuracy == pytest.approx(2 / 3)
    assert r.sample_weighted_loss == pytest.approx(2.0)


def test_final_metrics_take_the_last_epoch(spark):
    h = spark.createDataFrame([("j", 0, 0.9, 0.5), ("j", 2, 0.1, 0.75), ("j", 1, 0.3, 0.6)],
                              "training_job_id string, epoch int, loss double, accuracy double")
    jobs = spark.createDataFrame([("j", 3)], "training_job_id string, epochs int")
    r = TR.final_metrics(h, jobs).first()
    assert (r.loss, r.accuracy, r.epochs) == (0.1, 0.75, 3)
    assert r.metrics == '{"loss":0.1,"accuracy":0.75,"epochs":3}'


def test_labelled_samples_list_real_before_fake_with_duplicates(spark):
    req = spark.createDataFrame([("j", ["r1", "r1"], ["f1"])], "training_job_id string, real_keys array<string>, "
                                                              "fake_keys array<string>")
    got = sorted((r.part, r.pos, r.key, r.label) for r in D.labelled_samples(req).collect())
    assert got == [(0, 0, "r1", 0), (0, 1, "r1", 0), (1, 0, "f1", 1)]


def test_unpublished_events(spark):
    ob = spark.createDataFrame([(1,), (2,), (3,)], "outbox_id long")
    pub = spark.createDataFrame([(2,), (2,)], "outbox_id long")
    assert sorted(r.outbox_id for r in O.unpublished(ob, pub).collect()) == [1, 3]


def test_inference_payloads_are_checked_once(spark):
    """Only an object has an input key, and one step of the plan finds out which payloads are objects."""
    payloads = ['{"task_id": "t", "input_key": "a/b"}', '{"input_key": 5}', '["a/b"]', '{"input_key": "a"} {}', "null", None]
    outbox = spark.createDataFrame([(i, "t", "m", "inference-request", p) for i, p in enumerate(payloads)],
                                   "outbox_id long, task_id string, model_id string, type string, payload string")
    requests = O.decode_inference_requests(outbox.withColumn("created_at", F.current_timestamp()))
    assert {r.outbox_id: r.input_key for r in requests.collect()} == {0: "a/b", 1: None, 2: None, 3: None, 4: None, 5: None}
    plan = requests.select("outbox_id", "input_key")._jdf.queryExecution().optimizedPlan().toString()
    assert sum(X.TEXT_END in step for step in plan.splitlines()) == 1


def test_normalize_and_channel_first(spark):
    df = spark.createDataFrame([([0, 255, 51, 1, 2, 3], 1, 2)], "v array<int>, h int, w int")
    r = df.select(X.normalize("v").alias("n"), X.to_chw("v", "h", "w").alias("c")).first()
    assert r.n[0] == -1.0 and r.n[1] == 1.0 and math.isclose(r.n[2], -0.6, abs_tol=1e-6)
    # Two RGB pixels (0, 255, 51) and (1, 2, 3) become planes R, G, B.
    assert r.c == [0, 1, 255, 2, 51, 3]


def test_list_labelled_objects(spark):
    keys = ["tenants/t/training-jobs/j/cropped/real/a.png", "tenants/t/training-jobs/j/cropped/other/b.png",
            "tenants/t/training-jobs/j/cropped/fake/c.jpg", "tenants/t/training-jobs/j/tmp/d.png"]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = sorted((r.key.rsplit("/", 1)[-1], r.label) for r in D.list_labelled_objects(df).collect())
    assert got == [("a.png", "real"), ("c.jpg", "fake")]


def test_global_positions_equal_a_sort(spark):
    rows = [(i, (i * 7919) % 101 if i % 5 else None) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, t long")
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.position for r in global_positions(df, order, num_partitions=7).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {r[0]: i for i, r in enumerate(expected, 1)}

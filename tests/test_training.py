import numpy as np
import pytest

from tessera.operators.training import Model, fit


def test_short_last_batch_weighs_like_a_full_one(monkeypatch):
    feats = np.random.default_rng(0).normal(size=(3, 12))
    labels = np.array([0, 1, 0])
    _, hist = fit(feats, labels, epochs=1, batch_size=2, lr=0.0, seed=1)
    model = Model.init(12, 1, feats.mean(0), np.where(feats.std(0) > 0, feats.std(0), 1.0))
    z = model.logits(feats)
    ce = np.log(np.exp(z).sum(1)) - z[np.arange(3), labels]
    assert hist[0][1] == pytest.approx((ce[:2].mean() + ce[2:].mean()) / 2)
    assert hist[0][2] == pytest.approx(((z.argmax(1) == labels).sum()) / 3)


def test_saved_weights_give_the_same_outputs():
    rng = np.random.default_rng(3)
    feats = rng.normal(size=(20, 12))
    labels = (feats[:, 0] > 0).astype(int)
    model, hist = fit(feats, labels, epochs=5, batch_size=4, lr=0.01, seed=5)
    again = Model.from_bytes(model.to_bytes())
    assert np.array_equal(model.logits(feats), again.logits(feats))
    assert hist[-1][2] >= hist[0][2]


def test_no_epochs_gives_no_history():
    _, hist = fit(np.ones((2, 12)), np.array([0, 1]), epochs=0, batch_size=1, lr=0.1, seed=1)
    assert hist == []


def test_quality_on_the_tables(spark, sf001):
    from pyspark.sql import functions as F

    from tessera.plans import models
    hist = models.train_classifiers(spark, sf001)
    jobs = spark.read.parquet(f"{sf001}/training_jobs.parquet").select("training_job_id", "epochs")
    last = (hist.groupBy("training_job_id").agg(F.max_by("accuracy", "epoch").alias("acc"),
                                                 F.max("n_samples").alias("n"))
            .join(jobs, "training_job_id").filter((F.col("n") >= 40) & (F.col("epochs") >= 5)))
    rows = last.collect()
    if not rows:
        pytest.skip("no job with at least 40 samples and 5 epochs")
    assert sum(r.acc for r in rows) / len(rows) >= 0.75
    epochs = {r.training_job_id: r.epochs for r in jobs.collect()}
    counts = {r.training_job_id: r.c for r in hist.groupBy("training_job_id").agg(F.count("*").alias("c")).collect()}
    assert all(counts[j] == epochs[j] for j in counts)


def test_gradients_match_finite_differences():
    from tessera.operators.training import loss_and_grads
    rng = np.random.default_rng(11)
    x = rng.normal(size=(6, 12))
    y = np.array([0, 1, 1, 0, 1, 0])
    model = Model.init(12, 4, np.zeros(12), np.ones(12))
    _, _, grads = loss_and_grads(model, x, y)
    eps = 1e-6
    for param, grad in zip(model.params, grads):
        flat = param.reshape(-1)
        for i in rng.choice(flat.size, size=min(8, flat.size), replace=False):
            old = flat[i]
            flat[i] = old + eps
            up = loss_and_grads(model, x, y)[0]
            flat[i] = old - eps
            down = loss_and_grads(model, x, y)[0]
            flat[i] = old
            assert (up - down) / (2 * eps) == pytest.approx(grad.reshape(-1)[i], abs=1e-6)

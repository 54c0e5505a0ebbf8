"""Per-job classifier training: mini-batch Adam on cross-entropy.

A job's samples come from one archive, so each job is one group of a
``groupBy(job).applyInPandas``: jobs train in parallel across executors, and
within a job the mini-batch updates run in order, as the loss and accuracy
definitions require. Only pooled image features (twelve numbers per image)
are shuffled to the trainer, never pixels.

The network: standardised pooled features -> dense(64) -> ReLU -> dense(2).
It stands in for the convolutional architectures, which need a deep-learning
runtime; the registry still decides which architectures may be trained.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import expressions as X
from tessera.schemas import MODEL_WEIGHTS
from tessera.session import ship_package

HIDDEN_UNITS = 64
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPS = 1e-8
TRAINABLE_ARCHITECTURES = ("xception",)

HISTORY = T.StructType([
    T.StructField("training_job_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("n_samples", T.LongType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("weights", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


class Model:
    """Weights of the classifier plus the feature standardisation it was trained with."""

    def __init__(self, w1, b1, w2, b2, mu, sigma):
        self.w1, self.b1, self.w2, self.b2 = w1, b1, w2, b2
        self.mu, self.sigma = mu, sigma

    @classmethod
    def init(cls, dim: int, seed: int, mu: np.ndarray, sigma: np.ndarray) -> "Model":
        rng = np.random.default_rng(seed)
        a1 = 1.0 / np.sqrt(dim)
        a2 = 1.0 / np.sqrt(HIDDEN_UNITS)
        return cls(rng.uniform(-a1, a1, (dim, HIDDEN_UNITS)), rng.uniform(-a1, a1, HIDDEN_UNITS),
                   rng.uniform(-a2, a2, (HIDDEN_UNITS, 2)), rng.uniform(-a2, a2, 2), mu, sigma)

    @property
    def params(self):
        return [self.w1, self.b1, self.w2, self.b2]

    def standardise(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mu) / self.sigma

    def logits(self, features: np.ndarray) -> np.ndarray:
        x = self.standardise(features)
        return np.maximum(x @ self.w1 + self.b1, 0.0) @ self.w2 + self.b2

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        np.savez(buf, w1=self.w1, b1=self.b1, w2=self.w2, b2=self.b2, mu=self.mu, sigma=self.sigma)
        return buf.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Model":
        z = np.load(io.BytesIO(data))
        return cls(z["w1"], z["b1"], z["w2"], z["b2"], z["mu"], z["sigma"])


def _seed(job_id: str) -> int:
    return int.from_bytes(hashlib.sha256(job_id.encode("utf-8")).digest()[:8], "little")


def loss_and_grads(model: "Model", xb: np.ndarray, yb: np.ndarray):
    """Mean cross-entropy of a batch of standardised inputs, the logits, and
    the gradients for (w1, b1, w2, b2)."""
    h = xb @ model.w1 + model.b1
    a = np.maximum(h, 0.0)
    z = a @ model.w2 + model.b2
    zmax = z.max(axis=1, keepdims=True)
    e = np.exp(z - zmax)
    p = e / e.sum(axis=1, keepdims=True)
    rows = np.arange(len(yb))
    loss = float(np.mean(np.log(e.sum(axis=1)) + zmax[:, 0] - z[rows, yb]))
    g = p.copy()
    g[rows, yb] -= 1.0
    g /= len(yb)
    gh = (g @ model.w2.T) * (h > 0)
    return loss, z, [xb.T @ gh, gh.sum(axis=0), a.T @ g, g.sum(axis=0)]


def fit(features: np.ndarray, labels: np.ndarray, epochs: int, batch_size: int, lr: float,
        seed: int) -> tuple[Model, list[tuple[int, float, float]]]:
    """Train from scratch; return the model and (epoch, loss, accuracy) per epoch.

    Loss is the mean over batches of each batch's mean cross-entropy;
    accuracy uses the outputs computed before each update.
    """
    n = len(features)
    mu = features.mean(axis=0)
    sigma = features.std(axis=0)
    sigma = np.where(sigma > 1e-12, sigma, 1.0)
    model = Model.init(features.shape[1], seed, mu, sigma)
    x_all = model.standardise(features)
    m = [np.zeros_like(p) for p in model.params]
    v = [np.zeros_like(p) for p in model.params]
    step = 0
    history = []
    for epoch in range(epochs):
        batch_losses = []
        correct = 0
        for start in range(0, n, batch_size):
            xb = x_all[start:start + batch_size]
            yb = labels[start:start + batch_size]
            loss, z, grads = loss_and_grads(model, xb, yb)
            batch_losses.append(loss)
            correct += int((np.argmax(z, axis=1) == yb).sum())
            step += 1
            for i, (param, grad) in enumerate(zip(model.params, grads)):
                m[i] = ADAM_BETA1 * m[i] + (1 - ADAM_BETA1) * grad
                v[i] = ADAM_BETA2 * v[i] + (1 - ADAM_BETA2) * grad * grad
                mhat = m[i] / (1 - ADAM_BETA1 ** step)
                vhat = v[i] / (1 - ADAM_BETA2 ** step)
                param -= lr * mhat / (np.sqrt(vhat) + ADAM_EPS)
        loss = float(np.mean(batch_losses)) if batch_losses else 0.0
        acc = correct / n if n else 0.0
        history.append((epoch, loss, acc))
    return model, history


def _train_group(pdf: pd.DataFrame) -> pd.DataFrame:
    job = pdf["training_job_id"].iloc[0]
    try:
        pdf = pdf.sort_values(["_order", "_tiebreak"], kind="mergesort")
        feats = np.stack([np.asarray(f, dtype=np.float64) for f in pdf["features"]])
        labels = pdf["label_index"].to_numpy(dtype=np.int64)
        epochs = int(pdf["epochs"].iloc[0])
        batch_size = int(pdf["batch_size"].iloc[0])
        lr = float(pdf["lr"].iloc[0])
        if batch_size <= 0 or epochs < 0:
            raise ValueError(f"invalid hyperparameters: epochs={epochs}, batch_size={batch_size}")
        model, history = fit(feats, labels, epochs, batch_size, lr, _seed(job))
        weights = model.to_bytes()
        rows = [{"training_job_id": job, "epoch": ep, "n_samples": len(pdf), "loss": loss, "accuracy": acc,
                 "weights": weights if ep == len(history) - 1 else None, "error": None}
                for ep, loss, acc in history]
        if not rows:
            rows = [{"training_job_id": job, "epoch": None, "n_samples": len(pdf), "loss": None, "accuracy": None,
                     "weights": weights, "error": None}]
    except Exception as exc:
        rows = [{"training_job_id": job, "epoch": None, "n_samples": len(pdf), "loss": None, "accuracy": None,
                 "weights": None, "error": f"{type(exc).__name__}: {exc}"}]
    return pd.DataFrame(rows, columns=[f.name for f in HISTORY.fields])


def train_jobs(samples: DataFrame) -> DataFrame:
    """Train one model per job.

    ``samples``: training_job_id, epochs, batch_size, lr, features,
    label_index (0 real, 1 fake) and a stable sample key ``sample_key``.
    Samples are visited in a seeded hash order of their key. Returns one row
    per (job, epoch) with the final weights on the last epoch row, or a
    single row with ``error`` for a job that failed.
    """
    ship_package(samples.sparkSession)
    s = samples.select("training_job_id", "epochs", "batch_size", "lr", "features", "label_index",
                       F.xxhash64("training_job_id", "sample_key").alias("_order"),
                       F.col("sample_key").alias("_tiebreak"))
    return s.groupBy("training_job_id").applyInPandas(_train_group, HISTORY)


def assign_batches(samples: DataFrame, batch_size: int | str, order: list[str], key: str = "training_job_id") -> DataFrame:
    """Consecutive mini-batches per job in ``order``; the last may be short.

    ``batch_size`` is a number or the name of a per-row column.
    """
    w = Window.partitionBy(key).orderBy(*order)
    size = F.col(batch_size) if isinstance(batch_size, str) else F.lit(batch_size)
    return samples.withColumn("batch", F.floor((F.row_number().over(w) - 1) / size).cast("long"))


def epoch_metrics(predictions: DataFrame) -> DataFrame:
    """Per (job, epoch): loss is the mean of batch-mean losses, accuracy the
    share correct. ``predictions``: job, epoch, batch, loss, correct (one row
    per sample). Empty input gives no rows."""
    per_batch = (predictions.groupBy("training_job_id", "epoch", "batch")
                 .agg(F.avg("loss").alias("_batch_loss"), F.count(F.lit(1)).alias("_n"),
                      F.count_if(F.col("correct")).alias("_correct")))
    return (per_batch.groupBy("training_job_id", "epoch")
            .agg(F.avg("_batch_loss").alias("loss"),
                 (F.sum("_correct") / F.sum("_n")).alias("accuracy"),
                 F.sum("_n").alias("n_samples"),
                 (F.sum(F.col("_batch_loss") * F.col("_n")) / F.sum("_n")).alias("sample_weighted_loss")))


def final_metrics(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job: the last epoch's loss and accuracy with the requested epochs,
    and the metrics JSON written to the job row."""
    last = history.groupBy("training_job_id").agg(
        F.max_by(F.struct("loss", "accuracy"), F.col("epoch")).alias("_m"))
    j = last.join(jobs.select("training_job_id", "epochs"), "training_job_id", "inner")
    metrics = F.to_json(F.struct(F.col("_m.loss").alias("loss"), F.col("_m.accuracy").alias("accuracy"),
                                 F.col("epochs")), {"ignoreNullFields": "false"})
    return j.select("training_job_id", F.col("_m.loss").alias("loss"), F.col("_m.accuracy").alias("accuracy"),
                    "epochs", metrics.alias("metrics"))


def _layer_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for job, blob in zip(frame["training_job_id"], frame["weights"]):
            model = Model.from_bytes(bytes(blob))
            # The standardisation of the inputs becomes part of the first layer.
            hidden = (model.w1 / model.sigma[:, None]).T
            for layer, weights, bias in (("hidden", hidden, model.b1 - hidden @ model.mu), ("output", model.w2.T, model.b2)):
                rows.append((f"{job}/{layer}", job, layer, weights.shape[1], weights.shape[0], weights.ravel().tolist(),
                             bias.tolist()))
        yield pd.DataFrame(rows, columns=MODEL_WEIGHTS.names)


def model_layers(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """The final weights of every trained job as saved layers, which
    ``operators.saved_models`` loads and serves under the job's id. ``key`` is
    the model's key among the job's objects."""
    ship_package(history.sparkSession)
    trained = history.where("weights IS NOT NULL AND error IS NULL").select("training_job_id", "weights")
    layers = trained.mapInPandas(_layer_rows, MODEL_WEIGHTS).withColumn("training_job_id", F.col("model_name"))
    owners = jobs.select("training_job_id", X.model_key("tenant_id", "training_job_id").alias("key"))
    return layers.join(owners, "training_job_id")


def _register() -> None:
    from tessera.operators.batches import register_architecture
    for name in TRAINABLE_ARCHITECTURES:
        register_architecture(name, train_jobs)


_register()

"""Training per job and scoring of inference requests, end to end."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.operators import training as TR
from tessera.operators.batches import architecture, registered_architectures
from tessera.operators.narrowing import narrow
from tessera.operators.outbox import decode_inference_requests
from tessera.operators.registry import parse_registry
from tessera.operators.saved_models import classify_requests, evaluate_models, saved_model_spec, score_crops
from tessera.sources import archives as A
from tessera.sources.images import DEFAULT_MEAN, DEFAULT_STD, image_features
from tessera.session import scratch_path, spread
from tessera.sources.tables import read_table

DEFAULT_INPUT_SIZE = 256


def preprocessing_config(spark: SparkSession, root: str, architecture: str = "xception") -> tuple[int, float, float]:
    """(input_size, mean, std) from the registry entry, with the service defaults."""
    reg = parse_registry(read_table(spark, root, "architectures").filter(F.col("architecture") == architecture))
    rows = reg.filter(F.col("config_ok")).limit(1).collect()
    if not rows:
        return DEFAULT_INPUT_SIZE, DEFAULT_MEAN, DEFAULT_STD
    r = rows[0]
    return (r["input_size"] or DEFAULT_INPUT_SIZE, DEFAULT_MEAN if r["mean"] is None else r["mean"],
            DEFAULT_STD if r["std"] is None else r["std"])


def training_samples(jobs: DataFrame, archives: DataFrame, size: int, mean: float, std: float) -> DataFrame:
    """Per job: labelled (exactly 'real' or 'fake'), decodable image members of
    the archive at the job's zip_path, reduced to pooled features in the pass
    that opens the archive."""
    arch = narrow(spread(archives.select("object_key", "content")), "object_key", jobs, "zip_path")
    items = (A.archive_items(arch, features=(size, mean, std))
             .filter(F.col("member_index").isNotNull() & F.col("decodable") & F.col("label").isin("real", "fake")))
    j = items.join(jobs.select(F.col("zip_path").alias("object_key"), "training_job_id", "epochs", "batch_size",
                               "lr"), "object_key", "inner")
    return j.select("training_job_id", "epochs", "batch_size", "lr", "features",
                    F.when(F.col("label") == "real", 0).otherwise(1).cast("long").alias("label_index"),
                    F.concat_ws("#", F.col("object_key"), F.col("member_index").cast("string")).alias("sample_key"))


def trained_models(spark: SparkSession, root: str, only: DataFrame | None = None) -> DataFrame:
    """History and final weights of every job whose architecture has a
    registered trainer (see ``operators.batches.register_architecture``), or of
    those in ``only`` (training_job_id)."""
    size, mean, std = preprocessing_config(spark, root)
    jobs = read_table(spark, root, "training_jobs").filter(F.col("architecture").isin(*registered_architectures()))
    jobs = jobs if only is None else jobs.join(only, "training_job_id", "left_semi")
    return train_by_architecture(training_samples(jobs, read_table(spark, root, "archives"), size, mean, std), jobs)


def train_by_architecture(samples: DataFrame, jobs: DataFrame) -> DataFrame:
    """Train every job's samples with the trainer registered for its architecture."""
    per_arch = jobs.select("training_job_id", "architecture")
    parts = [architecture(name).trainer(samples.join(per_arch.filter(F.col("architecture") == name)
                                                     .select("training_job_id"), "training_job_id", "left_semi"))
             for name in registered_architectures()]
    return reduce(DataFrame.unionByName, parts)


def train_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Per trainable job and epoch: samples, mean batch loss and accuracy."""
    h = trained_models(spark, root)
    return h.filter(F.col("error").isNull() & F.col("epoch").isNotNull()).select(
        "training_job_id", "epoch", "n_samples", "loss", "accuracy")


def scoring_requests(outbox: DataFrame) -> DataFrame:
    """Inference requests shaped for scoring: ids, model, input key, file name
    and the produce time (the request's creation time)."""
    req = decode_inference_requests(outbox).select(
        "outbox_id", F.coalesce(F.col("payload_task_id"), F.col("task_id")).alias("task_id"),
        F.col("model_id").alias("model_name"), "input_key", "num_image",
        X.to_epoch("created_at").alias("produced_epoch"))
    return req.withColumn("filename", F.when(F.col("input_key").isNotNull(), X.basename("input_key")))


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """One result envelope per inference request: fetch, decode, resize,
    normalise, score with the saved weights of the named model."""
    spec = saved_model_spec(read_table(spark, root, "model_weights"), read_table(spark, root, "input_objects"))
    return spec.apply(scoring_requests(read_table(spark, root, "outbox")))


def train_from_requests(requests: DataFrame, crops: DataFrame, size: int, mean: float, std: float) -> DataFrame:
    """Train each requested job on the crops its request lists.

    ``requests``: training_job_id, epochs, batch_size, lr, real_keys,
    fake_keys. ``crops``: key, content. Keys listed twice give two samples.
    """
    from tessera.operators.datasets import labelled_samples
    samples = labelled_samples(requests).join(crops.select("key", "content"), "key", "inner")
    feats = image_features(samples, "content", size=size, mean=mean, std=std).filter(F.col("decodable"))
    j = feats.join(requests.select("training_job_id", "epochs", "batch_size", "lr"), "training_job_id", "inner")
    return TR.train_jobs(j.select(
        "training_job_id", "epochs", "batch_size", "lr", "features", F.col("label").alias("label_index"),
        F.format_string("%d#%09d#%s", F.col("part"), F.col("pos"), F.col("key")).alias("sample_key")))


def classify_with_saved_models(spark: SparkSession, root: str) -> DataFrame:
    """One verdict or failure per inference request that names a saved model."""
    return classify_requests(decode_inference_requests(read_table(spark, root, "outbox")),
                             read_table(spark, root, "input_objects"), read_table(spark, root, "model_weights"))


def evaluate_saved_models(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and loss of every saved model on the labelled crops of every past job."""
    return evaluate_models(score_crops(read_table(spark, root, "stored_crops"), read_table(spark, root, "model_weights")))


def run_training_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Every requested training job taken from its archive to a saved model, and how it ended."""
    from tessera.plans import pipelines
    out = scratch_path(spark, f"runs/training-jobs-{uuid.uuid4().hex}")
    return pipelines.run_training_jobs(spark, root, out, dt.datetime.now(dt.timezone.utc))

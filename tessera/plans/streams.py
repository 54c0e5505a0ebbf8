"""Streaming jobs run to completion over what has landed, and their results.

Each function starts the stream with an available-now trigger, checkpoints
under a fresh folder in the shared checkpoint location, waits for it to
drain, and reads back what the stream wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import jobs as job_plans
from tessera.plans import results as results_plans
from tessera.session import checkpoint_dir
from tessera.sources import storage
from tessera.sources.tables import read_table
from tessera.streaming import documents, fan_in, job_table, relay
from tessera.streaming.sources import read_table_stream


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's sink and checkpoint."""
    return os.path.join(checkpoint_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def relay_outbox(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every publishable outbox event as a topic message, once."""
    folder = run_folder(spark, "relay")
    stream = read_table_stream(spark, root, "outbox", max_files_per_trigger)
    _drain(relay.start_relay(stream, os.path.join(folder, "out"), os.path.join(folder, "checkpoint"),
                             available_now=True))
    return relay.published(spark, os.path.join(folder, "out")).select("outbox_id", "topic", "key", "value")


RELAY_OUTBOX_SQL = """
SELECT outbox_id,
       CASE WHEN type = 'inference-request' THEN 'input-topic-' || model_id ELSE 'preprocess-topic' END AS topic,
       CAST(outbox_id AS VARCHAR) AS key, payload AS value
FROM outbox
WHERE type = 'preprocess-request' OR (type = 'inference-request' AND model_id IS NOT NULL)
"""


def collect_results_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming result fan-in's final row per known task with results."""
    folder = run_folder(spark, "fan-in")
    stream = read_table_stream(spark, root, "result_messages", max_files_per_trigger)
    tasks = read_table(spark, root, "tasks")
    _drain(fan_in.start_fan_in(stream, tasks, os.path.join(folder, "out"), os.path.join(folder, "checkpoint"),
                               available_now=True))
    return fan_in.task_status(spark, os.path.join(folder, "out"))


def result_documents_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every row of the result documents left once the topic has been consumed as a stream."""
    folder = run_folder(spark, "documents")
    stream = read_table_stream(spark, root, "result_messages", max_files_per_trigger)
    _drain(documents.start_result_documents(spark, stream, read_table(spark, root, "tasks"), os.path.join(folder, "out"),
                                            os.path.join(folder, "checkpoint"), available_now=True))
    rows = documents.documents(spark, os.path.join(folder, "out"))
    return rows.select("task_id", F.col("seq").alias("position"), F.col("document").alias("document_key"), "num_image",
                       "model_name", "filename", "status", "label", "logits", "probabilities", "error_msg",
                       F.col("timestamp").alias("produced_epoch"))


def current_training_jobs_stream(spark: SparkSession, root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The job table after merging the change log read as a stream."""
    folder = run_folder(spark, "jobs")
    jobs = read_table(spark, root, "training_jobs")
    stream = read_table_stream(spark, root, "job_updates", max_files_per_trigger)
    table = os.path.join(folder, "table")
    _drain(job_table.start_job_table_stream(spark, jobs, stream, table, os.path.join(folder, "rejects"),
                                            os.path.join(folder, "checkpoint"), available_now=True))
    return job_table.current_jobs(spark, table, jobs).select(
        "training_job_id", "status", "zip_path", "metrics", "error_msg", "ray_job_id", "updated_at")



# The streaming fan-in and job merge end where their batch forms do.
COLLECT_RESULTS_STREAM_SQL = results_plans.COLLECT_RESULTS_SQL
CURRENT_TRAINING_JOBS_STREAM_SQL = (
    "WITH " + job_plans.CURRENT_CTE + " SELECT training_job_id, status, zip_path, metrics, error_msg, ray_job_id, "
    "updated_at FROM cur")


def infer_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Inference requests scored as a stream: one result message per request."""
    from tessera.streaming.consumers import start_infer_stream
    folder = run_folder(spark, "infer")
    stream = read_table_stream(spark, root, "outbox", max_files_per_trigger)
    _drain(start_infer_stream(stream, read_table(spark, root, "model_weights"), read_table(spark, root, "input_objects"),
                              os.path.join(folder, "out"), os.path.join(folder, "checkpoint"), available_now=True))
    msgs = spark.read.parquet(os.path.join(folder, "out")).drop("batch").dropDuplicates(["outbox_id"])
    env = F.from_json("value", "task_id string, model_name string, filename string, status string, "
                               "result struct<label: string, logits: array<double>, probabilities: array<double>>, "
                               "num_image int, error_msg string, timestamp double")
    return msgs.select("outbox_id", "topic", env.alias("m"), "value").select("outbox_id", "topic", "m.*", "value")


def prepare_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Preprocess requests consumed as a stream: the status of every prepared job."""
    from tessera.streaming.consumers import start_prepare_stream
    folder = run_folder(spark, "prepare")
    stream = read_table_stream(spark, root, "outbox", max_files_per_trigger)
    _drain(start_prepare_stream(spark, stream, root, os.path.join(folder, "out"),
                                os.path.join(folder, "checkpoint"), available_now=True))
    out = os.path.join(folder, "out")
    if not storage.exists(spark, out):
        return spark.createDataFrame([], "training_job_id string, status string, reason string, total long, "
                                         "real long, fake long, other long, skipped long")
    rows = spark.read.option("basePath", out).parquet(os.path.join(out, "batch=*", "statuses"))
    # A job queued again in a later batch is prepared again; report its latest preparation.
    cols = [c for c in rows.columns if c not in ("training_job_id", "batch")]
    latest = rows.groupBy("training_job_id").agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    return latest.select("training_job_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def train_stream(spark: SparkSession, root: str) -> DataFrame:
    """Train requests consumed as a stream, after preparing the datasets that
    emit them: final status, metrics or error per requested job."""
    from tessera.plans.models import preprocessing_config
    from tessera.plans.pipelines import run_preparation
    from tessera.streaming.consumers import start_train_stream
    folder = run_folder(spark, "train")
    prep = os.path.join(folder, "prepared")
    run_preparation(spark, root, prep, "2026-05-01T00:00:00Z")
    size, mean, std = preprocessing_config(spark, root)
    requests = spark.readStream.schema("training_job_id string, value string, topic string").parquet(
        os.path.join(prep, "train_requests"))
    _drain(start_train_stream(spark, requests, root, os.path.join(prep, "crops"), os.path.join(folder, "out"),
                              os.path.join(folder, "checkpoint"), size, mean, std, available_now=True))
    out = os.path.join(folder, "out")
    rows = spark.read.option("basePath", out).parquet(os.path.join(out, "batch=*", "status"))
    cols = [c for c in rows.columns if c not in ("training_job_id", "batch")]
    latest = rows.groupBy("training_job_id").agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    return latest.select("training_job_id", *[F.col(f"r.{c}").alias(c) for c in cols])

"""Consumers of the request topics: scoring, dataset preparation, training.

Each runs its batch job on every micro-batch through ``foreachBatch`` and
writes under a folder named by the batch id, so a batch replayed after a
restart overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.outbox import INFERENCE, PREPROCESS
from tessera.operators.registry import validate_architectures
from tessera.sources.tables import read_table


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, processing_time: str):
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_infer_stream(outbox_stream: DataFrame, weights: DataFrame, objects: DataFrame | str, target: str,
                       checkpoint: str, available_now: bool = False, processing_time: str = "5 seconds"):
    """Score each micro-batch of inference requests with saved weights and publish one
    result message per request (stateless; output order is not defined).

    With the root of an object store as ``objects``, a batch opens just the images
    it names; with a table of images, it scans their keys."""
    from tessera.operators.saved_models import saved_model_spec
    from tessera.plans.models import scoring_requests
    spec = saved_model_spec(weights, objects)

    def run(batch: DataFrame, batch_id: int) -> None:
        env = spec.apply(scoring_requests(batch.filter(F.col("type") == INFERENCE)))
        msgs = env.select("outbox_id", F.lit("inference-result-topic").alias("topic"),
                          F.to_json(F.struct(*[c for c in env.columns if c != "outbox_id"]),
                                    {"ignoreNullFields": "false"}).alias("value"))
        msgs.write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))
    return _start(outbox_stream, run, checkpoint, available_now, processing_time)


def start_prepare_stream(spark: SparkSession, outbox_stream: DataFrame, tables: str, out: str, checkpoint: str,
                         available_now: bool = False, processing_time: str = "10 seconds"):
    """Prepare the datasets of each micro-batch of preprocess requests."""
    from tessera.plans.pipelines import run_preparation

    def run(batch: DataFrame, batch_id: int) -> None:
        requests = batch.filter(F.col("type") == PREPROCESS).persist()
        if requests.limit(1).count():
            run_preparation(spark, tables, os.path.join(out, f"batch={batch_id}"),
                            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), outbox=requests)
        requests.unpersist()
    return _start(outbox_stream, run, checkpoint, available_now, processing_time)


def start_train_stream(spark: SparkSession, requests_stream: DataFrame, tables: str, crops_root: str, out: str,
                       checkpoint: str, size: int, mean: float, std: float, available_now: bool = False,
                       processing_time: str = "10 seconds"):
    """Validate and train each micro-batch of train requests; write weights,
    per-epoch history and the final status per job. A failing job is
    recorded as FAILED and does not stop the others."""
    from tessera.operators import training as TR
    from tessera.plans.models import train_from_requests

    def run(batch: DataFrame, batch_id: int) -> None:
        schema = "training_job_id string, architecture string, epochs int, batch_size int, lr double, " \
                 "real_keys array<string>, fake_keys array<string>"
        req = batch.select(F.from_json("value", schema).alias("r")).select("r.*")
        jobs = read_table(spark, tables, "training_jobs")
        checks = validate_architectures(req.select("training_job_id", "architecture"),
                                        read_table(spark, tables, "architectures"))
        valid = req.join(checks.filter("valid").select("training_job_id"), "training_job_id", "left_semi")
        history = train_from_requests(valid, spark.read.parquet(crops_root), size, mean, std).persist()
        folder = os.path.join(out, f"batch={batch_id}")
        TR.model_layers(history, jobs).write.mode("overwrite").parquet(os.path.join(folder, "models"))
        ok = history.filter(F.col("error").isNull() & F.col("epoch").isNotNull())
        ok.drop("weights").write.mode("overwrite").parquet(os.path.join(folder, "history"))
        final = TR.final_metrics(ok, req.select("training_job_id", "epochs"))
        status = (checks.select("training_job_id", "error_kind")
                  .join(final.select("training_job_id", "metrics"), "training_job_id", "left")
                  .join(history.filter(F.col("error").isNotNull()).select("training_job_id", "error"),
                        "training_job_id", "left")
                  .select("training_job_id",
                          F.when(F.col("metrics").isNotNull(), F.lit("COMPLETED")).otherwise(F.lit("FAILED"))
                          .alias("status"), "metrics",
                          F.coalesce(F.concat(F.lit("architecture check failed: "), F.col("error_kind")),
                                     F.col("error"), F.when(F.col("metrics").isNull(), F.lit("no training samples")))
                          .alias("error_msg")))
        status.write.mode("overwrite").parquet(os.path.join(folder, "status"))
        history.unpersist()
    return _start(requests_stream, run, checkpoint, available_now, processing_time)

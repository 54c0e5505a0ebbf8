"""Inference and preprocess requests: enqueueing, resolution and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.operators.outbox import INFERENCE, PREPROCESS, decode_inference_requests, decode_outbox

INPUT_KEY_PATTERN = r"^tenants/([^/]+)/tasks/([^/]+)/input/([^/]+)$"


def preprocess_requests(outbox: DataFrame) -> DataFrame:
    """Preprocess events whose payload is an object with a string training_job_id."""
    d = decode_outbox(outbox.filter(F.col("type") == PREPROCESS))
    return d.filter(F.col("training_job_id").isNotNull() & X.is_json_object("payload"))


def preprocess_requests_with_tenant(outbox: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each preprocess request with the job's tenant; face cropping defaults to off."""
    r = preprocess_requests(outbox)
    t = jobs.select("training_job_id", F.col("tenant_id").alias("_tenant"), F.lit(True).alias("_known"))
    j = r.join(t, "training_job_id", "left")
    return j.select("outbox_id", "training_job_id", F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
                    F.col("_tenant").alias("tenant_id"), "zip_path",
                    F.coalesce(F.col("face_based"), F.lit(False)).alias("face_based"),
                    "architecture", "epochs", "batch_size", "lr")


def enqueue_preprocess(jobs: DataFrame, archives: DataFrame, outbox: DataFrame) -> DataFrame:
    """One preprocess request per job with an uploaded archive, unless the
    retained outbox already holds one for it."""
    keys = archives.select(F.col("object_key").alias("zip_path"))
    cand = (jobs.filter(F.col("zip_path").isNotNull() & (F.col("zip_path") != ""))
            .join(keys, "zip_path", "left_semi"))
    queued = (outbox.filter(F.col("type") == PREPROCESS)
              .select(F.col("task_id").alias("training_job_id")).distinct()
              .withColumn("_queued", F.lit(True)))
    j = cand.join(queued, "training_job_id", "left")
    action = F.when(F.col("_queued").isNotNull(), F.lit("ALREADY_QUEUED")).otherwise(F.lit("ENQUEUED"))
    return j.select("training_job_id", action.alias("action"), "zip_path", "architecture", "epochs", "batch_size",
                    "lr", "face_based")


def preprocess_events(enqueued: DataFrame) -> DataFrame:
    """Outbox rows (without id) for ENQUEUED preprocess requests."""
    payload = F.to_json(F.struct("training_job_id", "zip_path", "architecture", "epochs", "batch_size", "lr",
                                 "face_based"), {"ignoreNullFields": "false"})
    return (enqueued.filter(F.col("action") == "ENQUEUED")
            .select(F.col("training_job_id").alias("task_id"), F.col("architecture").alias("model_id"),
                    F.lit(PREPROCESS).alias("type"), payload.alias("payload")))


def requested_input_keys(outbox: DataFrame) -> DataFrame:
    return (decode_inference_requests(outbox).filter(F.col("input_key").isNotNull())
            .select("input_key").distinct())


def enqueue_uploaded_images(objects: DataFrame, tasks: DataFrame, outbox: DataFrame) -> DataFrame:
    """Uploaded task images never requested, as new inference requests."""
    o = (objects.select("object_key").filter(F.col("object_key").rlike(INPUT_KEY_PATTERN))
         .select(F.col("object_key").alias("input_key"),
                 F.regexp_extract("object_key", INPUT_KEY_PATTERN, 2).alias("task_id")))
    o = o.join(requested_input_keys(outbox), "input_key", "left_anti")
    j = o.join(tasks.select("task_id", "model_id", "num_image"), "task_id", "inner")
    return j.select("input_key", "task_id", "model_id", "num_image")


def inference_events(enqueued: DataFrame) -> DataFrame:
    """Outbox rows (without id) for new inference requests."""
    payload = F.to_json(F.struct("task_id", "input_key", "num_image"), {"ignoreNullFields": "false"})
    return enqueued.select("task_id", "model_id", F.lit(INFERENCE).alias("type"), payload.alias("payload"))


def resolve_request_objects(outbox: DataFrame, objects: DataFrame) -> DataFrame:
    """Each inference request's input key resolved against the object listing."""
    req = decode_inference_requests(outbox).filter(F.col("input_key").isNotNull())
    req = req.select("outbox_id", F.col("payload_task_id").alias("task_id"), "input_key")
    objs = objects.select(F.col("object_key").alias("input_key"), F.col("size").alias("_size"),
                          F.lit(True).alias("_found"))
    j = req.join(objs, "input_key", "left")
    return j.select("outbox_id", "task_id", "input_key", F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
                    F.col("_size").alias("size"))


def task_request_reconciliation(tasks: DataFrame, outbox: DataFrame, objects: DataFrame,
                                results: DataFrame) -> DataFrame:
    """Per task: requests, distinct inputs, inputs found in storage, results
    and distinct result files."""
    req = decode_inference_requests(outbox).select("task_id", "input_key")
    per_key = req.groupBy("task_id", "input_key").agg(F.count(F.lit(1)).alias("_n"))
    keys = objects.select(F.col("object_key").alias("input_key"), F.lit(True).alias("_found"))
    per_key = per_key.join(keys, "input_key", "left")
    req_agg = (per_key.groupBy("task_id")
               .agg(F.sum("_n").alias("n_requests"),
                    F.count("input_key").alias("n_inputs"),
                    F.count_if(F.col("input_key").isNotNull() & F.col("_found").isNotNull()).alias("n_found")))
    res_agg = (results.groupBy("task_id", "filename").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("task_id").agg(F.sum("_n").alias("n_results"), F.count("filename").alias("n_result_files")))
    j = tasks.select("task_id", "num_image").join(req_agg, "task_id", "left").join(res_agg, "task_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return j.select("task_id", "num_image", z("n_requests"), z("n_inputs"), z("n_found"), z("n_results"),
                    z("n_result_files"))


def tenant_storage_usage(objects: DataFrame, archives: DataFrame) -> DataFrame:
    """Per tenant folder: count and bytes of inference inputs and archives."""
    i = (objects.select(X.tenant_of_key("object_key").alias("tenant"), "size")
         .groupBy("tenant").agg(F.count(F.lit(1)).alias("n_inputs"), F.sum("size").alias("input_bytes")))
    a = (archives.select(X.tenant_of_key("object_key").alias("tenant"), "size")
         .groupBy("tenant").agg(F.count(F.lit(1)).alias("n_archives"), F.sum("size").alias("archive_bytes")))
    j = i.join(a, i["tenant"].eqNullSafe(a["tenant"]), "full")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return j.select(F.coalesce(i["tenant"], a["tenant"]).alias("tenant"), z("n_inputs"), z("input_bytes"),
                    z("n_archives"), z("archive_bytes"))


def resubmit_failed_images(outbox: DataFrame, tasks: DataFrame, objects: DataFrame, results: DataFrame) -> DataFrame:
    """Stored images of known tasks to queue again: those whose requests got no
    result (LOST), and those that only failed, for lack of memory (MEMORY).

    Requests and results are counted per image before they are joined, so a
    task with a large share of them is spread over its images."""
    asked = (decode_inference_requests(outbox).where(F.col("input_key").isNotNull())
             .groupBy("task_id", "input_key").agg(F.count("*").alias("n_requests"))
             .join(objects.select(F.col("object_key").alias("input_key")), "input_key", "left_semi")
             .withColumn("filename", X.basename("input_key")))
    answers = results.groupBy("task_id", "filename").agg(
        F.max(F.col("status").eqNullSafe("SUCCESS")).alias("_scored"),
        F.max((F.col("status").eqNullSafe("FAILED")) & X.memory_error("error_msg")).alias("_memory"))
    reason = F.when(F.col("_scored").isNull(), "LOST").when(~F.col("_scored") & F.col("_memory"), "MEMORY")
    return (asked.join(answers, ["task_id", "filename"], "left").withColumn("reason", reason)
            .where("reason IS NOT NULL").join(tasks.select("task_id", "model_id", "num_image"), "task_id")
            .select("task_id", "input_key", "reason", "n_requests", "model_id", "num_image"))

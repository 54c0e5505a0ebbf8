"""Jobs that write: the service's pipelines with their side effects.

Each takes the folder of input tables, an output folder and run parameters,
and writes tables that can be re-read. Writes are idempotent: partitions are
replaced (dynamic overwrite) or a new snapshot version is switched in
atomically, so a rerun after a failure redoes work without duplicating it.
Status changes are appended as rows of a job or task change log rather than
by mutating rows in place.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.operators import crops as C
from tessera.operators import datasets as D
from tessera.operators import job_log
from tessera.operators import job_runs as JR
from tessera.operators import jobs as J
from tessera.operators import results as R
from tessera.operators import training as TR
from tessera.operators.faces import crop_rectangles
from tessera.operators.narrowing import narrow
from tessera.operators.registry import validate_architectures
from tessera.plans import models as M
from tessera.session import spread
from tessera.sources import storage
from tessera.sources.messages import quarantined_results, valid_results
from tessera.sources.tables import read_table
from tessera.streaming import snapshots


def _overwrite(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def _write_run(df: DataFrame, path: str, run_time, step: int = 1) -> None:
    """Write what a step of one run produced; repeating the run replaces it and
    leaves other runs alone. One folder per run, however many jobs it has."""
    run = re.sub(r"[^0-9A-Za-z]", "", str(run_time))
    df.write.mode("overwrite").parquet(f"{path}/run_time=t{run}/step={step}")


def _ts(value) -> F.Column:
    if isinstance(value, dt.datetime):
        return F.lit(value)
    return F.to_timestamp(F.lit(value))


def ingest_results(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Decoded results, each landed record once, partitioned by arrival day;
    unusable records go to ``quarantine`` with topic, partition, offset and raw value."""
    raw = read_table(spark, tables, "result_messages")
    rows = valid_results(raw).withColumn("arrival_day", X.utc_day("arrived_at"))
    _overwrite(rows, os.path.join(out, "results"), "arrival_day")
    _overwrite(quarantined_results(raw), os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "results"))


def run_result_fan_in(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """The result worker over everything landed: task statuses, documents,
    orphans and quarantine. Returns the per-task summary."""
    raw = read_table(spark, tables, "result_messages")
    tasks = read_table(spark, tables, "tasks")
    res = valid_results(raw)
    _overwrite(quarantined_results(raw), os.path.join(out, "quarantine"))
    _overwrite(R.orphan_results(tasks, res), os.path.join(out, "orphans"))
    docs = R.assemble_results(tasks, res)
    _overwrite(docs.withColumn("document", X.result_key("task_id")), os.path.join(out, "documents"))
    version = int(dt.datetime.now(dt.timezone.utc).timestamp())
    snapshots.write_version(R.current_tasks(tasks, res), os.path.join(out, "tasks"), version)
    return R.collect_results(tasks, res)


def apply_job_updates(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Replay the job change log: new job snapshot (atomic) and rejected updates."""
    jobs = read_table(spark, tables, "training_jobs")
    updates = read_table(spark, tables, "job_updates")
    current = J.current_training_jobs(jobs, updates)
    _overwrite(J.unknown_updates(jobs, updates), os.path.join(out, "rejected_updates"))
    version = int(dt.datetime.now(dt.timezone.utc).timestamp())
    path = snapshots.write_version(current, os.path.join(out, "training_jobs"), version)
    return spark.read.parquet(path)


def _change(jobs: DataFrame, status: str, error: F.Column | None = None) -> DataFrame:
    """A status for every job of ``jobs``, as a change of its row."""
    error = F.lit(None).cast("string") if error is None else error
    return jobs.select("training_job_id", F.lit(status).alias("status"), error.alias("error_msg"))


def job_rows(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Every job's current row, with what runs that write to ``out`` have made of it."""
    return job_log.job_rows(read_table(spark, tables, "training_jobs"), read_table(spark, tables, "job_updates"),
                            os.path.join(out, "job_events"))


def run_preparation(spark: SparkSession, tables: str, out: str, run_time, outbox: DataFrame | None = None) -> DataFrame:
    """Prepare queued datasets: mark jobs RUNNING, write kept crops of
    prepared jobs under their crop keys, the manifest and one train request
    per prepared job, and mark failed jobs FAILED with the reason."""
    jobs = read_table(spark, tables, "training_jobs")
    outbox = outbox if outbox is not None else read_table(spark, tables, "outbox")
    archives = read_table(spark, tables, "archives")
    detections = read_table(spark, tables, "face_detections")
    queued = D.queued_jobs(jobs, outbox)
    events, service_log = os.path.join(out, "job_events"), read_table(spark, tables, "job_updates")
    # Visible before the work starts, so a run that stops midway leaves its jobs RUNNING.
    job_log.append_changes(_change(queued, "RUNNING"), events, service_log, run_time)
    statuses = D.prepare_datasets(jobs, outbox, archives, detections).persist()
    failed = _change(statuses.filter(F.col("status") == "FAILED"), "FAILED",
                     F.concat(F.lit("dataset preparation failed: "), F.col("reason")))
    job_log.append_changes(failed, events, service_log, run_time)

    prepared = queued.join(statuses.filter(F.col("status") == "PREPARED"), "training_job_id", "left_semi")
    owners = prepared.select("training_job_id", "tenant_id", F.col("zip_path").alias("object_key"))
    bytes_of = narrow(spread(archives.select("object_key", "content")), "object_key", owners, "object_key")
    faces = crop_rectangles(detections).join(prepared.filter("face_based"), "training_job_id", "left_semi")
    # A face-based job without any detection still must not keep whole images.
    faces = faces.unionByName(prepared.filter("face_based").select("training_job_id"), allowMissingColumns=True)
    crops = (C.cut_crops(bytes_of.join(owners.drop("tenant_id"), "object_key"), faces)
             .join(owners.drop("object_key"), "training_job_id")
             .withColumn("key", X.crop_key("tenant_id", "training_job_id", "label", "filename")))
    _write_run(crops.select("key", "training_job_id", "label", "format", F.col("encoded").alias("content")),
               os.path.join(out, "crops"), run_time)

    requests = D.training_requests(jobs, outbox, archives, detections)
    _write_run(requests, os.path.join(out, "manifest"), run_time)
    train_msgs = requests.filter("accepted").select(
        "training_job_id", F.to_json(F.struct("training_job_id", "architecture", "epochs", "batch_size", "lr",
                                              "real_keys", "fake_keys")).alias("value"))
    _overwrite(train_msgs.withColumn("topic", F.lit("train-topic")), os.path.join(out, "train_requests"))
    _overwrite(statuses, os.path.join(out, "statuses"))
    statuses.unpersist()
    return spark.read.parquet(os.path.join(out, "statuses"))


def run_training(spark: SparkSession, tables: str, out: str, run_time) -> DataFrame:
    """Train every job that passes the architecture check: mark TRAINING first, save final weights, and write
    COMPLETED with final metrics or FAILED with the error; one job's failure
    does not stop the others. Returns the per-job final state."""
    jobs = read_table(spark, tables, "training_jobs")
    checks = validate_architectures(jobs, read_table(spark, tables, "architectures"))
    valid = checks.filter("valid").select("training_job_id")
    events, service_log = os.path.join(out, "job_events"), read_table(spark, tables, "job_updates")
    job_log.append_changes(_change(valid, "TRAINING"), events, service_log, run_time)
    history = M.trained_models(spark, tables, valid).persist()
    ok_hist = history.filter(F.col("error").isNull() & F.col("epoch").isNotNull())
    _write_run(TR.model_layers(history, jobs), os.path.join(out, "models"), run_time)
    final = TR.final_metrics(ok_hist, jobs)
    completed = final.select("training_job_id", F.lit("COMPLETED").alias("status"), "metrics")
    failed = _change(history.filter(F.col("error").isNotNull()), "FAILED", F.col("error"))
    without_samples = _change(valid.join(history, "training_job_id", "left_anti"), "FAILED",
                              F.lit("no usable image is labelled real or fake"))
    invalid = _change(checks.filter(~F.col("valid")), "FAILED",
                      F.concat(F.lit("architecture check failed: "), F.col("error_kind")))
    job_log.append_changes(completed.unionByName(failed.unionByName(without_samples).unionByName(invalid), True),
                           events, service_log, run_time)
    result = (final.join(checks.select("training_job_id", "error_kind"), "training_job_id", "right")
              .select("training_job_id", "loss", "accuracy", "epochs", "metrics", "error_kind"))
    _overwrite(result, os.path.join(out, "training_summary"))
    history.unpersist()
    return spark.read.parquet(os.path.join(out, "training_summary"))


def run_training_jobs(spark: SparkSession, tables: str, out: str, run_time, jobs_per_wave: int = 20_000) -> DataFrame:
    """Take every requested job from its archive to a saved model.

    Job rows (see ``job_rows``) go to RUNNING, TRAINING and COMPLETED with
    metrics, or to FAILED with a message. Models are saved under ``out`` (see
    ``read_job_models``). Jobs run in waves of about ``jobs_per_wave``; a run
    after a stop takes up only the jobs that aren't finished. Returns the
    outcome of every requested job.
    """
    events, service_log = os.path.join(out, "job_events"), read_table(spark, tables, "job_updates")
    requested = D.queued_jobs(read_table(spark, tables, "training_jobs"), read_table(spark, tables, "outbox"))
    finished = job_log.read_log(spark, events).where("outcome IS NOT NULL")
    todo = _written(requested.join(finished, "training_job_id", "left_anti"), _run_output(out, "jobs"))
    waves = -(-todo.count() // jobs_per_wave)
    for wave in range(waves):
        jobs = todo.where(F.pmod(F.xxhash64("training_job_id"), F.lit(waves)) == wave)
        _run_wave(spark, tables, out, jobs, lambda changes: job_log.append_changes(changes, events, service_log, run_time))
    return (job_log.read_log(spark, events).where("outcome IS NOT NULL")
            .select("training_job_id", "status", "outcome.*"))


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a table and read again, so that no later step computes it anew."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _run_wave(spark: SparkSession, tables: str, out: str, jobs: DataFrame, record) -> None:
    """Train ``jobs``; ``record`` appends changes of their rows."""
    record(_change(jobs, "RUNNING"))
    folder = _run_output(out, "wave")
    items = _written(JR.job_items(jobs, read_table(spark, tables, "archives"), read_table(spark, tables, "face_detections"),
                                  *M.preprocessing_config(spark, tables)), f"{folder}/items")
    checks = _written(JR.check_jobs(jobs, items), f"{folder}/checks")
    good = jobs.join(checks.where("error_kind IS NULL"), "training_job_id", "left_semi")
    record(_change(good, "TRAINING"))
    history = _written(M.train_by_architecture(JR.job_samples(good, items), good), f"{folder}/history")
    JR.save_job_models(history, jobs, out)

    metrics = TR.final_metrics(history.where("error IS NULL"), jobs)
    errors = history.where("error IS NOT NULL").select("training_job_id", "error")
    ended = checks.join(metrics, "training_job_id", "left").join(errors, "training_job_id", "left")
    kind = F.coalesce("error_kind", F.when(F.col("error").isNotNull(), "TRAINING_FAILED"))
    messages = F.create_map(*(F.lit(text) for pair in JR.MESSAGES.items() for text in pair))
    record(ended.select(
        "training_job_id", F.when(kind.isNull(), "COMPLETED").otherwise("FAILED").alias("status"), "metrics",
        F.coalesce(F.try_element_at(messages, F.col("error_kind")), F.col("error"), F.lit("")).alias("error_msg"),
        F.struct(kind.alias("error_kind"), "n_real", "n_fake", "loss", "accuracy").alias("outcome")))


def _run_output(out: str, name: str) -> str:
    """A fresh folder for one run's report of what it did."""
    import uuid
    return os.path.join(out, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _append_snapshot(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Add rows to a change-log table as a new snapshot version (old rows plus
    new), switched in atomically. Returns the rows added."""
    current = snapshots.read_current(spark, table)
    combined = rows if current is None else current.unionByName(rows)
    version = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)
    snapshots.write_version(combined, table, version)
    return rows


def retained_outbox(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """The outbox table plus the events this library appended to it."""
    base = read_table(spark, tables, "outbox")
    appended = snapshots.read_current(spark, os.path.join(out, "changes"))
    if appended is None:
        return base
    return base.unionByName(appended.filter(F.col("kind") == "outbox").select(*base.columns))


def _number_events(spark, tables, out, events: DataFrame) -> DataFrame:
    from tessera.operators.ordering import global_positions
    start = retained_outbox(spark, tables, out).select(F.max("outbox_id")).first()[0] or 0
    numbered = global_positions(events, [F.col("task_id"), F.col("payload")], "_pos")
    return numbered.withColumn("outbox_id", (F.lit(start) + F.col("_pos")).cast("long")).drop("_pos")


def _changes(outbox_rows: DataFrame, status_rows: DataFrame, run_time) -> DataFrame:
    """Outbox events and status writes as rows of one change table, so both
    land in a single atomic snapshot switch."""
    ob = outbox_rows.select(F.lit("outbox").alias("kind"), "outbox_id", "task_id", "model_id", "type", "payload",
                            _ts(run_time).alias("created_at"), F.lit(None).cast("string").alias("entity_id"),
                            F.lit(None).cast("string").alias("status"))
    st = status_rows.select(F.lit("status").alias("kind"), F.lit(None).cast("long").alias("outbox_id"),
                            F.lit(None).cast("string").alias("task_id"), F.lit(None).cast("string").alias("model_id"),
                            F.lit(None).cast("string").alias("type"), F.lit(None).cast("string").alias("payload"),
                            _ts(run_time).alias("created_at"), F.col("entity_id"), F.col("status"))
    return ob.unionByName(st)


def run_enqueue_preprocess(spark: SparkSession, tables: str, out: str, run_time) -> DataFrame:
    """Append one preprocess request per uploaded, not yet queued job and mark
    those jobs QUEUED, in one atomic write. A rerun finds the appended events
    in the retained outbox and emits nothing new."""
    from tessera.operators.requests import enqueue_preprocess, preprocess_events
    decided = enqueue_preprocess(read_table(spark, tables, "training_jobs"), read_table(spark, tables, "archives"),
                                 retained_outbox(spark, tables, out)).persist()
    events = _number_events(spark, tables, out, preprocess_events(decided))
    status = decided.filter(F.col("action") == "ENQUEUED").select(
        F.col("training_job_id").alias("entity_id"), F.lit("QUEUED").alias("status"))
    # The decision is written before the switch: afterwards the retained
    # outbox holds these events and re-evaluating would say ALREADY_QUEUED.
    decisions = _run_output(out, "enqueue_preprocess")
    decided.write.mode("overwrite").parquet(decisions)
    _append_snapshot(spark, os.path.join(out, "changes"), _changes(events, status, run_time))
    decided.unpersist()
    return spark.read.parquet(decisions)


def run_enqueue_uploaded_images(spark: SparkSession, tables: str, out: str, run_time) -> DataFrame:
    """Append one inference request per uploaded but never requested image and
    mark its task QUEUED, in one atomic write; a rerun emits nothing new."""
    from tessera.operators.requests import enqueue_uploaded_images, inference_events
    new = enqueue_uploaded_images(read_table(spark, tables, "input_objects"), read_table(spark, tables, "tasks"),
                                  retained_outbox(spark, tables, out)).persist()
    events = _number_events(spark, tables, out, inference_events(new))
    status = new.select(F.col("task_id").alias("entity_id"), F.lit("QUEUED").alias("status")).distinct()
    decisions = _run_output(out, "enqueue_uploaded_images")
    new.write.mode("overwrite").parquet(decisions)
    _append_snapshot(spark, os.path.join(out, "changes"), _changes(events, status, run_time))
    new.unpersist()
    return spark.read.parquet(decisions)


def write_outbox_events(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Decoded outbox events written as a table, partitioned by kind."""
    from tessera.operators.outbox import ingest_outbox
    _overwrite(ingest_outbox(read_table(spark, tables, "outbox")), os.path.join(out, "outbox_events"), "kind")
    return spark.read.parquet(os.path.join(out, "outbox_events"))


def run_attach_archive_paths(spark: SparkSession, tables: str, out: str, run_time) -> DataFrame:
    """Write a job snapshot whose zip_path is the resolved archive location;
    rows whose zip_path changes get updated_at = ``run_time``."""
    jobs = read_table(spark, tables, "training_jobs")
    paths = J.attach_archive_paths(jobs, read_table(spark, tables, "archives")).select(
        "training_job_id", F.col("zip_path").alias("_zip"))
    j = jobs.join(paths, "training_job_id", "left")
    changed = F.col("_zip").isNotNull() & ~F.col("_zip").eqNullSafe(F.col("zip_path"))
    cols = [F.when(changed, F.col("_zip")).otherwise(F.col("zip_path")).alias("zip_path") if c == "zip_path"
            else F.when(changed, _ts(run_time)).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
            else F.col(c) for c in jobs.columns]
    path = snapshots.write_version(j.select(*cols), os.path.join(out, "training_jobs"),
                                   int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000))
    return spark.read.parquet(path)


def append_registered(requests: DataFrame, register, table: str, now) -> DataFrame:
    """Append a row for every request that ``table`` doesn't hold yet, and return the table.

    ``register`` is ``register_tasks`` or ``register_training_jobs``. A rerun adds
    nothing; after a stop it adds what is missing.
    """
    spark = requests.sparkSession
    known = spark.read.parquet(table) if storage.exists(spark, f"{table}/_SUCCESS") else None
    if known is not None:
        requests = requests.join(known.select("request_key"), "request_key", "left_anti")
    register(requests, now, known).write.mode("append").parquet(table)
    return spark.read.parquet(table)

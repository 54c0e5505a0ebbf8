"""Training jobs: the change log replayed onto the job table, and views of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.operators.ids import with_ids

# Fields a job update may carry; a null means "not set by this write".
UPDATABLE = ["status", "zip_path", "metrics", "error_msg", "ray_job_id"]

NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
INTEGER_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def distinct_updates(updates: DataFrame) -> DataFrame:
    """Each update_id once; rows repeating an update_id are copies."""
    return updates.dropDuplicates(["update_id"])


def known_updates(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    return distinct_updates(updates).join(jobs.select("training_job_id"), "training_job_id", "left_semi")


def unknown_updates(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates naming no job exactly: reported, never applied."""
    return distinct_updates(updates).join(jobs.select("training_job_id"), "training_job_id", "left_anti")


def latest_fields(updates: DataFrame, fields=UPDATABLE) -> DataFrame:
    """Per job: for each field the value of the highest update_id carrying it
    non-null, and the changed_at of the highest update_id overall."""
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("update_id"))).alias(f"_new_{f}")
            for f in fields]
    return (updates.groupBy("training_job_id")
            .agg(*aggs, F.max_by("changed_at", "update_id").alias("_new_updated_at")))


def current_training_jobs(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """The job table after applying the change log in update_id order."""
    latest = latest_fields(known_updates(jobs, updates))
    j = jobs.join(latest, "training_job_id", "left")
    cols = []
    for c in jobs.columns:
        if c in UPDATABLE:
            cols.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("_new_updated_at"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def lookup_jobs(jobs: DataFrame, ids: DataFrame) -> DataFrame:
    """Resolve job ids: stored status, metrics and ray id, or not found."""
    t = jobs.select("training_job_id", "status", "metrics", "ray_job_id", F.lit(True).alias("_found"))
    j = ids.select("training_job_id").distinct().join(t, "training_job_id", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return j.select("training_job_id", found.alias("found"), "status", "metrics", "ray_job_id",
                    F.when(~found, F.lit("Training job not found")).alias("error"))


def job_status_history(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Every status write of a known job with the status it replaced."""
    u = known_updates(jobs, updates).filter(F.col("status").isNotNull())
    w = Window.partitionBy("training_job_id").orderBy("update_id")
    j = u.join(jobs.select("training_job_id", F.col("status").alias("_stored")), "training_job_id", "inner")
    prev = F.coalesce(F.lag("status").over(w), F.col("_stored"))
    out = j.withColumn("prev_status", prev)
    return out.select("training_job_id", "update_id", "changed_at", "prev_status", "status",
                      (~F.col("status").eqNullSafe(F.col("prev_status"))).alias("is_change"))


def parse_metrics(metrics_col: str = "metrics"):
    """(loss, accuracy, epochs, ok) from a metrics JSON text."""
    v = F.try_parse_json(F.col(metrics_col))
    ok = X.is_json_object(metrics_col)

    def typed(path: str, integer: bool):
        field = F.try_variant_get(v, path, "variant")
        t = F.schema_of_variant(field)
        if integer:
            ok_type = t.isin(*INTEGER_VARIANT_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")
        else:
            ok_type = t.isin(*NUMERIC_VARIANT_TYPES) | t.startswith("DECIMAL")
        return field, F.coalesce(ok_type, F.lit(False))

    loss_v, loss_ok = typed("$.loss", integer=False)
    acc_v, acc_ok = typed("$.accuracy", integer=False)
    ep_v, ep_ok = typed("$.epochs", integer=True)
    loss = F.when(ok & loss_ok, F.try_variant_get(loss_v, "$", "double"))
    acc = F.when(ok & acc_ok, F.try_variant_get(acc_v, "$", "double"))
    epochs = F.when(ok & ep_ok, F.try_variant_get(ep_v, "$", "int"))
    return loss, acc, epochs, ok


def job_final_metrics(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Final loss, accuracy and epochs of jobs whose current status is COMPLETED."""
    cur = current_training_jobs(jobs, updates).filter(F.col("status") == "COMPLETED")
    loss, acc, epochs, ok = parse_metrics("metrics")
    return cur.select("training_job_id", "architecture", loss.alias("loss"), acc.alias("accuracy"),
                      epochs.alias("epochs"), ok.alias("metrics_ok"))


def job_outcomes_by_architecture(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Jobs per (architecture, current status), face-based ones and those with an error."""
    cur = current_training_jobs(jobs, updates)
    has_error = F.col("error_msg").isNotNull() & (F.col("error_msg") != "")
    return (cur.groupBy("architecture", "status")
            .agg(F.count(F.lit(1)).alias("n_jobs"),
                 F.count_if(F.col("face_based")).alias("n_face_based"),
                 F.count_if(has_error).alias("n_with_error")))


def training_turnaround(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """When each job was queued, started training and finished, from its log."""
    u = known_updates(jobs, updates)

    def first_with(cond):
        return F.min_by(F.col("changed_at"), F.when(cond, F.col("update_id")))

    agg = (u.groupBy("training_job_id")
           .agg(first_with(F.col("status") == "QUEUED").alias("queued_at"),
                first_with(F.col("status") == "TRAINING").alias("training_at"),
                first_with(F.col("status").isin("COMPLETED", "FAILED")).alias("finished_at"),
                F.max_by(F.col("status"), F.when(F.col("status").isNotNull(), F.col("update_id")))
                .alias("final_status")))
    j = agg.join(jobs.select("training_job_id", "created_at"), "training_job_id", "inner")
    hours = (F.unix_micros("finished_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    return j.select("training_job_id", "queued_at", "training_at", "finished_at", "final_status",
                    hours.alias("hours_to_finish"))


def attach_archive_paths(jobs: DataFrame, archives: DataFrame) -> DataFrame:
    """Each job's upload location, preferring its own tenant folder."""
    keys = archives.select("object_key")
    own = keys.select(F.col("object_key").alias("own_key"))
    j = jobs.select("training_job_id", "tenant_id").withColumn("_own", X.upload_key("tenant_id", "training_job_id"))
    j = j.join(own, j["_own"] == own["own_key"], "left")
    pattern = r"^tenants/(.*)/training-jobs/([^/]*)/input/upload\.zip$"
    uploads = (keys.filter(F.col("object_key").rlike(pattern))
               .select("object_key",
                       F.regexp_extract("object_key", pattern, 1).alias("_t"),
                       F.regexp_extract("object_key", pattern, 2).alias("training_job_id")))
    others = (uploads.join(jobs.select("training_job_id", "tenant_id"), "training_job_id", "inner")
              .filter(F.col("_t") != F.col("tenant_id"))
              .groupBy("training_job_id").agg(F.min("object_key").alias("other_key")))
    j = j.join(others, "training_job_id", "left")
    return j.select("training_job_id", "own_key", "other_key",
                    F.coalesce(F.col("own_key"), F.col("other_key"), F.lit("")).alias("zip_path"),
                    (F.col("own_key").isNull() & F.col("other_key").isNotNull()).alias("tenant_mismatch"))


def register_training_jobs(requests: DataFrame, now, taken: DataFrame | None = None) -> DataFrame:
    """New job rows with repeatable ids, PENDING status and empty defaults.

    ``requests`` carries request_key, tenant_id, architecture, epochs,
    batch_size, lr and face_based; ``now`` is the registration time. No id is
    one of another request or of the rows in ``taken``.
    """
    ts = F.to_timestamp(F.lit(now)) if isinstance(now, str) else F.lit(now)
    return with_ids(requests, "training", "training_job_id", taken).select(
        "request_key", "training_job_id", "tenant_id",
        F.lit("PENDING").alias("status"), "architecture", "epochs", "batch_size", "lr", "face_based",
        F.lit("").alias("zip_path"), F.lit("").alias("result_url"), F.lit(None).cast("string").alias("metrics"),
        F.lit("").alias("error_msg"), F.lit("").alias("ray_job_id"), ts.alias("created_at"), ts.alias("updated_at"))


def register_tasks(requests: DataFrame, now, taken: DataFrame | None = None) -> DataFrame:
    """New task rows with repeatable ids, PENDING status and defaults (see ``register_training_jobs``)."""
    ts = F.to_timestamp(F.lit(now)) if isinstance(now, str) else F.lit(now)
    return with_ids(requests, "task", "task_id", taken).select(
        "request_key", "task_id", "tenant_id", "model_id", "num_image",
        F.lit("PENDING").alias("status"), F.lit("").alias("result_url"), F.lit(None).cast("string").alias("meta"),
        ts.alias("created_at"), ts.alias("updated_at"))

"""Jobs over the training-job table, its change log and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import jobs as J
from tessera.operators import registry
from tessera.operators import requests
from tessera.sources.tables import read_table

_DISTINCT_UPDATES_CTE = """
u AS (SELECT DISTINCT ON (update_id) * FROM job_updates
      WHERE training_job_id IN (SELECT training_job_id FROM training_jobs))
"""

CURRENT_CTE = _DISTINCT_UPDATES_CTE + """,
latest AS (
  SELECT training_job_id,
         arg_max(status, update_id) FILTER (WHERE status IS NOT NULL) AS n_status,
         arg_max(zip_path, update_id) FILTER (WHERE zip_path IS NOT NULL) AS n_zip_path,
         arg_max(metrics, update_id) FILTER (WHERE metrics IS NOT NULL) AS n_metrics,
         arg_max(error_msg, update_id) FILTER (WHERE error_msg IS NOT NULL) AS n_error_msg,
         arg_max(ray_job_id, update_id) FILTER (WHERE ray_job_id IS NOT NULL) AS n_ray_job_id,
         arg_max(changed_at, update_id) AS n_updated_at
  FROM u GROUP BY training_job_id
),
cur AS (
  SELECT j.training_job_id, j.tenant_id, coalesce(n_status, j.status) AS status, j.architecture, j.epochs,
         j.batch_size, j.lr, j.face_based, coalesce(n_zip_path, j.zip_path) AS zip_path, j.result_url,
         coalesce(n_metrics, j.metrics) AS metrics, coalesce(n_error_msg, j.error_msg) AS error_msg,
         coalesce(n_ray_job_id, j.ray_job_id) AS ray_job_id, j.created_at,
         coalesce(n_updated_at, j.updated_at) AS updated_at
  FROM training_jobs j LEFT JOIN latest USING (training_job_id)
)
"""


def _jobs(spark, root):
    return read_table(spark, root, "training_jobs"), read_table(spark, root, "job_updates")


def current_training_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Every job's current row: the change log applied in update_id order."""
    jobs, updates = _jobs(spark, root)
    return J.current_training_jobs(jobs, updates)


CURRENT_TRAINING_JOBS_SQL = f"WITH {CURRENT_CTE} SELECT * FROM cur"


def lookup_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Every job id in the change log resolved against the job table."""
    jobs, updates = _jobs(spark, root)
    return J.lookup_jobs(jobs, updates)


LOOKUP_JOBS_SQL = """
WITH ids AS (SELECT DISTINCT training_job_id FROM job_updates)
SELECT i.training_job_id, j.training_job_id IS NOT NULL AS found, j.status, j.metrics, j.ray_job_id,
       CASE WHEN j.training_job_id IS NULL THEN 'Training job not found' END AS error
FROM ids i LEFT JOIN training_jobs j USING (training_job_id)
"""


def job_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Every status write of a known job, with the status it replaced."""
    jobs, updates = _jobs(spark, root)
    return J.job_status_history(jobs, updates)


JOB_STATUS_HISTORY_SQL = f"""
WITH {_DISTINCT_UPDATES_CTE}
SELECT u.training_job_id, u.update_id, u.changed_at,
       coalesce(lag(u.status) OVER (PARTITION BY u.training_job_id ORDER BY u.update_id), j.status) AS prev_status,
       u.status,
       u.status IS DISTINCT FROM coalesce(lag(u.status) OVER (PARTITION BY u.training_job_id ORDER BY u.update_id),
                                          j.status) AS is_change
FROM u JOIN training_jobs j USING (training_job_id)
WHERE u.status IS NOT NULL
"""


def job_final_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Final metrics of every job whose current status is COMPLETED."""
    jobs, updates = _jobs(spark, root)
    return J.job_final_metrics(jobs, updates)


JOB_FINAL_METRICS_SQL = f"""
WITH {CURRENT_CTE},
m AS (
  SELECT training_job_id, architecture, metrics,
         CASE WHEN metrics IS NOT NULL AND json_valid(metrics) THEN json_type(metrics) = 'OBJECT' ELSE false END AS ok
  FROM cur WHERE status = 'COMPLETED'
)
SELECT training_job_id, architecture,
       CASE WHEN ok AND json_type(metrics, '$.loss') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(metrics, '$.loss') AS DOUBLE) END AS loss,
       CASE WHEN ok AND json_type(metrics, '$.accuracy') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(metrics, '$.accuracy') AS DOUBLE) END AS accuracy,
       CASE WHEN ok AND json_type(metrics, '$.epochs') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(metrics, '$.epochs') AS INTEGER) END AS epochs,
       ok AS metrics_ok
FROM m
"""


def job_outcomes_by_architecture(spark: SparkSession, root: str) -> DataFrame:
    """Jobs counted by architecture and current status."""
    jobs, updates = _jobs(spark, root)
    return J.job_outcomes_by_architecture(jobs, updates)


JOB_OUTCOMES_BY_ARCHITECTURE_SQL = f"""
WITH {CURRENT_CTE}
SELECT architecture, status, count(*) AS n_jobs, count(*) FILTER (WHERE face_based) AS n_face_based,
       count(*) FILTER (WHERE error_msg IS NOT NULL AND error_msg <> '') AS n_with_error
FROM cur GROUP BY architecture, status
"""


def training_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Queue, training-start and finish times per job from its change log."""
    jobs, updates = _jobs(spark, root)
    return J.training_turnaround(jobs, updates)


TRAINING_TURNAROUND_SQL = f"""
WITH {_DISTINCT_UPDATES_CTE},
a AS (
  SELECT training_job_id,
         arg_min(changed_at, update_id) FILTER (WHERE status = 'QUEUED') AS queued_at,
         arg_min(changed_at, update_id) FILTER (WHERE status = 'TRAINING') AS training_at,
         arg_min(changed_at, update_id) FILTER (WHERE status IN ('COMPLETED', 'FAILED')) AS finished_at,
         arg_max(status, update_id) FILTER (WHERE status IS NOT NULL) AS final_status
  FROM u GROUP BY training_job_id
)
SELECT a.*, (epoch_us(a.finished_at) - epoch_us(j.created_at)) / 3600000000.0 AS hours_to_finish
FROM a JOIN training_jobs j USING (training_job_id)
"""


def validate_architectures(spark: SparkSession, root: str) -> DataFrame:
    """The first failing registry check per job."""
    return registry.validate_architectures(read_table(spark, root, "training_jobs"),
                                           read_table(spark, root, "architectures"))


def preprocess_requests_with_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Decoded preprocess requests with the job's own tenant attached."""
    outbox = read_table(spark, root, "outbox")
    jobs = read_table(spark, root, "training_jobs")
    return requests.preprocess_requests_with_tenant(outbox, jobs)


PREPROCESS_REQUESTS_WITH_TENANT_SQL = """
WITH r AS (
  SELECT outbox_id, payload FROM outbox
  WHERE type = 'preprocess-request' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.training_job_id') = 'VARCHAR'
)
SELECT r.outbox_id, json_extract_string(payload, '$.training_job_id') AS training_job_id,
       j.training_job_id IS NOT NULL AS known, j.tenant_id,
       json_extract_string(payload, '$.zip_path') AS zip_path,
       coalesce(TRY_CAST(json_extract(payload, '$.face_based') AS BOOLEAN), false) AS face_based,
       json_extract_string(payload, '$.architecture') AS architecture,
       TRY_CAST(json_extract(payload, '$.epochs') AS INTEGER) AS epochs,
       TRY_CAST(json_extract(payload, '$.batch_size') AS INTEGER) AS batch_size,
       TRY_CAST(json_extract(payload, '$.lr') AS DOUBLE) AS lr
FROM r LEFT JOIN training_jobs j ON j.training_job_id = json_extract_string(payload, '$.training_job_id')
"""


def attach_archive_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each job's uploaded archive location, flagging uploads under another tenant."""
    return J.attach_archive_paths(read_table(spark, root, "training_jobs"), read_table(spark, root, "archives"))


ATTACH_ARCHIVE_PATHS_SQL = """
WITH k AS (SELECT object_key FROM archives),
own AS (
  SELECT j.training_job_id, k.object_key AS own_key FROM training_jobs j
  JOIN k ON k.object_key = 'tenants/' || j.tenant_id || '/training-jobs/' || j.training_job_id || '/input/upload.zip'
),
oth AS (
  SELECT j.training_job_id, min(k.object_key) AS other_key
  FROM training_jobs j JOIN k
    ON regexp_matches(k.object_key, '^tenants/(.*)/training-jobs/([^/]*)/input/upload\\.zip$')
   AND regexp_extract(k.object_key, '^tenants/(.*)/training-jobs/([^/]*)/input/upload\\.zip$', 2) = j.training_job_id
   AND regexp_extract(k.object_key, '^tenants/(.*)/training-jobs/([^/]*)/input/upload\\.zip$', 1) <> j.tenant_id
  GROUP BY j.training_job_id
)
SELECT j.training_job_id, own_key, other_key, coalesce(own_key, other_key, '') AS zip_path,
       own_key IS NULL AND other_key IS NOT NULL AS tenant_mismatch
FROM training_jobs j LEFT JOIN own USING (training_job_id) LEFT JOIN oth USING (training_job_id)
"""

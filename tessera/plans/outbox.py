"""Jobs over the outbox, uploads and the object listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import outbox as O
from tessera.operators import requests as Q
from tessera.sources.messages import valid_results
from tessera.sources.tables import read_table
from tessera.plans.sql_common import VALID_RESULTS_CTE

# Inference requests in DuckDB: input_key is null unless the payload is an
# object with a string input_key.
_REQUESTS_CTE = """
req AS (
  SELECT outbox_id, task_id, model_id, created_at, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.input_key') = 'VARCHAR'
              THEN json_extract_string(payload, '$.input_key') END AS input_key,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.task_id') = 'VARCHAR'
              THEN json_extract_string(payload, '$.task_id') END AS payload_task_id
  FROM outbox WHERE type = 'inference-request'
)
"""


def ingest_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Outbox events with their payload decoded by type and flagged when unusable."""
    return O.ingest_outbox(read_table(spark, root, "outbox"))


INGEST_OUTBOX_SQL = """
WITH o AS (
  SELECT *, CASE WHEN type = 'inference-request' THEN 'inference'
                 WHEN type = 'preprocess-request' THEN 'preprocess' ELSE 'unknown' END AS kind,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS obj
  FROM outbox
)
SELECT outbox_id, type, task_id, model_id, created_at, kind,
       CASE WHEN NOT obj THEN false
            WHEN kind = 'inference' THEN coalesce(json_type(payload, '$.task_id') = 'VARCHAR'
                                                  AND json_type(payload, '$.input_key') = 'VARCHAR', false)
            WHEN kind = 'preprocess' THEN coalesce(json_type(payload, '$.training_job_id') = 'VARCHAR'
                                                   AND json_type(payload, '$.zip_path') = 'VARCHAR', false)
            ELSE true END AS payload_ok,
       CASE WHEN obj AND kind = 'inference' AND json_type(payload, '$.input_key') = 'VARCHAR'
            THEN json_extract_string(payload, '$.input_key') END AS input_key,
       CASE WHEN obj AND kind = 'inference' AND json_type(payload, '$.num_image') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(payload, '$.num_image') AS INTEGER) END AS num_image,
       CASE WHEN obj AND kind = 'preprocess' AND json_type(payload, '$.training_job_id') = 'VARCHAR'
            THEN json_extract_string(payload, '$.training_job_id') END AS training_job_id,
       CASE WHEN obj AND kind = 'preprocess' AND json_type(payload, '$.zip_path') = 'VARCHAR'
            THEN json_extract_string(payload, '$.zip_path') END AS zip_path,
       CASE WHEN obj AND kind = 'preprocess' THEN json_extract_string(payload, '$.architecture') END AS architecture,
       CASE WHEN obj AND kind = 'preprocess' AND json_type(payload, '$.epochs') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(payload, '$.epochs') AS INTEGER) END AS epochs,
       CASE WHEN obj AND kind = 'preprocess' AND json_type(payload, '$.batch_size') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(payload, '$.batch_size') AS INTEGER) END AS batch_size,
       CASE WHEN obj AND kind = 'preprocess' THEN TRY_CAST(json_extract(payload, '$.lr') AS DOUBLE) END AS lr,
       CASE WHEN obj AND kind = 'preprocess' AND json_type(payload, '$.face_based') = 'BOOLEAN'
            THEN CAST(json_extract(payload, '$.face_based') AS BOOLEAN) END AS face_based
FROM o
"""


def route_outbox_events(spark: SparkSession, root: str) -> DataFrame:
    """Each event's destination topic, or dropped for an unknown type."""
    return O.route_outbox_events(read_table(spark, root, "outbox"))


ROUTE_OUTBOX_EVENTS_SQL = """
SELECT outbox_id, type,
       CASE WHEN type = 'inference-request' THEN 'input-topic-' || model_id
            WHEN type = 'preprocess-request' THEN 'preprocess-topic' END AS topic,
       type IN ('inference-request', 'preprocess-request') AND (type <> 'inference-request' OR model_id IS NOT NULL)
         AS publish
FROM outbox
"""


def oldest_outbox_events(spark: SparkSession, root: str) -> DataFrame:
    """The relay's next batch: the 100 oldest events."""
    return O.oldest_events(read_table(spark, root, "outbox"))


OLDEST_OUTBOX_EVENTS_SQL = """
SELECT outbox_id, CAST(row_number() OVER (ORDER BY created_at ASC NULLS LAST, outbox_id) AS INTEGER) AS rank,
       type, created_at
FROM outbox ORDER BY created_at ASC NULLS LAST, outbox_id LIMIT 100
"""


def relay_passes(spark: SparkSession, root: str) -> DataFrame:
    """The polling relay replayed over the whole outbox: pass and position of each event."""
    return O.relay_passes(read_table(spark, root, "outbox"))


RELAY_PASSES_SQL = """
WITH r AS (SELECT outbox_id, type, row_number() OVER (ORDER BY created_at ASC NULLS LAST, outbox_id) AS rk
           FROM outbox)
SELECT outbox_id, CAST((rk - 1) // 100 + 1 AS BIGINT) AS pass, CAST((rk - 1) % 100 + 1 AS INTEGER) AS position,
       CASE WHEN type IN ('inference-request', 'preprocess-request') THEN 'PUBLISH' ELSE 'DROP' END AS action
FROM r
"""


def duplicate_upload_calls(spark: SparkSession, root: str) -> DataFrame:
    """Images whose upload-complete call was made more than once."""
    return O.duplicate_upload_calls(read_table(spark, root, "outbox"))


DUPLICATE_UPLOAD_CALLS_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT task_id, input_key, count(*) AS n_calls, min(outbox_id) AS first_outbox_id,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 3600000000.0 AS span_hours
FROM req WHERE input_key IS NOT NULL
GROUP BY task_id, input_key HAVING count(*) >= 2
"""


def preprocess_requeues(spark: SparkSession, root: str) -> DataFrame:
    """Training jobs queued for preparation more than once."""
    return O.preprocess_requeues(read_table(spark, root, "outbox"), read_table(spark, root, "training_jobs"))


PREPROCESS_REQUEUES_SQL = """
SELECT o.task_id AS training_job_id, count(*) AS n_events, min(outbox_id) AS first_outbox_id,
       max(outbox_id) AS last_outbox_id, count(DISTINCT payload) = 1 AS same_payload,
       bool_or(j.training_job_id IS NOT NULL) AS known
FROM outbox o LEFT JOIN training_jobs j ON j.training_job_id = o.task_id
WHERE o.type = 'preprocess-request'
GROUP BY o.task_id HAVING count(*) >= 2
"""


def enqueue_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """Preprocess requests for jobs with an uploaded archive, or 'already queued'."""
    return Q.enqueue_preprocess(read_table(spark, root, "training_jobs"), read_table(spark, root, "archives"),
                                read_table(spark, root, "outbox"))


ENQUEUE_PREPROCESS_SQL = """
SELECT j.training_job_id,
       CASE WHEN EXISTS (SELECT 1 FROM outbox o WHERE o.type = 'preprocess-request'
                         AND o.task_id = j.training_job_id) THEN 'ALREADY_QUEUED' ELSE 'ENQUEUED' END AS action,
       j.zip_path, j.architecture, j.epochs, j.batch_size, j.lr, j.face_based
FROM training_jobs j
WHERE j.zip_path <> '' AND j.zip_path IN (SELECT object_key FROM archives)
"""


def enqueue_uploaded_images(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded task images that were never requested, as new requests."""
    return Q.enqueue_uploaded_images(read_table(spark, root, "input_objects"), read_table(spark, root, "tasks"),
                                     read_table(spark, root, "outbox"))


ENQUEUE_UPLOADED_IMAGES_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT i.object_key AS input_key, t.task_id, t.model_id, t.num_image
FROM input_objects i
JOIN tasks t ON t.task_id = regexp_extract(i.object_key, '^tenants/([^/]+)/tasks/([^/]+)/input/([^/]+)$', 2)
WHERE regexp_matches(i.object_key, '^tenants/([^/]+)/tasks/([^/]+)/input/([^/]+)$')
  AND i.object_key NOT IN (SELECT input_key FROM req WHERE input_key IS NOT NULL)
"""


def resolve_request_objects(spark: SparkSession, root: str) -> DataFrame:
    """Each inference request's input key resolved against stored objects."""
    return Q.resolve_request_objects(read_table(spark, root, "outbox"), read_table(spark, root, "input_objects"))


RESOLVE_REQUEST_OBJECTS_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT r.outbox_id, r.payload_task_id AS task_id, r.input_key, i.object_key IS NOT NULL AS found, i.size
FROM req r LEFT JOIN input_objects i ON i.object_key = r.input_key
WHERE r.input_key IS NOT NULL
"""


def task_request_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per task: what was requested, uploaded and returned."""
    return Q.task_request_reconciliation(
        read_table(spark, root, "tasks"), read_table(spark, root, "outbox"),
        read_table(spark, root, "input_objects"), valid_results(read_table(spark, root, "result_messages")))


TASK_REQUEST_RECONCILIATION_SQL = f"""
WITH {VALID_RESULTS_CTE}, {_REQUESTS_CTE},
ra AS (
  SELECT r.task_id, count(*) AS n_requests, count(DISTINCT r.input_key) AS n_inputs,
         count(DISTINCT CASE WHEN i.object_key IS NOT NULL THEN r.input_key END) AS n_found
  FROM req r LEFT JOIN (SELECT DISTINCT object_key FROM input_objects) i ON i.object_key = r.input_key
  GROUP BY r.task_id
),
sa AS (SELECT task_id, count(*) AS n_results, count(DISTINCT filename) AS n_result_files FROM valid GROUP BY task_id)
SELECT t.task_id, t.num_image, coalesce(n_requests, 0) AS n_requests, coalesce(n_inputs, 0) AS n_inputs,
       coalesce(n_found, 0) AS n_found, coalesce(n_results, 0) AS n_results,
       coalesce(n_result_files, 0) AS n_result_files
FROM tasks t LEFT JOIN ra USING (task_id) LEFT JOIN sa USING (task_id)
"""


def tenant_storage_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant folder: count and size of uploaded images and archives."""
    return Q.tenant_storage_usage(read_table(spark, root, "input_objects"), read_table(spark, root, "archives"))


TENANT_STORAGE_USAGE_SQL = """
WITH i AS (SELECT CASE WHEN regexp_matches(object_key, '^tenants/[^/]*/')
                       THEN regexp_extract(object_key, '^tenants/([^/]*)/', 1) END AS tenant, size FROM input_objects),
a AS (SELECT CASE WHEN regexp_matches(object_key, '^tenants/[^/]*/')
                  THEN regexp_extract(object_key, '^tenants/([^/]*)/', 1) END AS tenant, size FROM archives),
ia AS (SELECT tenant, count(*) AS n_inputs, sum(size) AS input_bytes FROM i GROUP BY tenant),
aa AS (SELECT tenant, count(*) AS n_archives, sum(size) AS archive_bytes FROM a GROUP BY tenant)
SELECT coalesce(ia.tenant, aa.tenant) AS tenant, coalesce(n_inputs, 0) AS n_inputs,
       coalesce(input_bytes, 0) AS input_bytes, coalesce(n_archives, 0) AS n_archives,
       coalesce(archive_bytes, 0) AS archive_bytes
FROM ia FULL OUTER JOIN aa ON ia.tenant IS NOT DISTINCT FROM aa.tenant
"""


def resubmit_failed_images(spark: SparkSession, root: str) -> DataFrame:
    """After an outage: every stored image to queue again, and why."""
    return Q.resubmit_failed_images(
        read_table(spark, root, "outbox"), read_table(spark, root, "tasks"), read_table(spark, root, "input_objects"),
        valid_results(read_table(spark, root, "result_messages")))


RESUBMIT_FAILED_IMAGES_SQL = f"""
WITH {VALID_RESULTS_CTE}, {_REQUESTS_CTE},
images AS (
  SELECT task_id, input_key, count(*) AS n_requests FROM req
  WHERE input_key IN (SELECT object_key FROM input_objects) GROUP BY ALL
),
judged AS (
  SELECT i.task_id, i.input_key, any_value(i.n_requests) AS n_requests, count(v.task_id) AS n,
         count(*) FILTER (v.status = 'SUCCESS') AS scored,
         count(*) FILTER (v.status = 'FAILED' AND regexp_matches(lower(v.error_msg), 'memory|oom|allocate')) AS memory
  FROM images i LEFT JOIN valid v ON v.task_id = i.task_id AND v.filename = regexp_extract(i.input_key, '[^/]*$')
  GROUP BY i.task_id, i.input_key
)
SELECT j.task_id, j.input_key, CASE WHEN n = 0 THEN 'LOST' ELSE 'MEMORY' END AS reason, n_requests, t.model_id, t.num_image
FROM judged j JOIN tasks t USING (task_id)
WHERE n = 0 OR (scored = 0 AND memory > 0)
"""

"""Jobs over the inference-result topic and the task table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.operators import results as R
from tessera.operators.outbox import decode_inference_requests
from tessera.plans.sql_common import SESSIONED_CTE, VALID_RESULTS_CTE
from tessera.sources.messages import valid_results
from tessera.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "tasks"), valid_results(read_table(spark, root, "result_messages"))


def ingest_result_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded result topic, each landed record once; unusable records are left out."""
    v = valid_results(read_table(spark, root, "result_messages"))
    return v.select("topic", "partition", "offset", "arrived_at", "task_id", "model_name", "filename", "status",
                    "label", "logits", "probabilities", "num_image", "error_msg", "produced_epoch")


INGEST_RESULT_MESSAGES_SQL = f"""
WITH {VALID_RESULTS_CTE}
SELECT topic, "partition", "offset", arrived_at, task_id, model_name, filename, status, label, logits,
       probabilities, num_image, error_msg, produced_epoch
FROM valid
"""


def task_fake_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per task: finished or not, and the share of scored images judged fake."""
    tasks, res = _inputs(spark, root)
    return R.task_fake_summary(tasks, res)


TASK_FAKE_SUMMARY_SQL = f"""
WITH {VALID_RESULTS_CTE},
agg AS (
  SELECT task_id, count(*) AS n_results,
         count(*) FILTER (WHERE status = 'SUCCESS') AS n_scored,
         count(*) FILTER (WHERE label = 'FAKE') AS n_fake
  FROM valid GROUP BY task_id
)
SELECT t.task_id, t.tenant_id,
       coalesce(a.n_results, 0) >= 1 AND coalesce(a.n_results, 0) >= t.num_image AS finished,
       coalesce(a.n_results, 0) AS n_results, coalesce(a.n_scored, 0) AS n_scored,
       coalesce(a.n_fake, 0) AS n_fake,
       CASE WHEN coalesce(a.n_scored, 0) > 0 THEN a.n_fake / a.n_scored END AS fake_share
FROM tasks t LEFT JOIN agg a USING (task_id)
"""


def task_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per task: result counts without expiry and the status they imply."""
    tasks, res = _inputs(spark, root)
    return R.task_progress(tasks, res)


TASK_PROGRESS_SQL = f"""
WITH {VALID_RESULTS_CTE},
agg AS (
  SELECT task_id, count(*) AS n_results,
         count(*) FILTER (WHERE status = 'SUCCESS') AS n_success,
         count(*) FILTER (WHERE status = 'FAILED') AS n_failed
  FROM valid GROUP BY task_id
)
SELECT t.task_id, t.num_image, coalesce(n_results, 0) AS n_results, coalesce(n_success, 0) AS n_success,
       coalesce(n_failed, 0) AS n_failed,
       CASE WHEN coalesce(n_results, 0) >= 1 AND n_results >= t.num_image THEN 'COMPLETED'
            WHEN coalesce(n_results, 0) >= 1 THEN 'RUNNING' ELSE t.status END AS status
FROM tasks t LEFT JOIN agg USING (task_id)
"""


def deduplicated_task_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per task: progress counting each image once, by its latest result."""
    tasks, res = _inputs(spark, root)
    return R.deduplicated_task_progress(tasks, res)


DEDUPLICATED_TASK_PROGRESS_SQL = f"""
WITH {VALID_RESULTS_CTE},
latest AS (
  SELECT task_id, filename,
         arg_max(struct_pack(s := status), (epoch_us(arrived_at), "partition", "offset")).s AS status
  FROM valid GROUP BY task_id, filename
),
agg AS (
  SELECT task_id, count(*) AS n_images, count(*) FILTER (WHERE status = 'FAILED') AS n_failed_images
  FROM latest GROUP BY task_id
)
SELECT t.task_id, t.num_image, coalesce(n_images, 0) AS n_images, coalesce(n_failed_images, 0) AS n_failed_images,
       CASE WHEN coalesce(n_images, 0) >= 1 AND n_images >= t.num_image THEN 'COMPLETED'
            WHEN coalesce(n_images, 0) >= 1 THEN 'RUNNING' ELSE t.status END AS status
FROM tasks t LEFT JOIN agg USING (task_id)
"""


def task_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Each result of a known task numbered in arrival order, with the
    transitions (start, complete, re-complete) it causes."""
    tasks, res = _inputs(spark, root)
    return R.task_transitions(tasks, res)


TASK_TRANSITIONS_SQL = f"""
WITH {VALID_RESULTS_CTE}, {SESSIONED_CTE}
SELECT s.task_id, s."partition", s."offset", s.seq, s.session, s."count",
       s."count" = 1 AS starts, s."count" >= t.num_image AS completes,
       s."count" >= t.num_image AND s."count" > greatest(t.num_image, 1) AS recompletes
FROM sessioned s JOIN tasks t USING (task_id)
"""


def result_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per task id, known or not: its sessions of results split at idle gaps
    longer than the worker's state lifetime."""
    tasks, res = _inputs(spark, root)
    return R.result_sessions(tasks, res)


RESULT_SESSIONS_SQL = f"""
WITH {VALID_RESULTS_CTE}, {SESSIONED_CTE},
agg AS (
  SELECT task_id, session, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
         count(*) AS n_results
  FROM sessioned GROUP BY task_id, session
)
SELECT a.task_id, a.session, a.first_arrived_at, a.last_arrived_at, a.n_results,
       CASE WHEN t.task_id IS NOT NULL THEN a.n_results >= t.num_image END AS reached
FROM agg a LEFT JOIN tasks t USING (task_id)
"""

_TASK_STATE_SQL = f"""
WITH {VALID_RESULTS_CTE}, {SESSIONED_CTE},
sess AS (
  SELECT task_id, session, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS n,
         count(*) FILTER (WHERE status = 'FAILED') AS n_failed
  FROM sessioned GROUP BY task_id, session
),
state AS (
  SELECT s.task_id, t.num_image,
         arg_max(s.n, s.session) AS n_last, arg_max(s.n_failed, s.session) AS failed_last,
         arg_max(s.first_at, s.session) AS last_started,
         count(*) FILTER (WHERE s.n >= t.num_image) AS completed_sessions,
         max(s.last_at) AS last_arrived_at, sum(s.n) - arg_max(s.n, s.session) AS lost_results
  FROM sess s JOIN tasks t USING (task_id)
  GROUP BY s.task_id, t.num_image
)
"""


def collect_results(spark: SparkSession, root: str) -> DataFrame:
    """Per known task with results: the result worker's final status, last
    session counts and result document location."""
    tasks, res = _inputs(spark, root)
    return R.collect_results(tasks, res)


COLLECT_RESULTS_SQL = _TASK_STATE_SQL + """
SELECT task_id, CASE WHEN n_last >= num_image THEN 'COMPLETED' ELSE 'RUNNING' END AS status,
       n_last AS n_results, failed_last AS n_failed, completed_sessions, last_arrived_at,
       CASE WHEN completed_sessions > 0 THEN 'inference-results-demo/results/' || task_id || '/result.json' END
         AS result_url
FROM state
"""


def current_tasks(spark: SparkSession, root: str) -> DataFrame:
    """The task table with the result worker's status, URL and time writes applied."""
    tasks, res = _inputs(spark, root)
    return R.current_tasks(tasks, res)


CURRENT_TASKS_SQL = _TASK_STATE_SQL + """
SELECT t.task_id, t.tenant_id, t.model_id, t.num_image,
       CASE WHEN s.task_id IS NULL THEN t.status WHEN s.n_last >= s.num_image THEN 'COMPLETED' ELSE 'RUNNING' END
         AS status,
       CASE WHEN s.completed_sessions > 0 THEN 'inference-results-demo/results/' || t.task_id || '/result.json'
            ELSE t.result_url END AS result_url,
       t.meta, t.created_at,
       CASE WHEN s.task_id IS NULL THEN t.updated_at WHEN s.n_last >= s.num_image THEN s.last_arrived_at
            ELSE s.last_started END AS updated_at
FROM tasks t LEFT JOIN state s USING (task_id)
"""


def expired_incomplete_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Known tasks whose result state expired before their last session completed."""
    tasks, res = _inputs(spark, root)
    arrivals = valid_results(read_table(spark, root, "result_messages"), dedupe=False)
    return R.expired_incomplete_tasks(tasks, res, arrivals)


EXPIRED_INCOMPLETE_TASKS_SQL = _TASK_STATE_SQL + """
SELECT s.task_id, t.tenant_id, s.num_image, s.n_last AS n_last_session, s.lost_results, s.last_arrived_at
FROM state s JOIN tasks t USING (task_id)
WHERE s.n_last < s.num_image
  AND (SELECT epoch_us(max(arrived_at)) FROM valid) - epoch_us(s.last_arrived_at) > 259200000000
"""


def orphan_results(spark: SparkSession, root: str) -> DataFrame:
    """Usable results whose task id matches no task."""
    tasks, res = _inputs(spark, root)
    return R.orphan_results(tasks, res)


ORPHAN_RESULTS_SQL = f"""
WITH {VALID_RESULTS_CTE}
SELECT "partition", "offset", arrived_at, task_id, model_name, filename, status
FROM valid WHERE task_id NOT IN (SELECT task_id FROM tasks)
"""


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per task id: landed repeats, identical re-deliveries and re-scoring."""
    raw = read_table(spark, root, "result_messages")
    records = valid_results(raw, dedupe=False)
    return R.duplicate_deliveries(records)


DUPLICATE_DELIVERIES_SQL = f"""
WITH {VALID_RESULTS_CTE},
per_task AS (
  SELECT task_id, count(*) AS n_records FROM valid_records GROUP BY task_id
),
d AS (
  SELECT task_id, count(*) AS n_results, count(DISTINCT coalesce(filename, chr(1) || 'null')) AS n_images,
         count(*) - count(DISTINCT value) AS n_identical
  FROM valid GROUP BY task_id
)
SELECT p.task_id, p.n_records, p.n_records - d.n_results AS n_landed_repeats, d.n_results, d.n_images,
       d.n_identical, d.n_results - d.n_images - d.n_identical AS n_rescored
FROM per_task p JOIN d USING (task_id)
"""


def verdict_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Each successful result's verdict recomputed from its logits."""
    _, res = _inputs(spark, root)
    return R.verdict_consistency(res)


VERDICT_CONSISTENCY_SQL = f"""
WITH {VALID_RESULTS_CTE},
s AS (
  SELECT *, len(logits) = 2 AND logits[1] IS NOT NULL AND logits[2] IS NOT NULL
            AND isfinite(logits[1]) AND isfinite(logits[2]) AS fin
  FROM valid WHERE status = 'SUCCESS'
),
p AS (
  SELECT *, CASE WHEN coalesce(fin, false) THEN
      exp(logits[2] - greatest(logits[1], logits[2]))
      / (exp(logits[1] - greatest(logits[1], logits[2])) + exp(logits[2] - greatest(logits[1], logits[2]))) END AS pf
  FROM s
)
SELECT "partition", "offset", task_id, coalesce(fin, false) AS finite, pf AS p_fake,
       CASE WHEN pf IS NULL THEN NULL WHEN pf > 1 - pf THEN 'FAKE' ELSE 'REAL' END AS expected_label,
       CASE WHEN pf IS NULL THEN NULL
            ELSE coalesce(label = CASE WHEN pf > 1 - pf THEN 'FAKE' ELSE 'REAL' END, false) END AS label_ok,
       CASE WHEN pf IS NULL THEN NULL
            ELSE greatest(abs(probabilities[1] - (1 - pf)), abs(probabilities[2] - pf)) END AS prob_error
FROM p
"""


def model_daily_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per served model and UTC arrival day: outcomes and verdicts."""
    _, res = _inputs(spark, root)
    return R.model_daily_outcomes(res)


MODEL_DAILY_OUTCOMES_SQL = f"""
WITH {VALID_RESULTS_CTE}
SELECT model_name, CAST(timezone('UTC', arrived_at) AS DATE) AS day,
       count(*) FILTER (WHERE status = 'SUCCESS') AS n_success,
       count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE label = 'REAL') AS n_real,
       count(*) FILTER (WHERE label = 'FAKE') AS n_fake,
       count(DISTINCT task_id) AS n_tasks
FROM valid GROUP BY 1, 2
"""


def tenant_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and UTC day: tasks created, requests queued, results received."""
    tasks, res = _inputs(spark, root)
    return R.tenant_daily_usage(tasks, read_table(spark, root, "outbox"), res)


TENANT_DAILY_USAGE_SQL = f"""
WITH {VALID_RESULTS_CTE},
c AS (SELECT tenant_id, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS n_tasks
      FROM tasks WHERE created_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT t.tenant_id, CAST(timezone('UTC', o.created_at) AS DATE) AS day, count(*) AS n_requests
      FROM outbox o JOIN tasks t ON o.task_id = t.task_id
      WHERE o.type = 'inference-request' AND o.created_at IS NOT NULL GROUP BY 1, 2),
s AS (SELECT t.tenant_id, CAST(timezone('UTC', v.arrived_at) AS DATE) AS day, count(*) AS n_results,
             count(*) FILTER (WHERE v.status = 'FAILED') AS n_failed
      FROM valid v JOIN tasks t ON v.task_id = t.task_id GROUP BY 1, 2),
k AS (SELECT tenant_id, day FROM c UNION SELECT tenant_id, day FROM r UNION SELECT tenant_id, day FROM s)
SELECT k.tenant_id, k.day, coalesce(n_tasks, 0) AS n_tasks, coalesce(n_requests, 0) AS n_requests,
       coalesce(n_results, 0) AS n_results, coalesce(n_failed, 0) AS n_failed
FROM k LEFT JOIN c USING (tenant_id, day) LEFT JOIN r USING (tenant_id, day) LEFT JOIN s USING (tenant_id, day)
"""


def result_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per model: approximate median, p90 and p99 of landing delay."""
    _, res = _inputs(spark, root)
    return R.result_latency_quantiles(res)


def approx_distinct_images_per_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: approximate distinct images with any usable result."""
    tasks = read_table(spark, root, "tasks")
    res = valid_results(read_table(spark, root, "result_messages"), dedupe=False)
    return R.approx_distinct_images_per_tenant(tasks, res)


def latest_result_per_image(spark: SparkSession, root: str) -> DataFrame:
    """Per image: the most recent result and the number of deliveries."""
    _, res = _inputs(spark, root)
    return R.latest_result_per_image(res)


LATEST_RESULT_PER_IMAGE_SQL = f"""
WITH {VALID_RESULTS_CTE}
SELECT task_id, filename, l.model_name, l.status, l.label, l.p_fake, max_at AS arrived_at, n_deliveries
FROM (
  SELECT task_id, filename,
         arg_max(struct_pack(model_name := model_name, status := status, label := label, p_fake := probabilities[2]),
                 (epoch_us(arrived_at), "partition", "offset")) AS l,
         max(arrived_at) AS max_at, count(*) AS n_deliveries
  FROM valid GROUP BY task_id, filename
)
"""


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per model: requests sent through the outbox and those still unanswered."""
    res = valid_results(read_table(spark, root, "result_messages"), dedupe=False)
    req = decode_inference_requests(read_table(spark, root, "outbox")).select(
        "outbox_id", "task_id", "model_id", X.basename("input_key").alias("file"))
    return R.pending_requests(req, res)


PENDING_REQUESTS_SQL = f"""
WITH {VALID_RESULTS_CTE},
req AS (
  SELECT outbox_id, task_id, model_id,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.input_key') = 'VARCHAR'
              THEN regexp_extract(json_extract_string(payload, '$.input_key'), '[^/]*$') END AS file
  FROM outbox WHERE type = 'inference-request'
),
answered AS (SELECT DISTINCT task_id, filename, model_name FROM valid)
SELECT model_id, count(*) AS n_requests,
       count(*) FILTER (WHERE NOT EXISTS (
          SELECT 1 FROM answered a WHERE a.task_id = req.task_id AND a.filename = req.file
                                     AND a.model_name = req.model_id)) AS n_pending
FROM req GROUP BY model_id
"""


def memory_error_triage(spark: SparkSession, root: str) -> DataFrame:
    """Failed results flagged when the error signals memory exhaustion."""
    _, res = _inputs(spark, root)
    return R.memory_error_triage(res)


MEMORY_ERROR_TRIAGE_SQL = f"""
WITH {VALID_RESULTS_CTE}
SELECT "partition", "offset", task_id, model_name,
       coalesce(contains(lower(error_msg), 'memory') OR contains(lower(error_msg), 'oom')
                OR contains(lower(error_msg), 'allocate'), false) AS memory_error
FROM valid WHERE status = 'FAILED'
"""


def top_tenants_by_results(spark: SparkSession, root: str) -> DataFrame:
    """The ten tenants receiving the most results."""
    tasks, res = _inputs(spark, root)
    return R.top_tenants_by_results(tasks, res)


TOP_TENANTS_BY_RESULTS_SQL = f"""
WITH {VALID_RESULTS_CTE},
c AS (SELECT t.tenant_id, count(*) AS n_results FROM valid v JOIN tasks t USING (task_id) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_results DESC, tenant_id COLLATE "binary" ASC) AS INTEGER) AS rank,
       tenant_id, n_results
FROM c ORDER BY n_results DESC, tenant_id COLLATE "binary" ASC LIMIT 10
"""


def lookup_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Every task id seen in the result topic, resolved against the task table."""
    tasks = read_table(spark, root, "tasks")
    res = valid_results(read_table(spark, root, "result_messages"), dedupe=False)
    return R.lookup_tasks(tasks, res)


LOOKUP_TASKS_SQL = f"""
WITH {VALID_RESULTS_CTE},
ids AS (SELECT DISTINCT task_id FROM valid_records)
SELECT i.task_id, t.task_id IS NOT NULL AS found, t.tenant_id, t.model_id, t.status, t.result_url,
       CASE WHEN t.task_id IS NULL THEN 'task not found' END AS error
FROM ids i LEFT JOIN tasks t USING (task_id)
"""


def result_documents(spark: SparkSession, root: str) -> DataFrame:
    """The rows of each known task's result document: its last completed
    session's results in arrival order."""
    tasks, res = _inputs(spark, root)
    d = R.assemble_results(tasks, res)
    return d.select("task_id", "num_image", "seq", "model_name", "filename", "status",
                    F.col("result.label").alias("label"), "error_msg", "timestamp")


RESULT_DOCUMENTS_SQL = f"""
WITH {VALID_RESULTS_CTE}, {SESSIONED_CTE},
sizes AS (SELECT task_id, session, count(*) AS n FROM sessioned GROUP BY task_id, session),
done AS (
  SELECT s.task_id, max(s.session) AS session FROM sizes s JOIN tasks t USING (task_id)
  WHERE s.n >= t.num_image GROUP BY s.task_id
)
SELECT x.task_id, t.num_image, x."count" AS seq, x.model_name, x.filename, x.status,
       CASE WHEN x.status = 'SUCCESS' THEN x.label END AS label, x.error_msg, x.produced_epoch AS timestamp
FROM sessioned x JOIN done d ON d.task_id = x.task_id AND d.session = x.session
JOIN tasks t ON t.task_id = x.task_id
"""


def serving_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per model named by tasks: demand, results received and registry coverage."""
    tasks, res = _inputs(spark, root)
    return R.serving_coverage(tasks, read_table(spark, root, "outbox"), res,
                              read_table(spark, root, "architectures"))


SERVING_COVERAGE_SQL = f"""
WITH {VALID_RESULTS_CTE},
t AS (SELECT model_id, count(*) AS n_tasks FROM tasks GROUP BY model_id),
r AS (SELECT model_id, count(*) AS n_requests FROM outbox WHERE type = 'inference-request' GROUP BY model_id),
s AS (SELECT model_name AS model_id, count(*) AS n_results, count(*) FILTER (WHERE status = 'FAILED') AS n_failed
      FROM valid GROUP BY model_name)
SELECT t.model_id, t.n_tasks, coalesce(r.n_requests, 0) AS n_requests, coalesce(s.n_results, 0) AS n_results,
       coalesce(s.n_failed, 0) AS n_failed, a.architecture IS NOT NULL AS in_registry,
       coalesce(a.has_model_file, false) AS has_model_file
FROM t LEFT JOIN r USING (model_id) LEFT JOIN s USING (model_id)
LEFT JOIN architectures a ON a.architecture = t.model_id
"""


def _requests_and_results(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    req = decode_inference_requests(read_table(spark, root, "outbox")).filter(F.col("input_key").isNotNull()).select(
        "model_id", "task_id", X.basename("input_key").alias("file"), "created_at")
    return req, valid_results(read_table(spark, root, "result_messages"), dedupe=False)


def request_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Per model: how long inference requests waited for their first result."""
    return R.request_turnaround(*_requests_and_results(spark, root))


def peak_requests_in_flight(spark: SparkSession, root: str) -> DataFrame:
    """Per model and day: the most requests in flight at one moment, to size the serving fleet."""
    return R.peak_in_flight(R.first_answers(*_requests_and_results(spark, root)))


ANSWERS_CTE = f"""{VALID_RESULTS_CTE},
req AS (
  SELECT outbox_id, model_id, task_id, created_at,
         regexp_extract(json_extract_string(payload, '$.input_key'), '[^/]*$') AS file
  FROM outbox
  WHERE type = 'inference-request' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.input_key') = 'VARCHAR'
),
ans AS (
  SELECT r.model_id, r.created_at,
         (SELECT min(v.arrived_at) FROM valid_records v
          WHERE v.task_id = r.task_id AND v.filename = r.file AND v.model_name = r.model_id
            AND v.arrived_at >= r.created_at) AS answered_at
  FROM req r
)"""

REQUEST_TURNAROUND_SQL = f"""
WITH {ANSWERS_CTE}
SELECT model_id, count(*) AS n_requests, count(answered_at) AS n_answered,
       avg((epoch_us(answered_at) - epoch_us(created_at)) / 1000000.0) AS avg_seconds,
       max((epoch_us(answered_at) - epoch_us(created_at)) / 1000000.0) AS max_seconds
FROM ans GROUP BY model_id
"""


# Counts the requests in flight at every moment one begins, and at every midnight.
PEAK_REQUESTS_IN_FLIGHT_SQL = f"""
WITH {ANSWERS_CTE},
live AS (SELECT model_id, created_at AS s, answered_at AS e FROM ans WHERE answered_at > created_at),
moments AS (
  SELECT model_id, s AS t FROM live
  UNION
  SELECT model_id, unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) AS t FROM live
),
counted AS (
  SELECT m.model_id, CAST(m.t AS DATE) AS day, m.t, count(*) AS n
  FROM moments m JOIN live l ON l.model_id = m.model_id AND l.s <= m.t AND m.t < l.e
  GROUP BY ALL
)
SELECT model_id, day, n AS peak, t AS peak_at, CAST(ceil(n / 100.0) AS BIGINT) AS consumers
FROM counted QUALIFY row_number() OVER (PARTITION BY model_id, day ORDER BY n DESC, t) = 1
"""

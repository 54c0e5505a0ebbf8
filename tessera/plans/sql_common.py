"""SQL fragments shared by the reference SQL of several jobs (DuckDB dialect)."""

# Usable inference results, each landed record (topic, partition, offset) once.
VALID_RESULTS_CTE = """
parsed_results AS (
  SELECT topic, "partition", "offset", arrived_at, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) END AS _root_type,
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
              THEN json_type(value, '$.task_id') END AS _task_type
  FROM result_messages
),
valid_records AS (
  SELECT topic, "partition", "offset", arrived_at, value,
         json_extract_string(value, '$.task_id') AS task_id,
         json_extract_string(value, '$.model_name') AS model_name,
         json_extract_string(value, '$.filename') AS filename,
         json_extract_string(value, '$.status') AS status,
         json_extract_string(value, '$.result.label') AS label,
         TRY_CAST(json_extract(value, '$.result.logits') AS DOUBLE[]) AS logits,
         TRY_CAST(json_extract(value, '$.result.probabilities') AS DOUBLE[]) AS probabilities,
         CASE WHEN json_type(value, '$.num_image') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(value, '$.num_image') AS INTEGER) END AS num_image,
         json_extract_string(value, '$.error_msg') AS error_msg,
         CASE WHEN json_type(value, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(value, '$.timestamp') AS DOUBLE) END AS produced_epoch
  FROM parsed_results
  WHERE _root_type = 'OBJECT' AND _task_type = 'VARCHAR'
),
valid AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM valid_records
)
"""

# Valid results with seq, session and count per task (gap above 259,200 s).
SESSIONED_CTE = """
ordered AS (
  SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER w AS _gap,
         row_number() OVER w AS seq
  FROM valid
  WINDOW w AS (PARTITION BY task_id ORDER BY arrived_at, "partition", "offset")
),
flagged AS (
  SELECT *, sum(CASE WHEN _gap IS NULL OR _gap > 259200000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY task_id ORDER BY arrived_at, "partition", "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ordered
),
sessioned AS (
  SELECT *, row_number() OVER (PARTITION BY task_id, session ORDER BY arrived_at, "partition", "offset") AS "count"
  FROM flagged
)
"""

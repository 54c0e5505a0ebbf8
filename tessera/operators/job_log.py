"""Changes of job rows that runs make, kept as a change log of their own.

Rows have the form of the service's change log, so replaying both gives every
job's current row. Each append is a folder of its own, and a small file counts
the complete ones: readers never see half an append, and the next append
replaces what a stopped one left.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.jobs import current_training_jobs
from tessera.operators.ordering import global_positions
from tessera.schemas import JOB_UPDATES
from tessera.sources import storage

RECORD = "_complete.json"
#: What is known of a job once it is finished; null in rows that only change its status.
OUTCOME = "struct<error_kind:string,n_real:bigint,n_fake:bigint,loss:double,accuracy:double>"
SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in JOB_UPDATES) + f", outcome {OUTCOME}"


def _complete(spark: SparkSession, folder: str) -> dict:
    return json.loads(storage.read_text(spark, f"{folder}/{RECORD}") or '{"appends": 0, "last_id": null}')


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every change appended so far."""
    paths = [f"{folder}/append={n}" for n in range(_complete(spark, folder)["appends"])]
    return spark.read.schema(SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SCHEMA)


def append_changes(changes: DataFrame, folder: str, service_log: DataFrame, changed_at) -> None:
    """Append ``changes``: a job at most once, with any of the log's columns.

    Ids continue those of ``service_log`` and of earlier appends, so a later
    append overrides an earlier one.
    """
    spark = changes.sparkSession
    record = _complete(spark, folder)
    last = record["last_id"]
    if last is None:
        last = service_log.agg(F.max("update_id")).first()[0] or 0
    numbered = global_positions(changes, [F.col("training_job_id")], "_position").withColumns(
        {"update_id": F.lit(last) + F.col("_position"), "changed_at": F.to_timestamp(F.lit(changed_at))})
    target = f"{folder}/append={record['appends']}"
    empty = spark.createDataFrame([], SCHEMA)
    (empty.unionByName(numbered.drop("_position"), allowMissingColumns=True).select(empty.columns)
     .write.mode("overwrite").parquet(target))
    last = spark.read.schema(SCHEMA).parquet(target).agg(F.max("update_id")).first()[0] or last
    storage.replace_text(spark, f"{folder}/{RECORD}", json.dumps({"appends": record["appends"] + 1, "last_id": last}))


def job_rows(jobs: DataFrame, service_log: DataFrame, folder: str) -> DataFrame:
    """The job table after the service's changes and then those in ``folder``."""
    ours = read_log(jobs.sparkSession, folder).select(service_log.columns)
    return current_training_jobs(jobs, service_log.unionByName(ours))

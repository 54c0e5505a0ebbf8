"""Result documents written as results arrive.

Each micro-batch lands its usable records (copies of records landed earlier are
dropped), adds them to the sessions in ``session_state``, and writes the
document of every task of the batch that has a completed session: the results
of the last such session. These are read from the arrival days the session
covers, so the cost of a batch follows from its own tasks and not from all that
has landed before. The answer is the batch answer over what has landed, whatever
the order of arrival, and a replayed batch writes the same documents.

A document is a JSON object at ``results/{task_id}/result.json``; its rows are
also kept as a table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.operators import results as R
from tessera.sources.messages import decode_results
from tessera.sources.objects import write_texts
from tessera.streaming.fan_in import task_states
from tessera.streaming.landing import landed_on, take_over
from tessera.streaming.session_state import add_results


def completed_sessions(sessions: DataFrame, tasks: DataFrame) -> DataFrame:
    """When the last session of each task that reached the task's number of images began and ended."""
    done = sessions.join(tasks.select("task_id", "num_image"), "task_id").where("n_results >= num_image")
    last = done.groupBy("task_id").agg(F.max_by(F.struct("first_t", "last_t"), F.col("first_t")).alias("s"))
    return last.select("task_id", "s.*")


def _days(first: int, last: int) -> list[dt.date]:
    start, end = (dt.datetime.fromtimestamp(t // 1_000_000, dt.timezone.utc).date() for t in (first, last))
    return [start + dt.timedelta(n) for n in range((end - start).days + 1)]


def json_parts(documents: DataFrame) -> DataFrame:
    """The rows of documents as parts of JSON objects {task_id, num_image, results}."""
    as_json = lambda *names: F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    head = F.regexp_replace(as_json("task_id", "num_image"), "}$", ',"results":[')
    return documents.select(X.result_key("task_id").alias("object_key"), F.col("seq").alias("position"), head.alias("head"),
                            as_json("model_name", "filename", "status", "result", "error_msg", "timestamp").alias("item"),
                            F.lit("]}").alias("tail"))


def _process(spark: SparkSession, tasks: DataFrame, out: str):
    landing = os.path.join(out, "landed")

    def run(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        decoded = decode_results(batch)
        (decoded.where("NOT is_valid").select(*batch.columns).write.mode("overwrite")
         .parquet(os.path.join(out, "quarantine", part)))
        fresh = take_over(decoded.where("is_valid").drop("is_valid"), landing, batch_id)
        _, after = add_results(spark, fresh, os.path.join(out, "sessions"), batch_id)
        task_states(after, tasks).write.mode("overwrite").parquet(os.path.join(out, "status", part))

        done = completed_sessions(after, tasks)
        first, last = done.agg(F.min("first_t"), F.max("last_t")).first()
        landed = landed_on(spark, landing, [] if first is None else _days(first, last), fresh.schema)
        rows = (landed.join(done, "task_id").where(F.unix_micros("arrived_at").between(F.col("first_t"), F.col("last_t")))
                .select(*fresh.columns))
        docs = R.assemble_results(tasks, rows).withColumn("document", X.result_key("task_id"))
        table = os.path.join(out, "documents", part)
        docs.write.mode("overwrite").parquet(table)
        write_texts(json_parts(spark.read.schema(docs.schema).parquet(table)), os.path.join(out, "objects"))
    return run


def start_result_documents(spark: SparkSession, results_stream: DataFrame, tasks: DataFrame, out: str,
                           checkpoint: str, available_now: bool = False, processing_time: str = "10 seconds"):
    """Run the writer. Under ``out``, ``objects`` is the store of JSON documents, ``documents``
    and ``status`` are tables of what each batch wrote, and ``quarantine`` holds unusable records."""
    writer = (results_stream.writeStream.foreachBatch(_process(spark, tasks, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def documents(spark: SparkSession, out: str) -> DataFrame:
    """Rows of each task's document as the latest batch that touched it left it."""
    rows = spark.read.parquet(os.path.join(out, "documents"))
    latest = rows.groupBy("task_id").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["task_id", "batch"], "left_semi").drop("batch")

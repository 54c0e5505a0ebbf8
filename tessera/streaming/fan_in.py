"""The result fan-in as a stream.

Each micro-batch is counted by task and hour and then added to the sessions kept
in ``session_state``. They are the same whatever order results arrive in and
however they are cut into batches; a result may be any time late. A batch reads
the sessions of its tasks, not their earlier results, and no task's results meet
in one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.sources.messages import decode_results
from tessera.streaming.landing import take_over
from tessera.streaming.session_state import add_results


def task_states(sessions: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each known task's last session and number of completed ones."""
    sessions = sessions.join(tasks.select("task_id", "num_image"), "task_id").withColumns(
        {"first_arrived_at": F.timestamp_micros("first_t"), "last_arrived_at": F.timestamp_micros("last_t")})
    done = F.col("n_results") >= F.col("num_image")
    last = F.max_by(F.struct(F.when(done, "COMPLETED").otherwise("RUNNING").alias("status"), "n_results", "n_failed",
                             "first_arrived_at", "last_arrived_at"), F.col("first_t"))
    return (sessions.groupBy("task_id").agg(last.alias("s"), F.count_if(done).alias("completed_sessions"))
            .select("task_id", "s.*", "completed_sessions"))


def _changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Status changes since the previous batches. A session that starts and
    completes within one batch gives both."""
    before = before.select("task_id", F.col("status").alias("old_status"), F.col("first_arrived_at").alias("old_first"))
    fresh = F.col("old_status").isNull() | (F.col("first_arrived_at") > F.col("old_first"))
    step = lambda status, at: F.struct(F.lit(status).alias("status"), F.col(at).alias("at"))
    started = F.when(fresh | ((F.col("status") == "RUNNING") & (F.col("old_status") != "RUNNING")),
                     step("RUNNING", "first_arrived_at"))
    finished = F.when((F.col("status") == "COMPLETED") & (fresh | (F.col("old_status") != "COMPLETED")),
                      step("COMPLETED", "last_arrived_at"))
    return (now.join(before, "task_id", "left").select("task_id", F.explode(F.array_compact(F.array(started, finished))).alias("c"))
            .select("task_id", "c.*"))


def _apply(tasks: DataFrame, target: str):
    """Task rows of each batch under ``target``, status changes under
    ``target``_changes and unusable records under ``target``_quarantine, by
    batch id; a replayed batch replaces what it wrote."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch={batch_id}"
        decoded = decode_results(batch)
        (decoded.where("NOT is_valid").select(*batch.columns).write.mode("overwrite")
         .parquet(f"{target}_quarantine/{part}"))
        fresh = take_over(decoded.where("is_valid").select("topic", "partition", "offset", "arrived_at", "task_id", "status"),
                          f"{target}_state/landed", batch_id)
        before, after = add_results(spark, fresh, f"{target}_state/sessions", batch_id)
        now = task_states(after, tasks)
        now.write.mode("overwrite").parquet(f"{target}/{part}")
        now = spark.read.schema(now.schema).parquet(f"{target}/{part}")
        _changes(now, task_states(before, tasks)).write.mode("overwrite").parquet(f"{target}_changes/{part}")
    return run


def status_changes(spark: SparkSession, target: str) -> DataFrame:
    """Status changes the fan-in emitted: task_id, status, at, batch_id."""
    return spark.read.parquet(f"{target}_changes").withColumnRenamed("batch", "batch_id")


def start_fan_in(results_stream: DataFrame, tasks: DataFrame, target: str, checkpoint: str,
                 available_now: bool = False, processing_time: str = "10 seconds"):
    """Run the fan-in; each micro-batch's task rows land under ``target``."""
    writer = (results_stream.writeStream.foreachBatch(_apply(tasks, target))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def task_status(spark: SparkSession, target: str) -> DataFrame:
    """Each task's latest row from the fan-in output, in the batch form's columns."""
    fields = ["status", "n_results", "n_failed", "completed_sessions", "last_arrived_at"]
    latest = spark.read.parquet(target).groupBy("task_id").agg(F.max_by(F.struct(*fields), F.col("batch")).alias("r"))
    return latest.select("task_id", "r.*",
                         F.when(F.col("r.completed_sessions") > 0, X.result_url("task_id")).alias("result_url"))

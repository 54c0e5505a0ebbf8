"""Sessions of every task, kept between micro-batches.

The state has one row per session: its first and last arrival and its counts.
New results join a session, open one, or bridge two into one, whatever their
order, so nothing has to be read again once it is counted. The state is cut into
parts by task; a batch reads and replaces only the parts that hold its tasks.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.operators.sessions import bucket_totals
from tessera.sources import storage

SESSIONS = "task_id string, first_t long, last_t long, n_results long, n_failed long"
PARTS = 16


def merge_sessions(sessions: DataFrame, gap_seconds: int = X.RESULT_STATE_TTL_SECONDS) -> DataFrame:
    """Make one session of those of a task that overlap or are at most the gap apart."""
    by_first = Window.partitionBy("task_id").orderBy("first_t", "last_t")
    reached = F.max("last_t").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_t") - reached > gap_seconds * 1_000_000, F.lit(True))
    numbered = sessions.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(by_first))
    return numbered.groupBy("task_id", "_session").agg(
        F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"), F.sum("n_results").alias("n_results"),
        F.sum("n_failed").alias("n_failed")).drop("_session")


def add_results(spark: SparkSession, results: DataFrame, folder: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Add a batch's results (task_id, arrived_at, status) to the state under ``folder``.

    Returns the sessions of the batch's tasks before and after. A file names the
    batch that last wrote each part, before and after this batch, so a batch that
    is run again starts from the same state.
    """
    hours = bucket_totals(results, ["task_id"], "arrived_at", X.RESULT_STATE_TTL_SECONDS,
                          {"n_failed": F.col("status") == "FAILED"})
    fresh = hours.select("task_id", F.col("_first_t").alias("first_t"), F.col("_last_t").alias("last_t"),
                         F.col("_n").alias("n_results"), "n_failed")
    part = F.pmod(F.xxhash64("task_id"), F.lit(PARTS)).cast("int")
    touched = sorted(r[0] for r in fresh.select(part).distinct().collect())

    record = json.loads(storage.read_text(spark, f"{folder}/parts.json") or '{"batch": -1, "after": {}}')
    known = record["before"] if record["batch"] == batch_id else record["after"]
    paths = [f"{folder}/batch={known[str(p)]}/part={p}" for p in touched if str(p) in known]
    state = spark.read.schema(SESSIONS).parquet(*paths) if paths else spark.createDataFrame([], SESSIONS)
    tasks = fresh.select("task_id").distinct()
    before = state.join(tasks, "task_id", "left_semi")
    after = merge_sessions(before.unionByName(fresh)).unionByName(state.join(tasks, "task_id", "left_anti"))
    (after.withColumn("part", part).repartition("part").write.mode("overwrite").partitionBy("part")
     .parquet(f"{folder}/batch={batch_id}"))
    storage.replace_text(spark, f"{folder}/parts.json", json.dumps(
        {"batch": batch_id, "before": known, "after": known | {str(p): batch_id for p in touched}}))
    written = spark.read.schema(SESSIONS + ", part int").parquet(f"{folder}/batch={batch_id}").drop("part")
    return before, written.join(tasks, "task_id", "left_semi")

"""Keep the training-job table current from its change log read as a stream.

The merged state keeps, per job and field, the value and the update_id that
set it. Merging takes the highest update_id per field, so applying updates
in any order, or applying a batch twice, gives the same table: a late update
with a lower id never overwrites a newer one, and a replayed batch changes
nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.jobs import UPDATABLE, distinct_updates
from tessera.streaming import snapshots

STATE_FIELDS = UPDATABLE + ["updated_at"]


# Stamp of stored values: older than any update.
STORED = -(2 ** 63)


def initial_state(jobs: DataFrame) -> DataFrame:
    """The stored job rows as merge state, every field stamped as stored."""
    cols = [F.col("training_job_id")]
    for f in STATE_FIELDS:
        cols.append(F.struct(F.col(f).alias("value"), F.lit(STORED).cast("long").alias("update_id")).alias(f))
    return jobs.select(*cols)


def updates_as_state(updates: DataFrame) -> DataFrame:
    cols = [F.col("training_job_id")]
    for f in UPDATABLE:
        cols.append(F.struct(F.col(f).alias("value"),
                             F.when(F.col(f).isNotNull(), F.col("update_id")).alias("update_id")).alias(f))
    cols.append(F.struct(F.col("changed_at").alias("value"), F.col("update_id").alias("update_id")).alias("updated_at"))
    return updates.select(*cols)


def merge(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold updates of known jobs into the state; per field the highest update_id wins."""
    known = distinct_updates(updates).join(state.select("training_job_id"), "training_job_id", "left_semi")
    both = state.unionByName(updates_as_state(known))
    # An update that does not carry a field has a null stamp and is skipped.
    aggs = [F.max_by(F.col(f), F.col(f"{f}.update_id")).alias(f) for f in STATE_FIELDS]
    return both.groupBy("training_job_id").agg(*aggs)


def state_to_rows(state: DataFrame) -> DataFrame:
    return state.select("training_job_id", *[F.col(f"{f}.value").alias(f) for f in STATE_FIELDS])


def _merge_batch(spark: SparkSession, table: str, jobs: DataFrame, rejects: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        if snapshots.version_number(spark, table) >= batch_id:
            return  # applied before a restart
        current = snapshots.read_current(spark, table)
        state = current if current is not None else initial_state(jobs)
        batch = batch.persist()
        unknown = distinct_updates(batch).join(state.select("training_job_id"), "training_job_id", "left_anti")
        unknown.write.mode("overwrite").parquet(os.path.join(rejects, f"batch={batch_id}"))
        snapshots.write_version(merge(state, batch), table, batch_id)
        batch.unpersist()
    return run


def start_job_table_stream(spark: SparkSession, jobs: DataFrame, updates_stream: DataFrame, table: str,
                           rejects: str, checkpoint: str, available_now: bool = False,
                           processing_time: str = "10 seconds"):
    """Merge each micro-batch of job updates into the versioned job table."""
    writer = (updates_stream.writeStream.foreachBatch(_merge_batch(spark, table, jobs, rejects))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_jobs(spark: SparkSession, table: str, jobs: DataFrame) -> DataFrame:
    """The current job table (the stored rows when nothing was merged yet)."""
    state = snapshots.read_current(spark, table)
    if state is None:
        state = initial_state(jobs)
    return state_to_rows(state)

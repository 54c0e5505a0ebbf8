"""Keep each image's most recent result in a keyed table, from the result topic.

Every micro-batch is merged into a new snapshot version named by its batch
id. A batch whose version is already current was applied before (a replay
after a restart) and is skipped, so reruns change nothing. Within the merge
the later record by (arrived_at, partition, offset) wins, so an older record
never overwrites a newer one, whatever order batches carry them in.
Landed copies are dropped on (topic, partition, offset), however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.messages import ARRIVAL_ORDER, decode_results
from tessera.streaming import snapshots
from tessera.streaming.landing import take_over

IMAGE_KEY = ["task_id", "filename"]


def _as_latest(results: DataFrame) -> DataFrame:
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    latest = F.max_by(F.struct(*ARRIVAL_ORDER, "model_name", "status", "label", "probabilities"), order)
    return (results.groupBy(*IMAGE_KEY)
            .agg(latest.alias("last"), F.count(F.lit(1)).alias("n_deliveries")))


def merge_latest(current: DataFrame | None, batch_results: DataFrame) -> DataFrame:
    """Fold a batch of usable results into the keyed table."""
    new = _as_latest(batch_results)
    if current is None:
        return new
    both = current.unionByName(new)
    order = F.struct(*[F.col(f"last.{c}") for c in ARRIVAL_ORDER])
    return both.groupBy(*IMAGE_KEY).agg(F.max_by("last", order).alias("last"),
                                        F.sum("n_deliveries").alias("n_deliveries"))


def _merge_batch(spark: SparkSession, table: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        if snapshots.version_number(spark, table) >= batch_id:
            return
        usable = decode_results(batch).where("is_valid").drop("is_valid", "value")
        fresh = take_over(usable, f"{table}_landed", batch_id)
        snapshots.write_version(merge_latest(snapshots.read_current(spark, table), fresh), table, batch_id)
    return run


def start_latest_results(spark: SparkSession, results_stream: DataFrame, table: str, checkpoint: str,
                         available_now: bool = False, processing_time: str = "10 seconds"):
    writer = results_stream.writeStream.foreachBatch(_merge_batch(spark, table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The keyed table in the batch job's columns."""
    t = snapshots.read_current(spark, table)
    return t.select(*IMAGE_KEY, F.col("last.model_name").alias("model_name"), F.col("last.status").alias("status"),
                    F.col("last.label").alias("label"),
                    F.try_element_at(F.col("last.probabilities"), F.lit(2)).alias("p_fake"),
                    F.col("last.arrived_at").alias("arrived_at"), "n_deliveries")

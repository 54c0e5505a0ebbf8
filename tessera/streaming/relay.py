"""Continuously publish outbox events to their topics.

Each micro-batch writes its messages and rejects under folders named by the
batch id, overwriting them when a batch is replayed after a restart. A
replayed batch therefore re-sends nothing twice in the file sink, and no
source row is ever modified or deleted. With a Kafka sink the same batch is
published at least once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.outbox import relay_messages, relay_rejects


def _publish_batch(target: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        msgs = relay_messages(batch)
        msgs.write.mode("overwrite").parquet(os.path.join(target, "messages", f"batch={batch_id}"))
        relay_rejects(batch).write.mode("overwrite").parquet(os.path.join(target, "rejects", f"batch={batch_id}"))
    return run


def start_relay(outbox_stream: DataFrame, target: str, checkpoint: str, processing_time: str | None = "5 seconds",
                available_now: bool = False):
    """Start the relay query; ``available_now`` drains what has landed and stops."""
    writer = outbox_stream.writeStream.foreachBatch(_publish_batch(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_kafka_relay(outbox_stream: DataFrame, bootstrap_servers: str, checkpoint: str):
    """The same relay publishing to Kafka (connector required); keys are event ids."""
    return (relay_messages(outbox_stream).select("topic", "key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("checkpointLocation", checkpoint).start())


def published(spark: SparkSession, target: str) -> DataFrame:
    """Everything the relay has published so far, each event once."""
    return spark.read.parquet(os.path.join(target, "messages")).drop("batch").dropDuplicates(["outbox_id"])


def rejected(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(os.path.join(target, "rejects")).drop("batch").dropDuplicates(["outbox_id"])


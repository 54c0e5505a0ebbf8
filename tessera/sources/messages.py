"""Decode the landed inference-result topic.

A landed record is usable when its value is a JSON object whose ``task_id`` is
a JSON string. The bare token ``NaN`` is accepted as a number; text after the
object and single quotes are not. Repeats of a
landed record (same topic, partition and offset) are copies and are kept once;
the same content under another offset is a separate delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.schemas import RESULT_PAYLOAD_DDL

LANDED_KEY = ["topic", "partition", "offset"]

# Arrival order within a task: landing time, then partition, then offset.
ARRIVAL_ORDER = ["arrived_at", "partition", "offset"]


def decode_results(raw: DataFrame) -> DataFrame:
    """Parse each landed record and add ``is_valid`` plus the decoded fields."""
    decoded = raw.withColumn("_j", X.parse_json_object("value", f"struct<{RESULT_PAYLOAD_DDL}>"))
    is_valid = F.coalesce(F.schema_of_variant(F.col("_j.task_id")) == F.lit("STRING"), F.lit(False))
    return decoded.select(
        *raw.columns,
        is_valid.alias("is_valid"),
        F.variant_get(F.col("_j.task_id"), "$", "string").alias("task_id"),
        F.col("_j.model_name").alias("model_name"),
        F.col("_j.filename").alias("filename"),
        F.col("_j.status").alias("status"),
        F.col("_j.result.label").alias("label"),
        F.col("_j.result.logits").alias("logits"),
        F.col("_j.result.probabilities").alias("probabilities"),
        F.col("_j.num_image").alias("num_image"),
        F.col("_j.error_msg").alias("error_msg"),
        F.col("_j.timestamp").alias("produced_epoch"),
    )


def valid_results(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Usable results; with ``dedupe`` each landed record once.

    The de-duplication shuffles on (topic, partition, offset), a key with no
    hot values, so a task holding a large share of results does not skew it.
    """
    rows = decode_results(raw).filter(F.col("is_valid")).drop("is_valid")
    if dedupe:
        rows = rows.dropDuplicates(LANDED_KEY)
    return rows


def quarantined_results(raw: DataFrame) -> DataFrame:
    """Landed records that are not usable results, with the reason."""
    decoded = decode_results(raw).filter(~F.col("is_valid"))
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .otherwise(F.lit("not a JSON object with a string task_id")))
    return decoded.select(*LANDED_KEY, "arrived_at", "value", reason.alias("reason"))

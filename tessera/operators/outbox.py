"""The outbox: decoding events, routing them to topics and the relay's passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.operators.ordering import global_positions
from tessera.schemas import INFERENCE_REQUEST_DDL, PREPROCESS_REQUEST_DDL

INFERENCE = "inference-request"
PREPROCESS = "preprocess-request"
PREPROCESS_TOPIC = "preprocess-topic"
INFERENCE_TOPIC_PREFIX = "input-topic-"

# Oldest events the polling relay takes per pass.
RELAY_BATCH = 100


def _json_object(payload: str = "payload"):
    """True when the text is a JSON object."""
    return X.is_json_object(payload)


def decode_outbox(outbox: DataFrame) -> DataFrame:
    """Every outbox row with its payload decoded by event type."""
    inf = F.from_json(F.col("payload"), INFERENCE_REQUEST_DDL, {"allowNonNumericNumbers": "true"})
    pre = F.from_json(F.col("payload"), PREPROCESS_REQUEST_DDL, {"allowNonNumericNumbers": "true"})
    kind = (F.when(F.col("type") == INFERENCE, F.lit("inference"))
            .when(F.col("type") == PREPROCESS, F.lit("preprocess"))
            .otherwise(F.lit("unknown")))
    d = outbox.withColumn("kind", kind).withColumn("_obj", _json_object()) \
        .withColumn("_inf", F.when(F.col("_obj") & (F.col("kind") == "inference"), inf)) \
        .withColumn("_pre", F.when(F.col("_obj") & (F.col("kind") == "preprocess"), pre))
    is_str = X.json_type_is
    inf_ok = is_str(F.col("_inf.task_id"), "STRING") & is_str(F.col("_inf.input_key"), "STRING")
    pre_ok = is_str(F.col("_pre.training_job_id"), "STRING") & is_str(F.col("_pre.zip_path"), "STRING")
    ok = (F.when(~F.col("_obj"), F.lit(False))
          .when(F.col("kind") == "inference", inf_ok)
          .when(F.col("kind") == "preprocess", pre_ok)
          .otherwise(F.lit(True)))

    def as_text(c: str):
        return F.when(is_str(F.col(c), "STRING"), F.variant_get(F.col(c), "$", "string"))

    return d.select(
        "outbox_id", "type", "task_id", "model_id", "payload", "created_at", "kind",
        ok.alias("payload_ok"),
        as_text("_inf.task_id").alias("payload_task_id"),
        as_text("_inf.input_key").alias("input_key"),
        F.col("_inf.num_image").alias("num_image"),
        as_text("_pre.training_job_id").alias("training_job_id"),
        as_text("_pre.zip_path").alias("zip_path"),
        F.col("_pre.architecture").alias("architecture"),
        F.col("_pre.epochs").alias("epochs"),
        F.col("_pre.batch_size").alias("batch_size"),
        F.col("_pre.lr").alias("lr"),
        F.col("_pre.face_based").alias("face_based"),
    )


def decode_inference_requests(outbox: DataFrame) -> DataFrame:
    """Rows of type exactly 'inference-request' with ``input_key`` (null when
    the payload is not an object with a string input_key)."""
    return decode_outbox(outbox.filter(F.col("type") == INFERENCE))


def ingest_outbox(outbox: DataFrame) -> DataFrame:
    """Outbox rows with stored columns, event kind and decoded payload fields."""
    return decode_outbox(outbox).select(
        "outbox_id", "type", "task_id", "model_id", "created_at", "kind", "payload_ok", "input_key",
        "num_image", "training_job_id", "zip_path", "architecture", "epochs", "batch_size", "lr", "face_based")


def topic_of(type_col="type", model_col="model_id"):
    """Topic the relay publishes an event to, or null for an unknown type."""
    t = F.col(type_col)
    return (F.when(t == INFERENCE, F.concat(F.lit(INFERENCE_TOPIC_PREFIX), F.col(model_col)))
            .when(t == PREPROCESS, F.lit(PREPROCESS_TOPIC)))


def route_outbox_events(outbox: DataFrame) -> DataFrame:
    """Each event's destination topic and whether it is published."""
    topic = topic_of()
    return outbox.select("outbox_id", "type", topic.alias("topic"), topic.isNotNull().alias("publish"))


def relay_messages(outbox: DataFrame) -> DataFrame:
    """Publishable events as topic messages: key is the event id as decimal
    text and value the unchanged payload."""
    return (outbox.select("outbox_id", topic_of().alias("topic"),
                          F.col("outbox_id").cast("string").alias("key"), F.col("payload").alias("value"))
            .filter(F.col("topic").isNotNull()))


def relay_rejects(outbox: DataFrame) -> DataFrame:
    """Events of unknown type: never published."""
    return outbox.filter(topic_of().isNull()).select("outbox_id", "type", "task_id", "created_at")


def oldest_events(outbox: DataFrame, n: int = RELAY_BATCH) -> DataFrame:
    """The relay's next batch: the ``n`` oldest events (created_at ascending,
    nulls last, then outbox_id). Planned as a distributed top-k."""
    order = [F.col("created_at").asc_nulls_last(), F.col("outbox_id").asc()]
    top = outbox.select("outbox_id", "type", "created_at").orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select("outbox_id", F.row_number().over(w).cast("int").alias("rank"), "type", "created_at")


def relay_passes(outbox: DataFrame, batch: int = RELAY_BATCH) -> DataFrame:
    """Replay the polling relay over a fixed outbox.

    With no rows added, pass k takes exactly the rows ranked
    (k-1)*batch+1 .. k*batch in the relay's order, so the replay reduces to a
    global rank.
    """
    order = [F.col("created_at").asc_nulls_last(), F.col("outbox_id").asc()]
    ranked = global_positions(outbox.select("outbox_id", "type", "created_at"), order, "_rank")
    action = F.when(F.col("type").isin(INFERENCE, PREPROCESS), F.lit("PUBLISH")).otherwise(F.lit("DROP"))
    return ranked.select(
        "outbox_id",
        (F.floor((F.col("_rank") - 1) / batch) + 1).cast("long").alias("pass"),
        (((F.col("_rank") - 1) % batch) + 1).cast("int").alias("position"),
        action.alias("action"))


def duplicate_upload_calls(outbox: DataFrame) -> DataFrame:
    """Images whose upload-complete call was made more than once."""
    req = decode_inference_requests(outbox).filter(F.col("input_key").isNotNull())
    g = (req.groupBy("task_id", "input_key")
         .agg(F.count(F.lit(1)).alias("n_calls"), F.min("outbox_id").alias("first_outbox_id"),
              F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"))
         .filter(F.col("n_calls") >= 2))
    span = (F.unix_micros("last_created_at") - F.unix_micros("first_created_at")) / F.lit(3_600_000_000.0)
    return g.select("task_id", "input_key", "n_calls", "first_outbox_id", "first_created_at", "last_created_at",
                    span.alias("span_hours"))


def preprocess_requeues(outbox: DataFrame, jobs: DataFrame) -> DataFrame:
    """Training jobs with more than one preprocess event in the retained outbox."""
    ev = outbox.filter(F.col("type") == PREPROCESS)
    g = (ev.groupBy("task_id")
         .agg(F.count(F.lit(1)).alias("n_events"), F.min("outbox_id").alias("first_outbox_id"),
              F.max("outbox_id").alias("last_outbox_id"),
              F.count_distinct(F.col("payload")).alias("_n_payloads"),
              F.count_if(F.col("payload").isNull()).alias("_n_null"))
         .filter(F.col("n_events") >= 2))
    known = jobs.select(F.col("training_job_id").alias("task_id"), F.lit(True).alias("_known"))
    same = (F.col("_n_payloads") + F.when(F.col("_n_null") > 0, 1).otherwise(0)) == 1
    return (g.join(known, "task_id", "left")
            .select(F.col("task_id").alias("training_job_id"), "n_events", "first_outbox_id", "last_outbox_id",
                    same.alias("same_payload"), F.coalesce(F.col("_known"), F.lit(False)).alias("known")))


def unpublished(outbox: DataFrame, published: DataFrame) -> DataFrame:
    """Events not yet handed to the relay's sink (``published`` has outbox_id)."""
    return outbox.join(published.select("outbox_id").distinct(), "outbox_id", "left_anti")

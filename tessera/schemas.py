"""Explicit schemas of the service's tables, topics and intermediate rows."""

from __future__ import annotations

from pyspark.sql import types as T

TASKS = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("tenant_id", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("num_image", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("result_url", T.StringType()),
    T.StructField("meta", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

OUTBOX = T.StructType([
    T.StructField("outbox_id", T.LongType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

RESULT_MESSAGES = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
])

INPUT_OBJECTS = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

ARCHIVES = INPUT_OBJECTS

TRAINING_JOBS = T.StructType([
    T.StructField("training_job_id", T.StringType()),
    T.StructField("tenant_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("architecture", T.StringType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("face_based", T.BooleanType()),
    T.StructField("zip_path", T.StringType()),
    T.StructField("result_url", T.StringType()),
    T.StructField("metrics", T.StringType()),
    T.StructField("error_msg", T.StringType()),
    T.StructField("ray_job_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

JOB_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("training_job_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("zip_path", T.StringType()),
    T.StructField("metrics", T.StringType()),
    T.StructField("error_msg", T.StringType()),
    T.StructField("ray_job_id", T.StringType()),
])

BOX = T.StructType([
    T.StructField("x1", T.DoubleType()),
    T.StructField("y1", T.DoubleType()),
    T.StructField("x2", T.DoubleType()),
    T.StructField("y2", T.DoubleType()),
    T.StructField("prob", T.DoubleType()),
])

FACE_DETECTIONS = T.StructType([
    T.StructField("training_job_id", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("image_height", T.IntegerType()),
    T.StructField("image_width", T.IntegerType()),
    T.StructField("boxes", T.ArrayType(BOX)),
])

ARCHITECTURES = T.StructType([
    T.StructField("architecture", T.StringType()),
    T.StructField("config_yaml", T.StringType()),
    T.StructField("has_model_file", T.BooleanType()),
])

# Saved weights, one row per layer: n_out runs of n_in weights.
MODEL_WEIGHTS = T.StructType([
    T.StructField("layer_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("n_in", T.IntegerType()),
    T.StructField("n_out", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
])

TABLES: dict[str, T.StructType] = {
    "tasks": TASKS,
    "outbox": OUTBOX,
    "result_messages": RESULT_MESSAGES,
    "input_objects": INPUT_OBJECTS,
    "archives": ARCHIVES,
    "training_jobs": TRAINING_JOBS,
    "job_updates": JOB_UPDATES,
    "face_detections": FACE_DETECTIONS,
    "architectures": ARCHITECTURES,
    "model_weights": MODEL_WEIGHTS,
    "stored_crops": INPUT_OBJECTS,
}

# Decoded inference-result message. task_id is read as a variant so that its
# JSON type can be checked: only a JSON string identifies a task.
RESULT_PAYLOAD_DDL = (
    "task_id variant, model_name string, filename string, status string, "
    "result struct<label: string, logits: array<double>, probabilities: array<double>>, "
    "num_image int, error_msg string, timestamp double"
)

INFERENCE_REQUEST_DDL = "task_id variant, input_key variant, num_image int"

PREPROCESS_REQUEST_DDL = (
    "training_job_id variant, zip_path variant, architecture string, epochs int, "
    "batch_size int, lr double, face_based boolean"
)

# One member of a training archive.
ARCHIVE_MEMBER = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Decoded image: 8-bit samples in row-major height x width x channels order.
DECODED_IMAGE = T.StructType([
    T.StructField("decodable", T.BooleanType()),
    T.StructField("format", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

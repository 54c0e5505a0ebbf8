"""Scalar column functions of the service, as built-in Spark expressions.

Everything here maps ``Column -> Column`` and stays inside whole-stage code
generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket that holds result documents; result_url is "{bucket}/{key}".
RESULT_BUCKET = "inference-results-demo"

# Seconds of inactivity after which the result worker forgets a task's state.
RESULT_STATE_TTL_SECONDS = 259_200

IMAGE_SUFFIXES = (".jpg", ".png", ".jpeg")


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def basename(key: Column | str) -> Column:
    """Text after the last '/', or the whole key when it has none."""
    return F.substring_index(col_or(key), "/", -1)


def extension(key: Column | str) -> Column:
    """Lower-cased suffix of the base name including the dot, or '' when absent."""
    return F.lower(F.regexp_extract(basename(key), r"(\.[^./]*)$", 1))


def is_image_name(name: Column | str) -> Column:
    """Base name ends exactly (case-sensitive) in .jpg, .png or .jpeg."""
    n = col_or(name)
    return n.endswith(".jpg") | n.endswith(".png") | n.endswith(".jpeg")


def result_key(task_id: Column | str) -> Column:
    return F.concat(F.lit("results/"), col_or(task_id), F.lit("/result.json"))


def result_url(task_id: Column | str) -> Column:
    return F.concat(F.lit(RESULT_BUCKET + "/"), result_key(task_id))


def input_key(tenant: Column | str, task: Column | str, filename: Column | str) -> Column:
    return F.concat(F.lit("tenants/"), col_or(tenant), F.lit("/tasks/"), col_or(task),
                    F.lit("/input/"), col_or(filename))


def upload_key(tenant: Column | str, job: Column | str) -> Column:
    return F.concat(F.lit("tenants/"), col_or(tenant), F.lit("/training-jobs/"), col_or(job),
                    F.lit("/input/upload.zip"))


def staged_key(tenant: Column | str, job: Column | str, filename: Column | str) -> Column:
    return F.concat(F.lit("tenants/"), col_or(tenant), F.lit("/training-jobs/"), col_or(job),
                    F.lit("/tmp/"), col_or(filename))


def crop_key(tenant: Column | str, job: Column | str, label: Column | str,
             filename: Column | str) -> Column:
    return F.concat(F.lit("tenants/"), col_or(tenant), F.lit("/training-jobs/"), col_or(job),
                    F.lit("/cropped/"), col_or(label), F.lit("/"), col_or(filename))


def model_key(tenant: Column | str, job: Column | str) -> Column:
    return F.concat(F.lit("tenants/"), col_or(tenant), F.lit("/training-jobs/"), col_or(job),
                    F.lit("/model/model.npz"))


def make_id(prefix: str, seed: Column | str) -> Column:
    """``prefix-`` plus 12 lower-case hex digits, a fixed function of ``seed``.

    Deterministic so that a retried Spark task or a rerun yields the same id.
    The digits come from SHA-256 of the seed.
    """
    return F.concat(F.lit(prefix + "-"), F.substring(F.sha2(col_or(seed).cast("string"), 256), 1, 12))


def tenant_of_key(key: Column | str) -> Column:
    """Text between 'tenants/' and the next '/', or null when the key lacks that form."""
    k = col_or(key)
    seg = F.regexp_extract(k, r"^tenants/([^/]*)/", 1)
    return F.when(k.rlike(r"^tenants/[^/]*/"), seg)


def job_of_key(key: Column | str) -> Column:
    """Segment after 'training-jobs/' in an object key."""
    return F.regexp_extract(col_or(key), r"training-jobs/([^/]*)", 1)


def to_epoch(ts: Column | str) -> Column:
    """Timestamp to epoch seconds as a double."""
    return F.unix_micros(col_or(ts)) / F.lit(1_000_000.0)


def from_epoch(secs: Column | str) -> Column:
    return F.timestamp_micros((col_or(secs) * F.lit(1_000_000)).cast("long"))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def softmax(logits: Column | str) -> Column:
    """Numerically stable softmax of an array of doubles."""
    a = col_or(logits)
    m = F.array_max(a)
    exps = F.transform(a, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def two_class_p_fake(l0: Column, l1: Column) -> Column:
    """Probability of class 1 from two logits, without overflow."""
    m = F.greatest(l0, l1)
    e0 = F.exp(l0 - m)
    e1 = F.exp(l1 - m)
    return e1 / (e0 + e1)


def verdict_label(p_real: Column, p_fake: Column) -> Column:
    """FAKE only when class 1 is strictly more likely; an exact tie is REAL."""
    return F.when(p_fake > p_real, F.lit("FAKE")).otherwise(F.lit("REAL"))


def verdict(logits: Column | str) -> Column:
    """``{label, logits, probabilities}`` for a two-class logit array."""
    a = col_or(logits)
    p = softmax(a)
    label = F.when(F.try_element_at(p, F.lit(2)) > F.try_element_at(p, F.lit(1)), F.lit("FAKE")).otherwise(F.lit("REAL"))
    return F.struct(label.alias("label"), a.alias("logits"), p.alias("probabilities"))


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """``logsumexp(logits) - logits[label]`` with a 0-based label."""
    a = col_or(logits)
    m = F.array_max(a)
    lse = m + F.log(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    return lse - F.element_at(a, col_or(label).cast("int") + 1)


def encode_label(label: Column | str) -> Column:
    """Class index: 'real' is 0, anything else 1."""
    return F.when(col_or(label) == F.lit("real"), F.lit(0)).otherwise(F.lit(1)).cast("long")


def memory_error(error_msg: Column | str) -> Column:
    """Error text signals memory exhaustion (case-insensitive)."""
    e = F.lower(col_or(error_msg))
    hit = e.contains("memory") | e.contains("oom") | e.contains("allocate")
    return F.coalesce(hit, F.lit(False))


def clamp_box(x1: Column, y1: Column, x2: Column, y2: Column, height: Column, width: Column) -> Column:
    """Integer crop rectangle of a raw box: truncate toward zero, floor at 0,
    clip the far edges (exclusive) to the image. A NaN coordinate gives an empty one."""
    def t(c: Column) -> Column:
        # Clamped as a double, so that no coordinate is out of the integer range.
        c = c.cast("double")
        return F.when(F.isnan(c), 0).otherwise(F.least(F.greatest(c, F.lit(0.0)), F.lit(2.0**31 - 1)).cast("int"))
    unknown = F.isnan(x1.cast("double")) | F.isnan(y1.cast("double"))
    left = t(x1)
    top = t(y1)
    right = F.when(unknown, 0).otherwise(F.least(t(x2), width))
    bottom = F.when(unknown, 0).otherwise(F.least(t(y2), height))
    return F.struct(left.alias("left"), top.alias("top"), right.alias("right"), bottom.alias("bottom"))


def box_area(box: Column) -> Column:
    return (box["x2"] - box["x1"]) * (box["y2"] - box["y1"])


def largest_box_index(boxes: Column | str) -> Column:
    """0-based index of the box with the greatest raw area; lowest index on ties.

    Null for a null or empty array.
    """
    b = col_or(boxes)
    indexed = F.transform(b, lambda x, i: F.struct(box_area(x).alias("area"), (-i).alias("neg_idx"), i.alias("idx")))
    best = F.array_max(indexed)
    return F.when(F.size(b) > 0, best["idx"])


def json_type_is(variant_field: Column, kind: str) -> Column:
    """True when a variant field parsed from JSON holds a value of ``kind``."""
    return F.coalesce(F.schema_of_variant(variant_field) == F.lit(kind), F.lit(False))


def normalize(pixels: Column | str, mean: float = 0.5, std: float = 0.5) -> Column:
    """8-bit samples to ``(v / 255 - mean) / std`` as float (0 -> -1, 255 -> 1 by default)."""
    return F.transform(col_or(pixels),
                       lambda v: ((v.cast("float") / F.lit(255.0).cast("float") - F.lit(mean).cast("float"))
                                  / F.lit(std).cast("float")).cast("float"))


def to_chw(values: Column | str, height: Column | str, width: Column | str, channels: int = 3) -> Column:
    """Reorder a flat height-width-channel array to channel-first order:
    output index c*h*w + y*w + x takes input index (y*w + x)*channels + c."""
    v = col_or(values)
    h = col_or(height)
    w = col_or(width)
    n = h * w * F.lit(channels)
    idx = F.sequence(F.lit(0), n - 1)
    return F.transform(idx, lambda i: F.element_at(
        v, ((i % (h * w)) * F.lit(channels) + F.floor(i / (h * w)).cast("int")).cast("int") + 1))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_or(ts)) / F.lit(86_400_000_000)).cast("int"))


def is_json_object(text: Column | str) -> Column:
    """True when the text is a JSON object (the bare NaN token counts as a number)."""
    return parse_json_object(text, "map<string,string>").isNotNull()


#: The key of an object put after a text to see that the text ends where its object does.
TEXT_END = "_end_of_text"


def parse_json_object(text: Column | str, kind: str) -> Column:
    """The text as ``kind`` (a struct or a map) when all of it is one JSON object, else null.

    The parser stops after the first value it reads. The text is therefore read
    as the first of an array's two elements, the second being a marker: text
    after the object adds elements, closes the array early or is malformed. A text
    that holds the marker's key itself is refused.
    """
    t = col_or(text)
    is_struct = kind.startswith("struct<")
    element = f"{kind[:-1]}, {TEXT_END}: string>" if is_struct else kind
    items = F.from_json(F.concat(F.lit("["), t, F.lit(f',{{"{TEXT_END}":"1"}}]')), f"array<{element}>",
                        {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})
    whole = (F.size(items) == 2) & items[1][TEXT_END].isNotNull() & ~t.contains(TEXT_END)
    return F.when(whole & t.rlike(r"\}\s*$"), items[0].dropFields(TEXT_END) if is_struct else items[0])


# Message kinds and the schema each decodes with.
PAYLOAD_SCHEMAS = {
    "inference-request": "task_id string, input_key string, num_image int",
    "preprocess-request": ("training_job_id string, zip_path string, architecture string, epochs int, "
                           "batch_size int, lr double, face_based boolean"),
    "train-request": ("training_job_id string, architecture string, epochs int, batch_size int, lr double, "
                      "real_keys array<string>, fake_keys array<string>"),
    "inference-result": ("task_id string, model_name string, filename string, status string, "
                         "result struct<label: string, logits: array<double>, probabilities: array<double>>, "
                         "num_image int, error_msg string, timestamp double"),
}


def encode_payload(value: Column | str) -> Column:
    """A struct as JSON text, keeping explicit nulls."""
    return F.to_json(col_or(value), {"ignoreNullFields": "false"})


def decode_payload(text: Column | str, kind: str) -> Column:
    """JSON text of a message ``kind`` as a struct (NaN accepted as a number)."""
    return F.from_json(col_or(text), PAYLOAD_SCHEMAS[kind], {"allowNonNumericNumbers": "true"})

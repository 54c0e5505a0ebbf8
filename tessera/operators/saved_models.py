"""Score images with saved network weights, training nothing.

A saved model is a table of layers, ``hidden`` and ``output``. Images are
decoded, resized, reduced to a few numbers and scored under every model in one
stage; only the models' outputs travel on to the requests. The number of inputs of a model's hidden layer tells which
numbers it takes: 192 channel means over an 8 x 8 grid, or the 12 pooled
statistics that the training jobs use.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import expressions as X
from tessera.functions import png
from tessera.functions.resize import resize_in_place, resized_cell_sums
from tessera.operators.batches import ModelSpec
from tessera.operators.inference import result_envelopes
from tessera.operators.narrowing import narrow
from tessera.session import deal, scratch_path, ship_package, spread
from tessera.sources.images import plane_features
from tessera.sources.objects import fetch_objects, write_objects

SIZE, GRID = 256, 8
LAYERS = ("hidden", "output")
#: Where the inputs of a model lie among the numbers kept of an image, by how many it takes.
INPUTS = {3 * GRID * GRID: slice(0, 192), 12: slice(192, 204)}


class Models:
    """Saved models with their weights side by side, so that one product scores an image under all of them."""

    def __init__(self, layers: dict[str, list[tuple[np.ndarray, np.ndarray]]]):
        self.names = sorted(layers)
        units = max((len(layers[n][0][1]) for n in self.names), default=0)
        total = max(s.stop for s in INPUTS.values())
        self.hidden, self.hidden_bias = np.zeros((len(layers), units, total)), np.zeros((len(layers), units))
        self.output, self.output_bias = np.zeros((len(layers), 2, units)), np.zeros((len(layers), 2))
        for i, name in enumerate(self.names):
            (hidden, hidden_bias), (output, output_bias) = layers[name]
            self.hidden[i, :len(hidden), INPUTS[hidden.shape[1]]] = hidden
            self.hidden_bias[i, :len(hidden)] = hidden_bias
            self.output[i, :, :output.shape[1]] = output
            self.output_bias[i] = output_bias
        #: Whether any model takes the pooled statistics.
        self.pooled = bool(self.hidden[:, :, INPUTS[12]].any())

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """For every image and model, the outputs for real and fake."""
        inner = np.maximum(np.tensordot(inputs, self.hidden, ([1], [2])) + self.hidden_bias, 0)
        return np.einsum("imh,moh->imo", inner, self.output) + self.output_bias


def load_models(weights: DataFrame) -> Models:
    """Every model of ``weights`` (model_name, layer, n_in, n_out, weights, bias: a few rows) that has both layers."""
    found: dict[str, dict] = {}
    for r in weights.where(F.col("layer").isin(*LAYERS)).collect():
        matrix = np.array(r["weights"], float).reshape(r["n_out"], r["n_in"])
        found.setdefault(r["model_name"], {})[r["layer"]] = (matrix, np.array(r["bias"], float))
    return Models({name: [layers[x] for x in LAYERS] for name, layers in found.items() if len(layers) == len(LAYERS)})


def image_inputs(pixels: np.ndarray, pooled: bool = True) -> np.ndarray:
    """The numbers kept of an image: normalised channel means over an 8 x 8 grid of the
    resized image (channel, row, column), then its pooled statistics (or zeros)."""
    rgb, cell = png.to_rgb(pixels), SIZE // GRID
    if pooled:
        planes = resize_in_place(rgb, SIZE, SIZE)
        sums = planes.reshape(3 * GRID, cell, SIZE).sum(1).reshape(3 * GRID, GRID, cell).sum(2)
    else:
        sums = resized_cell_sums(rgb, SIZE, GRID)
    grid = (sums.ravel().astype(np.float32) / cell**2 / 255 - 0.5) / 0.5
    return np.concatenate([grid, plane_features(planes.astype(np.float32)) if pooled else np.zeros(12)])


def read_inputs(images: DataFrame) -> DataFrame:
    """Replace ``content`` by ``inputs`` and ``decode_error``, one of which is null."""
    return _read(images, "inputs", True, lambda inputs: inputs)


def read_scores(images: DataFrame, models: Models) -> DataFrame:
    """As ``read_inputs``, with ``scores`` in place of the inputs: the two outputs of each model, in order of names."""
    return _read(images, "scores", models.pooled, lambda inputs: models.logits(inputs).reshape(len(inputs), -1))


def _read(images: DataFrame, name: str, pooled: bool, finish: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    ship_package(images.sparkSession)
    kept = [f for f in images.schema.fields if f.name != "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, errors = [], []
            for data in batch.column("content").to_pylist():
                d = png.decode(data)
                errors.append(None if d.decodable else d.error or "not an image")
                if d.decodable:
                    inputs.append(image_inputs(d.pixels, pooled))
            done = iter(finish(np.stack(inputs)) if inputs else ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept),
                 pa.array([next(done) if e is None else None for e in errors], pa.list_(pa.float64())),
                 pa.array(errors, pa.string())],
                names=[*(f.name for f in kept), name, "decode_error"])

    return images.mapInArrow(run, T.StructType([*kept, T.StructField(name, T.ArrayType(T.DoubleType())),
                                                T.StructField("decode_error", T.StringType())]))


def read_jpeg_inputs(images: DataFrame) -> DataFrame:
    """As ``read_inputs``, for JPEG bytes (object_key, content, ...; no key twice), by Spark's image source.

    That source reads files, so the images are put into the shared checkpoint
    folder first. It fills what a cut-off file lacks with grey; files without
    an end marker are therefore refused before.
    """
    spark = images.sparkSession
    digest = F.sha2("object_key", 256)
    whole = F.coalesce(F.hex(F.substring("content", -64, 64)).rlike("FFD9(00)*$"), F.lit(False))
    folder = scratch_path(spark, f"images-{uuid.uuid4().hex}")
    # An image of no bytes, so that the folder exists; the source drops what it can't read.
    none = spark.createDataFrame([("none", b"")], "object_key string, content binary")
    write_objects(none.unionByName(images.where(whole).select(digest.alias("object_key"), "content")), folder)
    loaded = (spark.read.format("image").option("dropInvalid", True).load(folder)
              .select(F.substring_index("image.origin", "/", -1).alias("_digest"), "image.height", "image.width",
                      "image.nChannels", "image.data"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            height, width, channels, data = (batch.column(i).to_pylist() for i in range(1, 5))
            # Channels come in the order blue, green, red, alpha.
            pixels = [np.frombuffer(d, np.uint8).reshape(h, w, c)[:, :, [2, 1, 0] if c > 1 else [0]]
                      for h, w, c, d in zip(height, width, channels, data)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_digest"), pa.array([image_inputs(p) for p in pixels], pa.list_(pa.float64()))],
                names=["_digest", "inputs"])

    read = loaded.mapInArrow(run, "_digest string, inputs array<double>")
    return (images.drop("content").withColumn("_digest", digest).join(read, "_digest", "left").drop("_digest")
            .withColumn("decode_error", F.when(F.col("inputs").isNull(), F.lit("incomplete JPEG"))))


def pick_named(rows: DataFrame, models: Models) -> DataFrame:
    """Replace ``scores`` by ``logits``, those of the model in ``model_name``; null without scores or such a model."""
    place = F.array_position(F.array(*map(F.lit, models.names)).cast("array<string>"), F.col("model_name"))
    return rows.withColumn("logits", F.when(place > 0, F.slice("scores", F.greatest(2 * place - 1, F.lit(1)).cast("int"), 2))
                           ).drop("scores")


def saved_model_spec(weights: DataFrame, objects: DataFrame | str) -> ModelSpec:
    """Serve the models in ``weights``: one result envelope per request (task_id, model_name, input_key, ...).

    ``objects`` is a table of images (object_key, content), of which only those
    that a request names are decoded, or the root of an object store, where only
    those are opened. A missing or broken image fails its own request only.
    """
    models = load_models(weights)
    served = F.col("model_name").isin(*models.names)

    def fetch(requests: DataFrame) -> DataFrame:
        asked = requests.where(served & F.col("input_key").isNotNull()).select("input_key").distinct()
        if isinstance(objects, str):
            read = read_scores(fetch_objects(asked, objects, "input_key"), models)
            read = read.withColumn("decode_error", F.when(F.col("fetch_error").isNull(), F.col("decode_error")))
        else:
            images = objects.select(F.col("object_key").alias("input_key"), "content")
            read = read_scores(deal(narrow(images, "input_key", asked, "input_key"), images), models)
        joined = requests.join(read.select("input_key", "scores", "decode_error"), "input_key", "left")
        return joined.withColumn("error", F.when(F.col("input_key").isNull(), F.lit("request has no input key"))
                                 .when(~served,
                                       F.concat(F.lit("model "), "model_name", F.lit(" is not served")))
                                 .when(F.col("decode_error").isNotNull(),
                                       F.concat(F.lit("cannot decode image: "), "decode_error"))
                                 .when(F.col("scores").isNull(), F.concat(F.lit("object not found: "), "input_key")))

    return ModelSpec("saved weights", fetch, lambda rows: pick_named(rows, models), result_envelopes)


def classify_requests(requests: DataFrame, objects: DataFrame | str, weights: DataFrame) -> DataFrame:
    """One verdict or failure per request (outbox_id, task_id, model_id, input_key) that names a saved model."""
    names = load_models(weights).names
    asked = (requests.where(F.col("input_key").isNotNull() & F.col("model_id").isin(*names))
             .select("outbox_id", "task_id", F.col("model_id").alias("model_name"), "input_key",
                     X.basename("input_key").alias("filename"), F.lit(None).cast("int").alias("num_image"),
                     F.lit(None).cast("double").alias("produced_epoch")))
    chances = F.col("result.probabilities")
    return saved_model_spec(weights, objects).apply(asked).select(
        "outbox_id", "task_id", "model_name", "filename", "status", "result.label",
        F.try_element_at(chances, F.lit(1)).alias("p_real"), F.try_element_at(chances, F.lit(2)).alias("p_fake"), "error_msg")


def score_crops(crops: DataFrame, weights: DataFrame) -> DataFrame:
    """Score every labelled crop (object_key, content) under every saved model, decoding it once.

    Keys are tenants/{tenant}/training-jobs/{job}/cropped/{real or fake}/{name}; rows with other keys go.
    Returns training_job_id, object_key, label (0 real, 1 fake), decode_error, model_name and logits, the
    last null for a crop that can't be decoded.
    """
    models = load_models(weights)
    pattern = r"(?s)^tenants/[^/]+/training-jobs/([^/]+)/cropped/(real|fake)/.+$"
    labelled = (crops.where(F.col("object_key").rlike(pattern))
                .select(F.regexp_extract("object_key", pattern, 1).alias("training_job_id"), "object_key",
                        (F.regexp_extract("object_key", pattern, 2) == "fake").cast("int").alias("label"), "content"))
    jpeg = F.coalesce(F.hex(F.substring("content", 1, 2)) == "FFD8", F.lit(False))
    read = read_inputs(spread(labelled.where(~jpeg))).unionByName(read_jpeg_inputs(labelled.where(jpeg)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid = batch.column("inputs").is_valid().to_numpy(zero_copy_only=False)
            logits: list = [[None] * len(models.names)] * batch.num_rows
            if valid.any():
                found = models.logits(np.stack(batch.column("inputs").drop_null().to_pylist())).tolist()
                for i, pairs in zip(np.flatnonzero(valid).tolist(), found):
                    logits[i] = pairs
            rows = pa.array(np.repeat(np.arange(batch.num_rows), len(models.names)))
            kept = [c for c in batch.schema.names if c != "inputs"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in kept), pa.array(models.names * batch.num_rows, pa.string()),
                 pa.array([pair for pairs in logits for pair in pairs], pa.list_(pa.float64()))],
                names=[*kept, "model_name", "logits"])

    return read.mapInArrow(run, "training_job_id string, object_key string, label int, decode_error string, "
                                "model_name string, logits array<double>")


def evaluate_models(scored: DataFrame) -> DataFrame:
    """Per model and job of ``score_crops``: crops scored and judged right by label, crops
    skipped, and the mean cross-entropy. Equal logits count as a verdict of real."""
    real, fake = F.col("logits").isNotNull() & (F.col("label") == 0), F.col("logits").isNotNull() & (F.col("label") == 1)
    says_fake = F.col("logits")[1] > F.col("logits")[0]
    return scored.groupBy("model_name", "training_job_id").agg(
        F.count_if(real).alias("n_real"), F.count_if(fake).alias("n_fake"),
        F.count_if(F.col("logits").isNull()).alias("n_skipped"),
        F.count_if(real & ~says_fake).alias("real_ok"), F.count_if(fake & says_fake).alias("fake_ok"),
        F.avg(X.cross_entropy("logits", "label")).alias("loss"))

"""Training jobs taken from their uploaded archive to a saved model.

An archive is opened once for each job that names it. There its labelled images
are decoded, cut to the face where the job asks for that, and reduced to twelve
numbers each; only these leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import png
from tessera.operators import datasets as D
from tessera.operators.batches import registered_architectures
from tessera.operators.faces import crop_rectangles
from tessera.operators.narrowing import narrow
from tessera.operators.training import model_layers
from tessera.schemas import MODEL_WEIGHTS
from tessera.session import ship_package, spread
from tessera.sources import archives as A
from tessera.sources.images import pooled_features
from tessera.sources.objects import write_objects

ITEM = ("training_job_id string, state string, member_index int, label string, skipped boolean, "
        "features array<double>")
ITEM_ARROW = pa.schema([("training_job_id", pa.string()), ("state", pa.string()), ("member_index", pa.int32()),
                        ("label", pa.string()), ("skipped", pa.bool_()), ("features", pa.list_(pa.float64()))])
LAYERS_FILE = "layers.json"

MESSAGES = {
    "NO_ARCHIVE": "the uploaded archive is missing or unreadable",
    "NO_LABELS": "the archive has no valid labels.json",
    "TOO_MANY_SKIPPED": "half of the labelled images or more cannot be used",
    "NO_CROPS": "no usable image is labelled real or fake",
    "UNSUPPORTED": "the architecture cannot be trained",
}


def _usable_pixels(archive, member, name: str, face_based: bool, boxes: dict):
    """The part of an image to train on, or None."""
    box = boxes.get(name)
    if face_based and box is None:
        return None
    try:
        pixels = png.decode(archive.read(member)).pixels
    except Exception:
        return None  # an unreadable member counts as an undecodable image
    if pixels is not None and face_based:
        pixels = pixels[box["top"]:box["bottom"], box["left"]:box["right"]]
    return pixels if pixels is not None and pixels.size else None


def job_items(jobs: DataFrame, archives: DataFrame, detections: DataFrame, size: int, mean: float,
              std: float) -> DataFrame:
    """Per job (training_job_id, zip_path, face_based) whose archive exists: a row
    with the archive's ``state``, and one per labelled image member with its
    label, whether it is ``skipped``, and the features of those that aren't."""
    ship_package(jobs.sparkSession)
    wanted = jobs.select("training_job_id", "face_based", F.col("zip_path").alias("object_key"))
    faces = crop_rectangles(detections).where("outcome = 'CROP'").join(
        wanted.where("face_based"), "training_job_id", "left_semi")
    # A job's rectangles are bounded by its archive's images.
    boxes = faces.groupBy("training_job_id").agg(
        F.collect_list(F.struct("filename", "left", "top", "right", "bottom")).alias("boxes"))
    found = narrow(spread(archives.select("object_key", "content")), "object_key", wanted, "object_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                job, face_based = row["training_job_id"], row["face_based"]
                known = {b["filename"]: b for b in row["boxes"] or []}
                state, archive, members = A.labelled_members(row["content"])
                rows = [(job, state, None, None, None, None)]
                for index, member, name, label in members:
                    pixels = _usable_pixels(archive, member, name, face_based, known)
                    features = None if pixels is None else pooled_features(pixels, size, mean, std).tolist()
                    rows.append((job, state, index, label, pixels is None, features))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ITEM_ARROW)],
                                                 schema=ITEM_ARROW)

    return found.join(wanted.join(boxes, "training_job_id", "left"), "object_key").mapInArrow(run, ITEM)


def check_jobs(jobs: DataFrame, items: DataFrame, threshold: float = D.SKIP_THRESHOLD) -> DataFrame:
    """Per job: the first reason why it can't be trained (``error_kind``, null if it can),
    and its usable real and fake images (null without labels)."""
    rows = jobs.select("training_job_id").join(items, "training_job_id", "left")
    kind = (F.when(F.col("reason").isNotNull(), F.col("reason"))
            .when(F.col("real") + F.col("fake") == 0, "NO_CROPS")
            .when(~F.col("architecture").isin(*registered_architectures()), "UNSUPPORTED"))
    return (D.dataset_outcomes(rows, threshold).join(jobs.select("training_job_id", "architecture"), "training_job_id")
            .select("training_job_id", kind.alias("error_kind"), F.col("real").alias("n_real"),
                    F.col("fake").alias("n_fake")))


def job_samples(jobs: DataFrame, items: DataFrame) -> DataFrame:
    """The usable real (class 0) and fake (class 1) images of ``jobs``, as the trainers take them."""
    used = items.where("NOT skipped AND label IN ('real', 'fake')")
    return used.join(jobs.select("training_job_id", "epochs", "batch_size", "lr"), "training_job_id").select(
        "training_job_id", "epochs", "batch_size", "lr", "features",
        (F.col("label") == "fake").cast("long").alias("label_index"),
        F.format_string("%09d", "member_index").alias("sample_key"))


def save_job_models(history: DataFrame, jobs: DataFrame, root: str) -> None:
    """Save each trained job's layers as tenants/{tenant}/training-jobs/{job}/model/layers.json under ``root``."""
    layers = model_layers(history, jobs).groupBy("key").agg(
        F.array_join(F.collect_list(F.to_json(F.struct(*MODEL_WEIGHTS.names))), "\n").alias("lines"))
    write_objects(layers.select(F.regexp_replace("key", "[^/]+$", LAYERS_FILE).alias("object_key"),
                                F.encode("lines", "utf-8").alias("content")), root)


def read_job_models(spark: SparkSession, root: str) -> DataFrame:
    """The layers of every model saved under ``root``, as serving loads them."""
    return spark.read.schema(MODEL_WEIGHTS).json(f"{root}/tenants/*/training-jobs/*/model/{LAYERS_FILE}")

"""Face boxes: the largest box per image and the pixel rectangle cut from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import expressions as X


def with_largest_box(detections: DataFrame) -> DataFrame:
    """Add ``box_index`` (null when no box) and ``box`` (the chosen box)."""
    idx = X.largest_box_index("boxes")
    return (detections.withColumn("box_index", idx)
            .withColumn("box", F.when(F.col("box_index").isNotNull(),
                                      F.element_at("boxes", F.col("box_index") + 1))))


def largest_face_box(detections: DataFrame) -> DataFrame:
    """Per image with at least one box: the box of greatest raw area, the
    lowest index winning ties."""
    d = with_largest_box(detections).filter(F.col("box_index").isNotNull())
    return d.select("training_job_id", "filename", F.col("box_index").cast("int").alias("box_index"),
                    F.col("box.x1").alias("x1"), F.col("box.y1").alias("y1"), F.col("box.x2").alias("x2"),
                    F.col("box.y2").alias("y2"), X.box_area(F.col("box")).alias("area"))


def crop_rectangles(detections: DataFrame) -> DataFrame:
    """The integer rectangle cut from each image's largest box, or why none is."""
    d = with_largest_box(detections)
    r = X.clamp_box(F.col("box.x1"), F.col("box.y1"), F.col("box.x2"), F.col("box.y2"),
                    F.col("image_height"), F.col("image_width"))
    d = d.withColumn("_r", F.when(F.col("box_index").isNotNull(), r))
    empty = (F.col("_r.right") <= F.col("_r.left")) | (F.col("_r.bottom") <= F.col("_r.top"))
    outcome = (F.when(F.col("box_index").isNull(), F.lit("NO_FACE"))
               .when(empty, F.lit("EMPTY")).otherwise(F.lit("CROP")))
    return d.select("training_job_id", "filename", outcome.alias("outcome"),
                    F.col("_r.left").alias("left"), F.col("_r.top").alias("top"),
                    F.col("_r.right").alias("right"), F.col("_r.bottom").alias("bottom"))


def detect_faces(images: DataFrame, detector_factory, batch_size: int = 16) -> DataFrame:
    """Run a face detector over staged training images.

    ``images``: training_job_id, filename and image ``content``.
    ``detector_factory()`` is called once per task (loading weights there) and
    returns a function from (height, width, 3) uint8 RGB pixels to a list of
    (x1, y1, x2, y2, prob) boxes in pixel coordinates. Output rows have the
    face-detection table's shape; an undecodable image gives no row.
    """
    import numpy as np
    import pandas as pd

    from tessera.functions import png
    from tessera.operators.batches import map_batches
    from tessera.schemas import FACE_DETECTIONS

    def factory():
        detect = detector_factory()

        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            out = []
            for job, name, data in zip(pdf["training_job_id"], pdf["filename"], pdf["content"]):
                d = png.decode(data)
                if not d.decodable:
                    continue
                boxes = [dict(x1=float(b[0]), y1=float(b[1]), x2=float(b[2]), y2=float(b[3]), prob=float(b[4]))
                         for b in detect(np.ascontiguousarray(png.to_rgb(d.pixels)))]
                out.append({"training_job_id": job, "filename": name, "image_height": d.height,
                            "image_width": d.width, "boxes": boxes})
            return pd.DataFrame(out, columns=[f.name for f in FACE_DETECTIONS.fields])
        return run

    src = images.select("training_job_id", "filename", "content")
    return map_batches(src, factory, FACE_DETECTIONS, batch_size=batch_size)


def face_based_images(jobs: DataFrame, outbox: DataFrame, archives: DataFrame) -> DataFrame:
    """Labelled image members of face-based queued jobs, with their bytes,
    ready for ``detect_faces``."""
    from tessera.functions import expressions as X
    from tessera.operators.datasets import queued_jobs
    from tessera.sources import archives as A
    queued = queued_jobs(jobs, outbox).filter(F.col("face_based"))
    arch = archives.join(queued.select(F.col("zip_path").alias("object_key")), "object_key", "left_semi")
    labels = A.archive_labels(arch).select("object_key", "filename")
    members = (A.expand_archives(arch, want_content=A.image_member).filter(F.col("error").isNull())
               .withColumn("filename", X.basename("path")).filter(X.is_image_name("filename")))
    m = members.join(labels, ["object_key", "filename"], "inner")
    return m.join(queued.select(F.col("zip_path").alias("object_key"), "training_job_id"), "object_key", "inner") \
        .select("training_job_id", "filename", "content")

"""Cut face crops out of images and encode them for the training store.

Images are decoded, cut and encoded while their archive is open, so only the
encoded crop leaves the task. Crops are JPEG when an encoder (Pillow) is
installed; otherwise they are PNG, and ``format`` says which. The object key
keeps the image's original base name either way.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.functions import expressions as X
from tessera.functions import png
from tessera.operators.faces import crop_rectangles
from tessera.session import ship_package, spread
from tessera.sources import archives as A

JPEG_QUALITY = 95

_TEXT, _WHOLE = T.StringType(), T.IntegerType()
CROP = T.StructType([T.StructField(name, kind) for name, kind in (
    ("object_key", _TEXT), ("training_job_id", _TEXT), ("path", _TEXT), ("filename", _TEXT), ("label", _TEXT),
    ("left", _WHOLE), ("top", _WHOLE), ("right", _WHOLE), ("bottom", _WHOLE), ("width", _WHOLE), ("height", _WHOLE),
    ("format", _TEXT), ("encoded", T.BinaryType()), ("digest", _TEXT))])


def _encoder():
    try:
        from PIL import Image
    except ImportError:
        return "PNG", png.encode_png

    def jpeg(pixels):
        buf = io.BytesIO()
        Image.fromarray(png.to_rgb(pixels)).save(buf, format="JPEG", quality=JPEG_QUALITY)
        return buf.getvalue()
    return "JPEG", jpeg


def _crops_of(row: dict, encode) -> Iterator[tuple]:
    """The encoded images of one archive, as values in the order of CROP up to ``height``, then the bytes."""
    _, archive, members = A.labelled_members(row["content"])
    boxes = None if row["boxes"] is None else {b["filename"]: b for b in row["boxes"]}
    for _, member, name, label in members:
        box = None if boxes is None else boxes.get(name)
        if boxes is not None and box is None:
            continue
        try:
            pixels = png.decode(archive.read(member)).pixels
        except Exception:
            continue  # an unreadable member is skipped like an undecodable one
        if pixels is None:
            continue
        sides = (None,) * 4 if box is None else (box["left"], box["top"], box["right"], box["bottom"])
        if box is not None:
            pixels = pixels[sides[1]:sides[3], sides[0]:sides[2]]
        if pixels.size:
            yield (row["object_key"], row["training_job_id"], member.filename, name, label, *sides,
                   pixels.shape[1], pixels.shape[0]), encode(pixels)


def _crop_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fmt, encode = _encoder()
    schema = to_arrow_schema(CROP)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)],
                                          schema=schema)
    for batch in batches:
        for i in range(batch.num_rows):
            rows, held = [], 0
            for facts, data in _crops_of(batch.slice(i, 1).to_pylist()[0], encode):
                rows.append((*facts, fmt, data, hashlib.sha256(data).hexdigest()))
                held += len(data)
                if held > A.FLUSH_BYTES:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)


def cut_crops(archives: DataFrame, faces: DataFrame) -> DataFrame:
    """Encoded training images of ``archives`` (object_key, training_job_id, content).

    Images are labelled image members of archives with a valid root label file.
    For a job in ``faces`` (rows of ``crop_rectangles``) the rectangle is cut
    out, and images without one are left out; other jobs keep the whole image.
    Rectangles go to the archives, so images leave their task only when encoded.
    """
    ship_package(archives.sparkSession)
    # A job's rectangles are bounded by its archive's images.
    boxes = faces.groupBy("training_job_id").agg(F.collect_list(F.when(
        F.col("outcome") == "CROP", F.struct("filename", "left", "top", "right", "bottom"))).alias("boxes"))
    return archives.join(boxes, "training_job_id", "left").mapInArrow(_crop_batches, CROP)


def encode_crops(archives: DataFrame, detections: DataFrame) -> DataFrame:
    """Training images or face crops of every archive, encoded under their crop keys."""
    owned = spread(archives.select("object_key", "content")).withColumn("training_job_id", X.job_of_key("object_key"))
    return cut_crops(owned, crop_rectangles(detections)).withColumn(
        "key", X.crop_key(X.tenant_of_key("object_key"), "training_job_id", "label", "filename"))

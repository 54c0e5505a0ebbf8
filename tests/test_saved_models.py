"""Saved models: their report on stored crops, serving what was trained, and the object store."""

import os
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import png
from tessera.operators import saved_models as S
from tessera.plans import models
from tessera.sources.objects import fetch_objects, write_objects
from tessera.sources.tables import read_table
from tessera.streaming.consumers import start_infer_stream

CROP = re.compile(r"tenants/[^/]+/training-jobs/([^/]+)/cropped/(real|fake)/.+", re.S)


def java_pixels(spark, data):
    """A JPEG decoded by the JVM's own reader, or None if it is cut off."""
    if not data.endswith(b"\xff\xd9"):
        return None
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    raster = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(data))
    width, height, bands = raster.getWidth(), raster.getHeight(), raster.getRaster().getNumBands()
    space = gateway.new_array(gateway.jvm.int, width * height)
    planes = [list(raster.getRaster().getSamples(0, 0, width, height, b, space)) for b in range(bands)]
    return np.array(planes, np.uint8).reshape(bands, height, width).transpose(1, 2, 0)


def test_broken_crops_are_skipped_with_their_key(spark, sf001):
    whole = next(bytes(r.content) for r in read_table(spark, sf001, "stored_crops").collect() if r.content[:2] == b"\xff\xd8")
    folder = "tenants/t/training-jobs/j/cropped"
    rows = [(f"{folder}/real/whole", whole), (f"{folder}/fake/cut.jpg", whole[:-9]), (f"{folder}/fake/empty.png", b""),
            (f"{folder}/Real/a.jpg", whole), (f"{folder}/real/none", None)]
    crops = spark.createDataFrame(rows, "object_key string, content binary")
    scored = S.score_crops(crops, read_table(spark, sf001, "model_weights"))
    errors = {r.object_key.rsplit("/", 1)[1]: (r.logits is None, r.decode_error is None) for r in scored.collect()}
    assert errors == {"whole": (False, True), "cut.jpg": (True, False), "empty.png": (True, False), "none": (True, False)}
    assert {(r.n_real, r.n_fake, r.n_skipped) for r in S.evaluate_models(scored).collect()} == {(1, 0, 3)}
    assert S.evaluate_models(S.score_crops(crops.where("false"), read_table(spark, sf001, "model_weights"))).count() == 0


def test_objects_are_files_named_by_key(spark, tmp_path):
    root = str(tmp_path / "store")
    rows = spark.createDataFrame([("a/b c/é.png", b"one"), ("a/x", b""), ("z", None)], "object_key string, content binary")
    for _ in range(2):
        write_objects(rows, root)
    assert sorted(os.path.relpath(os.path.join(d, f), root) for d, _, fs in os.walk(root) for f in fs) == ["a/b c/é.png", "a/x", "z"]
    named = spark.createDataFrame([("a/b c/é.png", 1), ("gone", 2), (None, 3), ("../store/z", 4), ("a", 5)], "object_key string, n int")
    got = {r.n: (r.content and bytes(r.content), r.fetch_error is None) for r in fetch_objects(named, root).collect()}
    assert got == {1: (b"one", True), 2: (None, False), 3: (None, False), 4: (None, False), 5: (None, False)}


def test_stream_answers_from_an_object_store(spark, sf001, tmp_path):
    """Each batch opens the images it names; an image that no request names can be unreadable."""
    image = png.encode_png(np.full((6, 6, 3), 200, np.uint8))
    root = str(tmp_path / "store")
    write_objects(spark.createDataFrame([("in/a.png", image), ("in/b.png", b"text")], "object_key string, content binary"), root)
    requests = [(i, "t", "xception", "inference-request", f'{{"task_id": "t", "input_key": "in/{k}.png", "num_image": 3}}')
                for i, k in enumerate("abc")]
    outbox = spark.createDataFrame(requests, "outbox_id long, task_id string, model_id string, type string, payload string")
    outbox.withColumn("created_at", F.current_timestamp()).write.parquet(str(tmp_path / "outbox"))
    stream = spark.readStream.schema(spark.read.parquet(str(tmp_path / "outbox")).schema).parquet(str(tmp_path / "outbox"))
    out = str(tmp_path / "out")
    start_infer_stream(stream, read_table(spark, sf001, "model_weights"), root, out, str(tmp_path / "ckpt"),
                       available_now=True).awaitTermination()
    got = {r.outbox_id: (r.status, r.error_msg) for r in spark.read.parquet(out).select(
        "outbox_id", F.json_tuple("value", "status", "error_msg").alias("status", "error_msg")).collect()}
    assert got[0] == ("SUCCESS", None) and got[2] == ("FAILED", "object not found: in/c.png")
    assert got[1][0] == "FAILED" and got[1][1].startswith("cannot decode image")

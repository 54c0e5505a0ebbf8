"""Inputs that must be refused, clamped or accepted late, with known answers."""

import os
import tempfile
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import expressions as X
from tessera.functions import png
from tessera.operators.requests import resubmit_failed_images
from tessera.operators.results import verdict_consistency
from tessera.operators.outbox import decode_outbox
from tessera.operators.saved_models import classify_requests
from tessera.sources.messages import decode_results
from tessera.sources.tables import read_table
from tessera.streaming import fan_in, snapshots
from tessera.streaming.sources import read_table_stream


def test_only_whole_json_objects_count(spark):
    # Made-up and deliberately malformed messages.
    cases = {'{"task_id":"a"}': True, ' {"task_id":"a"} \n': True, '{"task_id":"a","timestamp":NaN}': True,
             '{"task_id":"a"} xyz': False, "{'task_id':'a'}": False, '{"task_id":"a"},{"task_id":"b"}': False,
             '{"task_id":"a"}]{"b":1}': False, '{"task_id":"a"},{"task_id":"b"}]': False, '{"task_id":"a"}, }': False,
             '{"task_id":"a"},{"_end_of_text":"1"}]}': False, '{"task_id":"a","result":{"logits":[NaN,1]}}': True,
             '{"task_id":5}': False, "null": False, "": False, '{"task_id":"a"': False, '[{"task_id":"a"}]': False}
    rows = spark.createDataFrame([(v, "t", 0, i) for i, v in enumerate(cases)], "value string, topic string, partition int, offset long")
    assert {r.value: r.is_valid for r in decode_results(rows).collect()} == cases
    objects = {r.value: r.ok for r in rows.select("value", X.is_json_object("value").alias("ok")).collect()}
    assert objects == {**cases, '{"task_id":5}': True}


def test_events_with_text_after_the_object_give_no_fields(spark):
    payload = '{"task_id":"t","input_key":"a/b.png","num_image":2}'
    rows = spark.createDataFrame([(0, payload), (1, payload + " x"), (2, payload + "]{}")], "outbox_id long, payload string")
    rows = rows.withColumns({"task_id": F.lit("t"), "model_id": F.lit("m"), "type": F.lit("inference-request"),
                             "created_at": F.current_timestamp()})
    got = {r.outbox_id: (r.payload_ok, r.input_key, r.num_image) for r in decode_outbox(rows).collect()}
    assert got == {0: (True, "a/b.png", 2), 1: (False, None, None), 2: (False, None, None)}


def test_short_logits_are_not_finite(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, []), (2, None), (3, [0.0, 2.0])], "offset long, logits array<double>")
    rows = rows.select("offset", "logits", F.lit(0).alias("partition"), F.lit("t").alias("task_id"), F.lit("FAKE").alias("label"),
                       F.lit("SUCCESS").alias("status"), F.col("logits").alias("probabilities"))
    assert {r.offset: r.finite for r in verdict_consistency(rows).collect()} == {0: False, 1: False, 2: False, 3: True}


def test_huge_and_nan_coordinates_are_clamped(spark):
    nan, inf = float("nan"), float("inf")
    boxes = [(0, -5.0, 2.9, 3e9, inf), (1, 1.0, 1.0, nan, 9.0), (2, nan, 1.0, 9.0, 9.0)]
    rows = spark.createDataFrame(boxes, "i int, x1 double, y1 double, x2 double, y2 double")
    got = {r.i: tuple(r.b) for r in rows.select("i", X.clamp_box(
        F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"), F.lit(50), F.lit(40)).alias("b")).collect()}
    assert got[0] == (0, 2, 40, 50)
    assert all(got[i][2] <= got[i][0] or got[i][3] <= got[i][1] for i in (1, 2))


def filtered_png(pixels: np.ndarray, kinds: list[int]) -> bytes:
    """An RGB image encoded with the given filter for each row."""
    h, w, _ = pixels.shape
    rows, above = b"", np.zeros(3 * w + 3, int)
    for y in range(h):
        line = np.concatenate([np.zeros(3, int), pixels[y].ravel().astype(int)])
        left, up, corner, here = line[:-3], above[3:], above[:-3], line[3:]
        p = left + up - corner
        near = np.argmin([abs(p - left), abs(p - up), abs(p - corner)], 0)
        guess = [0, left, up, (left + up) // 2, np.choose(near, [left, up, corner])][kinds[y]]
        rows += bytes([kinds[y]]) + ((here - guess) % 256).astype(np.uint8).tobytes()
        above = line
    chunk = lambda kind, data: (len(data).to_bytes(4, "big") + kind + data + zlib.crc32(kind + data).to_bytes(4, "big"))
    head = w.to_bytes(4, "big") + h.to_bytes(4, "big") + bytes([8, 2, 0, 0, 0])
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("kind", range(5))
def test_every_png_filter_gives_the_known_pixels(kind):
    pixels = np.random.default_rng(kind).integers(0, 256, (9, 7, 3)).astype(np.uint8)
    for kinds in ([kind] * 9, [(kind + y) % 5 for y in range(9)]):
        assert (png.decode(filtered_png(pixels, kinds)).pixels == pixels).all()


def test_filtered_images_decode_quickly():
    image = filtered_png(np.random.default_rng(1).integers(0, 256, (512, 512, 3)).astype(np.uint8), [4] * 512)
    times = []
    for _ in range(3):
        start = time.process_time()
        png.decode(image)
        times.append(time.process_time() - start)
    assert min(times) < 0.25


def test_results_landing_newest_first_count_in_full(spark, sf001):
    """One file at a time, latest arrivals first: the same states as in one batch."""
    folder = tempfile.mkdtemp(prefix="tessera-late-")
    rows = read_table(spark, sf001, "result_messages")
    bounds = [r[0] for r in rows.select(F.percentile_approx(F.unix_micros("arrived_at"), [0.25, 0.5, 0.75])).collect()][0]
    low = [None, *bounds]
    high = [*bounds, None]
    states = []
    for name, parts in (("late", list(zip(low, high))[::-1]), ("once", [(None, None)])):
        tables = os.path.join(folder, name)
        out = "file:" + os.path.join(tables, "out")
        for a, b in parts:
            at = F.unix_micros("arrived_at")
            part = rows.where((at >= a if a else F.lit(True)) & (at < b if b else F.lit(True)))
            part.coalesce(1).write.mode("append").parquet(os.path.join(tables, "result_messages.parquet"))
            query = fan_in.start_fan_in(read_table_stream(spark, tables, "result_messages"), read_table(spark, sf001, "tasks"),
                                        out, os.path.join(tables, "checkpoint"), available_now=True)
            query.awaitTermination()
            assert query.exception() is None
        states.append(sorted(map(str, fan_in.task_status(spark, out).collect())))
    assert states[0] == states[1]


def test_snapshots_work_with_uris(spark):
    table = "file:" + tempfile.mkdtemp(prefix="tessera-snapshot-")
    assert snapshots.read_current(spark, table) is None and snapshots.version_number(spark, table) == -1
    for version in (3, 4):
        snapshots.write_version(spark.range(version), table, version)
    assert snapshots.version_number(spark, table) == 4 and snapshots.read_current(spark, table).count() == 4


def test_images_to_queue_again(spark):
    # Made-up requests and results.
    outbox = spark.createDataFrame(
        [(i, t, "m", "inference-request", f'{{"task_id":"{t}","input_key":"{k}","num_image":1}}') for i, (t, k) in enumerate(
            [("a", "x/1"), ("a", "x/1"), ("a", "x/2"), ("a", "x/3"), ("a", "x/4"), ("a", "x/gone"), ("zz", "x/1")])],
        "outbox_id long, task_id string, model_id string, type string, payload string").withColumn("created_at", F.current_timestamp())
    tasks = spark.createDataFrame([("a", "m", 5)], "task_id string, model_id string, num_image int")
    objects = spark.createDataFrame([(f"x/{i}",) for i in range(1, 5)], "object_key string")
    results = spark.createDataFrame([("a", "2", "FAILED", "CUDA OOM"), ("a", "3", "FAILED", "bad image"),
                                     ("a", "4", "FAILED", "out of memory"), ("a", "4", "SUCCESS", None)],
                                    "task_id string, filename string, status string, error_msg string")
    got = {(r.input_key, r.reason, r.n_requests) for r in resubmit_failed_images(outbox, tasks, objects, results).collect()}
    assert got == {("x/1", "LOST", 2), ("x/2", "MEMORY", 1)}


def test_saved_weights_give_known_verdicts(spark):
    """A network that compares the mean red of the image with zero."""
    bright, dark = (png.encode_png(np.full((8, 8, 3), v, np.uint8)) for v in (255, 0))
    hidden = [1 / 64] * 64 + [0.0] * 128
    weights = spark.createDataFrame([("m", "hidden", 192, 1, hidden, [0.0]), ("m", "output", 1, 2, [0.0, 4.0], [1.0, 0.0])],
                                    "model_name string, layer string, n_in int, n_out int, weights array<double>, bias array<double>")
    objects = spark.createDataFrame([("a/bright", bright), ("a/dark", dark), ("a/text", b"text")], "object_key string, content binary")
    requests = spark.createDataFrame([(i, "t", "m", f"a/{k}") for i, k in enumerate(["bright", "dark", "text", "gone"])] + [
        (9, "t", "unknown", "a/dark")], "outbox_id long, task_id string, model_id string, input_key string")
    got = {r.filename: (r.status, r.label, r.error_msg is None) for r in classify_requests(requests, objects, weights).collect()}
    assert got == {"bright": ("SUCCESS", "FAKE", True), "dark": ("SUCCESS", "REAL", True),
                   "text": ("FAILED", None, False), "gone": ("FAILED", None, False)}
